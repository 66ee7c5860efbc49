"""Registry of the jobs available from the CLI."""

from curbwatch.models.cancellation import trip_cancellation_model
from curbwatch.models.demand import city_demand_forecast
from curbwatch.models.duration import trip_duration_model
from curbwatch.models.fare import fare_estimate_model
from curbwatch.models.payment_fraud import payment_fraud_model
from curbwatch.models.route_anomalies import route_anomaly_scores
from curbwatch.models.waiting_spots import pickup_clusters
from curbwatch.models.zone_discovery import danger_zone_discovery
from curbwatch.plans.alerts.detection import (
    detect_alerts_batch,
    detect_alerts_repeatable,
)
from curbwatch.plans.alerts.driver_ranking import driver_alert_ranking
from curbwatch.plans.alerts.heatmap import alert_heatmap
from curbwatch.plans.alerts.threshold_sweep import alert_threshold_sweep
from curbwatch.plans.alerts.trip_context import alert_trip_context
from curbwatch.plans.alerts.zone_agreement import alert_zone_agreement
from curbwatch.plans.archives.active_users import active_users_approx
from curbwatch.plans.archives.backfill import lifecycle_backfill_by_day
from curbwatch.plans.archives.by_place import geo_archive_by_place
from curbwatch.plans.archives.compaction import geo_archive_compaction
from curbwatch.plans.archives.correlation import trip_correlation_audit
from curbwatch.plans.archives.erasure import dormant_rider_erasure
from curbwatch.plans.archives.id_conflicts import event_id_conflicts
from curbwatch.plans.archives.merge import geo_archive_merge
from curbwatch.plans.archives.orphans import geo_orphan_attribution
from curbwatch.plans.archives.reconciliation import geo_archive_reconciliation
from curbwatch.plans.archives.salvage import geo_quarantine_repair
from curbwatch.plans.archives.validation import lifecycle_validation
from curbwatch.plans.payments.card_rings import shared_card_rings
from curbwatch.plans.payments.card_travel import card_impossible_travel
from curbwatch.plans.payments.collusion import rider_driver_collusion
from curbwatch.plans.payments.driver_distance import payment_driver_distance
from curbwatch.plans.payments.reconciliation import payment_trip_reconciliation
from curbwatch.plans.payments.risk_propagation import fraud_risk_propagation
from curbwatch.plans.payments.unvisited_zones import payment_zone_never_visited
from curbwatch.plans.topics.disorder import geo_out_of_order_report
from curbwatch.plans.topics.hot_keys import hot_keys_approx
from curbwatch.plans.topics.ingest_lag import ingest_lag_percentiles
from curbwatch.plans.topics.offset_gaps import offset_gap_audit
from curbwatch.plans.topics.routing import trip_routing_audit
from curbwatch.plans.topics.schema_drift import payload_schema_drift
from curbwatch.plans.topics.trigger_load import trigger_load_profile
from curbwatch.plans.tracks.jumps import gps_jump_detection
from curbwatch.plans.tracks.metrics import trip_track_metrics
from curbwatch.plans.tracks.resampling import trip_track_resample
from curbwatch.plans.tracks.similar_routes import similar_route_search
from curbwatch.plans.tracks.simplification import route_simplification
from curbwatch.plans.tracks.speed_profile import road_speed_profile
from curbwatch.plans.tracks.stops import trip_stops
from curbwatch.plans.trips.concurrency import peak_concurrent_trips
from curbwatch.plans.trips.facts import trip_facts
from curbwatch.plans.trips.fares import fare_rollup
from curbwatch.plans.trips.flows import origin_destination_flows
from curbwatch.plans.trips.funnel import city_trip_funnel
from curbwatch.plans.trips.milestone_repair import trip_milestone_repair
from curbwatch.plans.trips.nearest_drivers import nearest_drivers_at_request
from curbwatch.plans.trips.open_data import trip_open_data_export
from curbwatch.plans.trips.overlaps import driver_overlapping_trips
from curbwatch.plans.trips.status_periods import trip_status_periods
from curbwatch.plans.trips.surges import demand_surge_detection
from curbwatch.plans.trips.transitions import lifecycle_transition_counts
from curbwatch.plans.trips.working_hours import driver_working_hours
from curbwatch.plans.zones.approaches import zone_approach_warnings
from curbwatch.plans.zones.crossings import zone_crossings_between_points
from curbwatch.plans.zones.exposure import zone_pickup_dropoff_exposure
from curbwatch.plans.zones.hotspots import gps_hotspot_regions
from curbwatch.plans.zones.incident_rates import zone_incident_rates
from curbwatch.plans.zones.near_misses import zone_near_misses
from curbwatch.plans.zones.safe_routes import zone_avoiding_routes
from curbwatch.plans.zones.visits import zone_visits
from curbwatch.streaming.alerts import (
    add_random_alerts,
    add_repeatable_alerts,
    add_zone_alerts,
    alert_stream_publish,
    geofence_alert_stream,
)
from curbwatch.streaming.archiving import (
    add_geo_archive,
    add_lifecycle_archive,
    add_payment_archive,
    geo_archive_stream,
    lifecycle_archive_stream,
    payment_archive_stream,
)
from curbwatch.streaming.deduplication import add_geo_deduplication, geo_dedup_stream
from curbwatch.streaming.driver_sessions import (
    add_driver_sessions,
    driver_sessions_stream,
)
from curbwatch.streaming.enrichment import add_trip_enrichment, geo_trip_enrich_stream
from curbwatch.streaming.fraud import add_zone_fraud_check, payment_zone_fraud_stream
from curbwatch.streaming.gps_silence import add_gps_silences, gps_silence_stream
from curbwatch.streaming.notifications import (
    add_notifications,
    alert_notification_stream,
)
from curbwatch.streaming.odd_quotes import add_quote_checks, fare_outlier_stream
from curbwatch.streaming.off_course import add_course_alerts, off_course_alert_stream
from curbwatch.streaming.quarantine import add_geo_validation, geo_quarantine_stream
from curbwatch.streaming.service import add_ride_streams, ride_streams_fan_out
from curbwatch.streaming.settlement import add_settlements, payment_settlement_stream
from curbwatch.streaming.stalled_trips import add_stalled_trips, stalled_trip_stream
from curbwatch.streaming.upserts import (
    add_driver_positions,
    add_trip_states,
    driver_position_upsert,
    trip_state_upsert,
)
from curbwatch.streaming.windows import (
    add_alert_rate,
    add_supply_and_demand,
    add_topic_throughput,
    add_zone_occupancy,
    alert_rate_stream,
    supply_demand_stream,
    topic_throughput_stream,
    zone_occupancy_stream,
)
from curbwatch.streaming.zone_entries import add_zone_entries, zone_entry_stream

# Functions that register streams on a `StreamApp`.
STREAM_JOBS = (
    add_ride_streams,
    add_random_alerts,
    add_repeatable_alerts,
    add_zone_alerts,
    add_geo_archive,
    add_lifecycle_archive,
    add_payment_archive,
    add_geo_deduplication,
    add_driver_sessions,
    add_trip_enrichment,
    add_zone_fraud_check,
    add_gps_silences,
    add_notifications,
    add_quote_checks,
    add_geo_validation,
    add_settlements,
    add_stalled_trips,
    add_trip_states,
    add_driver_positions,
    add_alert_rate,
    add_topic_throughput,
    add_zone_occupancy,
    add_supply_and_demand,
    add_zone_entries,
    add_course_alerts,
)

# Functions that take a SparkSession and a data directory, run to completion and return a DataFrame.
REPORTS = (
    # Streaming jobs replayed from stored topics
    alert_stream_publish,
    geofence_alert_stream,
    geo_archive_stream,
    lifecycle_archive_stream,
    payment_archive_stream,
    geo_dedup_stream,
    driver_sessions_stream,
    geo_trip_enrich_stream,
    payment_zone_fraud_stream,
    gps_silence_stream,
    alert_notification_stream,
    fare_outlier_stream,
    geo_quarantine_stream,
    ride_streams_fan_out,
    payment_settlement_stream,
    stalled_trip_stream,
    trip_state_upsert,
    driver_position_upsert,
    alert_rate_stream,
    topic_throughput_stream,
    zone_occupancy_stream,
    supply_demand_stream,
    zone_entry_stream,
    off_course_alert_stream,
    # Alerts
    detect_alerts_batch,
    detect_alerts_repeatable,
    driver_alert_ranking,
    alert_heatmap,
    alert_threshold_sweep,
    alert_trip_context,
    alert_zone_agreement,
    # Archives
    active_users_approx,
    lifecycle_backfill_by_day,
    geo_archive_by_place,
    geo_archive_compaction,
    trip_correlation_audit,
    event_id_conflicts,
    geo_archive_merge,
    geo_orphan_attribution,
    geo_archive_reconciliation,
    geo_quarantine_repair,
    lifecycle_validation,
    dormant_rider_erasure,
    # Topics
    geo_out_of_order_report,
    hot_keys_approx,
    ingest_lag_percentiles,
    offset_gap_audit,
    trip_routing_audit,
    payload_schema_drift,
    trigger_load_profile,
    # Trips
    peak_concurrent_trips,
    trip_facts,
    fare_rollup,
    origin_destination_flows,
    city_trip_funnel,
    trip_milestone_repair,
    nearest_drivers_at_request,
    driver_overlapping_trips,
    trip_status_periods,
    demand_surge_detection,
    lifecycle_transition_counts,
    driver_working_hours,
    trip_open_data_export,
    # Tracks
    gps_jump_detection,
    trip_track_metrics,
    trip_track_resample,
    similar_route_search,
    route_simplification,
    road_speed_profile,
    trip_stops,
    # Zones
    zone_approach_warnings,
    zone_crossings_between_points,
    zone_pickup_dropoff_exposure,
    gps_hotspot_regions,
    zone_incident_rates,
    zone_near_misses,
    zone_visits,
    zone_avoiding_routes,
    # Payments
    shared_card_rings,
    card_impossible_travel,
    rider_driver_collusion,
    payment_driver_distance,
    payment_trip_reconciliation,
    fraud_risk_propagation,
    payment_zone_never_visited,
    # Models
    trip_cancellation_model,
    city_demand_forecast,
    trip_duration_model,
    fare_estimate_model,
    payment_fraud_model,
    route_anomaly_scores,
    pickup_clusters,
    danger_zone_discovery,
)
