"""Emit one warning when a trip enters a danger zone, instead of an alert for every point inside it."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import valid_position
from curbwatch.functions.values import is_not_true
from curbwatch.operators.decoding import DELIVERY_ORDER
from curbwatch.operators.ordered import lead_struct, order_groups, position
from curbwatch.operators.spacing import throttle_timelines
from curbwatch.schemas import Feed
from curbwatch.sinks.base import CachedBatchSink
from curbwatch.sinks.tables import BatchTable
from curbwatch.sinks.versions import BatchStateTable
from curbwatch.storage import materialize
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.replay import replay
from curbwatch.streaming.timeliness import read_timely_events

_VISIT_KEYS = ["trip_id", "zone_id"]
_POINT_COLUMNS = ("event_id", "user_id", "driver_id", "lat", "lon")
_WARNING_SCHEMA = (
    "trip_id string, zone_id long, warned_at timestamp, hazard string, source_event_id string, user_id string,"
    " driver_id string, lat double, lon double"
)
# A state row records either a trip's latest point, if it is inside the zone, or its latest warning for the zone.
_STATE_SCHEMA = "trip_id string, zone_id long, at timestamp, is_warning boolean"


def add_zone_entries(
    app: StreamApp,
    pause: timedelta = timedelta(hours=1),
    absence: timedelta = timedelta(hours=6),
) -> BatchTable:
    """Append a warning to the `zone_entries` table in the micro-batch where a trip enters a danger zone.

    Valid, on-time points are processed in delivery order. A point inside a zone is an entry unless the previous point
    was also inside. After a gap longer than `absence`, the trip may have been anywhere, so it counts as a new entry.
    Warnings for the same trip and zone are at least `pause` apart, which suppresses GPS jitter at the boundary.
    """
    points = read_timely_events(app, Feed.GEO, ["trip_id", *_POINT_COLUMNS]).filter(
        F.isnotnull("trip_id") & valid_position()
    )
    zones = app.zones
    output_table = BatchTable(app.outputs / "zone_entries", _WARNING_SCHEMA)
    state_table = BatchStateTable(app.outputs / "zone_stays", _STATE_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch, batch_id):
            return
        open_visits, last_warnings = (
            state_table.read().filter(condition).drop("is_warning")
            for condition in ("NOT is_warning", "is_warning")
        )
        trip_scan = order_groups(batch, ["trip_id"], DELIVERY_ORDER).scan(
            point_no=position(), after=lead_struct("lat")
        )
        numbered_points = trip_scan.rows.selectExpr(
            "trip_id",
            "point_no",
            "msg_timestamp AS at",
            "after IS NULL AS last",
            *_POINT_COLUMNS
        )
        zone_hits = materialize(zones.containing(numbered_points), "zone-hits")
        new_warnings = materialize(
            _apply_warning_cooldown(
                _detect_zone_entries(zone_hits, open_visits, absence),
                last_warnings,
                pause,
            ),
            "zone-warnings",
        )
        output_table.write_batch(
            new_warnings.toDF(*output_table.schema.names), batch_id
        )

        open_visits = open_visits.join(
            batch.select("trip_id").distinct(), "trip_id", "left_anti"
        )
        age = (
            batch.agg(F.max("msg_timestamp")).scalar()
            - F.col("at")
            - F.lit(app.partition_lag)
        )
        updated_state = (
            open_visits.union(zone_hits.filter("last").select(*open_visits.columns))
            .selectExpr("*", "false AS is_warning")
            .union(
                last_warnings.union(new_warnings.select(*last_warnings.columns))
                .groupBy(*_VISIT_KEYS)
                .agg(F.max("at"), F.lit(True))
            )
        )
        state_table.write_batch(
            updated_state.filter(
                age <= F.when(F.col("is_warning"), pause).otherwise(absence)
            ),
            batch_id,
        )

    app.add(
        "zone_entries",
        points.select("trip_id", *DELIVERY_ORDER, *_POINT_COLUMNS),
        CachedBatchSink(process_batch),
    )
    return output_table


def _detect_zone_entries(
    zone_hits: DataFrame, open_visits: DataFrame, absence: timedelta
) -> DataFrame:
    """Return the hits that start a new visit. A trip's first point in a batch can continue an earlier batch's visit."""
    previous_hits = zone_hits.selectExpr(
        *_VISIT_KEYS, "point_no + 1 AS point_no", "at AS inside_at"
    )
    previous_hits = previous_hits.union(
        open_visits.selectExpr(*_VISIT_KEYS, "1L", "at")
    )
    joined = zone_hits.join(previous_hits, [*_VISIT_KEYS, "point_no"], "left")
    return joined.filter(
        is_not_true(F.col("at") <= F.col("inside_at") + F.lit(absence))
    )


def _apply_warning_cooldown(
    entries: DataFrame, last_warnings: DataFrame, pause: timedelta
) -> DataFrame:
    """Return the entries that occur at least `pause` after the previous warning for the same trip and zone."""
    candidates = materialize(
        entries.groupBy(*_VISIT_KEYS, "at")
        .agg(
            F.min_by(F.struct("hazard", *_POINT_COLUMNS), "point_no").alias("first"),
            F.count("*").alias("weight"),
        )
        .join(last_warnings.withColumnRenamed("at", "warned_at"), _VISIT_KEYS, "left")
        .filter(is_not_true(F.col("at") < F.col("warned_at") + F.lit(pause))),
        "zone-entries",
    )
    return (
        throttle_timelines(candidates, _VISIT_KEYS, pause)
        .join(candidates, [*_VISIT_KEYS, "at"])
        .select(*_VISIT_KEYS, "at", "first.*")
    )


def zone_entry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the geo feed and return danger zone entry warnings, with a one-hour cooldown per trip and zone."""
    return replay(spark, data_dir, [Feed.GEO], add_zone_entries).read()
