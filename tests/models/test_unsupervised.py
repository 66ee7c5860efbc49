import math
import random

import numpy as np

from curbwatch.models.route_anomalies import score_routes
from curbwatch.models.waiting_spots import cluster_pickups, pickup_clusters
from curbwatch.models.zone_discovery import danger_zone_discovery, propose_zones
from curbwatch.operators.geofence import ZoneIndex
from curbwatch.operators.incidents import INCIDENT_KINDS
from curbwatch.schemas import PAYMENT_REVIEW
from tests.builders import (
    lifecycle_table,
    payment,
    payments_table,
    point,
    points_table,
    square_zone,
    step,
    table,
    zones_table,
)
from tests.comparison import great_circle_m, collect_sorted_rows


def assert_good_clusters(pickups_df):
    for _, city_pickups in (
        pickups_df.toArrow().to_pandas().groupby(["origin_country", "origin_city"])
    ):
        centres = city_pickups[
            ["cluster_no", "centre_lat", "centre_lon"]
        ].drop_duplicates()
        assert centres.cluster_no.is_unique and centres.cluster_no.between(0, 7).all()
        lat = city_pickups.origin_lat.to_numpy()
        lon = city_pickups.origin_lon.to_numpy()
        assigned_distances = great_circle_m(
            lat,
            lon,
            city_pickups.centre_lat.to_numpy(),
            city_pickups.centre_lon.to_numpy(),
        )
        distance_matrix = great_circle_m(
            lat[:, None],
            lon[:, None],
            centres.centre_lat.values,
            centres.centre_lon.values,
        )
        assert np.allclose(assigned_distances, distance_matrix.min(axis=1), atol=0.01)
        if len(city_pickups) >= 100:
            single_cluster_inertia = (
                (great_circle_m(lat[:, None], lon[:, None], lat, lon) ** 2)
                .sum(axis=0)
                .min()
            )
            assert (assigned_distances**2).sum() < 0.3 * single_cluster_inertia


def test_clusters_sample_pickups_and_writes_centres(spark, large_data, tmp_path):
    pickups_df = pickup_clusters(spark, large_data, str(tmp_path / "centres"))
    assert_good_clusters(pickups_df)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "centres")).groupBy().sum("pickups")
    ) == [(pickups_df.count(),)]


def test_clustering_handles_tiny_cities_and_antimeridian(spark):
    rng = random.Random(8)
    antimeridian_locations = [
        ("Astride", rng.gauss(-12, 0.01), math.remainder(rng.gauss(180, 0.01), 360))
        for _ in range(200)
    ]
    locations = [
        *antimeridian_locations,
        ("Single", 1.0, 1.0),
        *[("Same", 2.0, 2.0)] * 5,
    ]
    events = [
        step(
            0,
            "REQUESTED",
            f"trip-{n}",
            origin_country="Land",
            origin_city=city,
            origin_lat=lat,
            origin_lon=lon,
        )
        for n, (city, lat, lon) in enumerate(
            [*locations, (None, 3.0, 3.0), ("Lost", 0.0, 0.0)]
        )
    ]
    pickups_df = cluster_pickups(lifecycle_table(spark, events * 2))
    assert pickups_df.count() == len(locations)
    assert_good_clusters(pickups_df)


def test_injected_route_anomalies_get_highest_scores_and_correct_reasons(spark):
    straight_route = [(30 * n, 10 + 0.002 * n, 20.0) for n in range(11)]
    anomalous_routes = {
        "detour": [
            (30 * n, 10 + 0.0005 * n, 20 + 0.002 * min(n, 40 - n)) for n in range(41)
        ],
        "stops": [
            *straight_route,
            *((300 + 60 * n, 10.02, 20.0) for n in range(1, 20)),
        ],
        "speed": [(time / 4, lat, lon) for time, lat, lon in straight_route],
        "signal_loss": [
            (time + 3000 * (time > 100), lat, lon) for time, lat, lon in straight_route
        ],
        "wrong_destination": [
            (time, 20 - lat, lon) for time, lat, lon in straight_route
        ],
    }
    routes = {**{f"normal-{n}": straight_route for n in range(40)}, **anomalous_routes}
    points = [
        point(*waypoint, trip_id=trip_id)
        for trip_id, route in routes.items()
        for waypoint in route
    ]
    destination = {"destination_lat": 10.02, "destination_lon": 20.0}
    events = [
        step(0, status, trip_id, **destination)
        for trip_id in routes
        for status in ("REQUESTED", "COMPLETED")
    ]

    scores_df = score_routes(
        points_table(spark, [*points, point(0, trip_id="one-point")]),
        lifecycle_table(spark, events),
    )
    rows = collect_sorted_rows(scores_df.select("trip_id", "main_reason", "risk_score"))
    assert len(rows) == len(routes) + 1
    for trip_id, reason, risk_score in rows:
        assert (
            (reason == trip_id and 0.9 < risk_score <= 1)
            if trip_id in anomalous_routes
            else 0 <= risk_score < 0.01
        )


def test_proposes_only_multi_trip_incident_hotspots_outside_known_zones(spark):
    def build_trip_points(trip_id, gap_indices):
        times = [
            30 * n + 600 * sum(n > gap_index for gap_index in gap_indices)
            for n in range(30)
        ]
        return [
            point(time, 10.002 + 0.004 * n, 20.002, trip_id=trip_id)
            for n, time in enumerate(times)
        ]

    tunnel_index = 5
    known_zone_index = 15
    fraud_index = 6
    trips = [
        build_trip_points(
            f"trip-{n}", [tunnel_index, known_zone_index] if n < 10 else []
        )
        for n in range(30)
    ] + [build_trip_points("broken", [22, 23, 24])]
    payments = [
        payment(n, 10.002 + 0.004 * fraud_index, 20.002, trip_id=f"trip-{n}")
        for n in range(8)
    ]
    proposals_df = propose_zones(
        points_table(spark, [row for trip in trips for row in trip]),
        payments_table(spark, payments),
        table(
            spark, PAYMENT_REVIEW, [(n, f"payment-{n}", None, n > 0) for n in range(8)]
        ),
        zones_table(spark, [square_zone(1, 10 + 0.004 * known_zone_index, 20, 0.004)]),
    )
    assert collect_sorted_rows(
        proposals_df.select("cells", "signal_losses", "long_stops", "frauds")
    ) == [(2, 10, 0, 7)]

    proposed_zones = ZoneIndex(
        proposals_df.selectExpr("1L AS zone_id", "'proposed' AS hazard", "ring")
    )
    matched_df = proposed_zones.containing(
        points_table(spark, build_trip_points("later", []))
    )
    assert collect_sorted_rows(matched_df.select("event_id")) == [
        (f"point-{30 * tunnel_index}",),
        (f"point-{30 * fraud_index}",),
    ]


def test_detects_hotspot_spanning_grid_corner(spark):
    locations = [
        (10 + lat_sign * 0.001, 20 + lon_sign * 0.001)
        for lat_sign in (-1, 1)
        for lon_sign in (-1, 1)
    ]
    signal_loss_points = [
        point(time, *location, trip_id=f"silent-{location}")
        for location in locations
        for time in (0, 600)
    ]
    normal_points = [point(0, 11 + 0.01 * n, trip_id=f"calm-{n}") for n in range(200)]
    empty_dfs = (
        payments_table(spark, []),
        table(spark, PAYMENT_REVIEW, []),
        zones_table(spark, []),
    )
    proposals_df = propose_zones(
        points_table(spark, signal_loss_points + normal_points), *empty_dfs
    )
    assert collect_sorted_rows(
        proposals_df.selectExpr("cells", "signal_losses", "by_chance < 0.01")
    ) == [(4, 4, True)]


def test_uniform_incidents_yield_no_proposals_despite_high_traffic_known_zone(spark):
    rng = random.Random(0)
    visits = [
        (n, 10.002 + 0.004 * rng.randrange(300), 600 if rng.random() < 0.1 else 30)
        for n in range(6000)
    ]
    visits += [(n, 50.002, 30) for n in range(6000, 36_000)]
    points = [
        point(time, lat, trip_id=f"trip-{n}")
        for n, lat, gap in visits
        for time in (0, gap)
    ]
    empty_dfs = payments_table(spark, []), table(spark, PAYMENT_REVIEW, [])
    assert propose_zones(
        points_table(spark, points),
        *empty_dfs,
        zones_table(spark, [square_zone(1, 50, 19, 2)]),
    ).isEmpty()


def test_detects_suburban_hotspots_in_sample_data(spark, large_data):
    proposals = (
        danger_zone_discovery(spark, large_data, fleet="suburb").toArrow().to_pandas()
    )
    assert (proposals.incidents > 2 * proposals.expected).all()
    assert set(proposals[list(INCIDENT_KINDS)].idxmax(axis=1)) == set(INCIDENT_KINDS)
