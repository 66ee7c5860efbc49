import math
import random
from itertools import pairwise

from curbwatch.plans.zones.approaches import find_zone_approaches
from tests.builders import at, point, points_table, square_zone, zone, zones_table
from tests.comparison import collect_sorted_rows

# The south-west corners of square zones, one on each side of the antimeridian.
CORNERS = {1: (10, 179.988), 2: (10, -179.998)}
SIDE = 0.01


def find_containing_zones(lat: float, lon: float) -> set[int]:
    lon = math.remainder(lon, 360)
    return {
        zone_id
        for zone_id, (south, west) in CORNERS.items()
        if 0 < lat - south < SIDE and 0 < lon - west < SIDE
    }


def compute_warnings_sequentially(track: list[tuple]):
    for (prev_time, prev_lat, prev_lon), (current_time, lat, lon) in pairwise(track):
        extrapolation_factor = 60 / (current_time - prev_time)
        predicted_zones = find_containing_zones(
            lat + (lat - prev_lat) * extrapolation_factor,
            lon + (lon - prev_lon) * extrapolation_factor,
        )
        for zone_id in (
            predicted_zones - find_containing_zones(lat, lon)
            if current_time - prev_time <= 120
            else []
        ):
            lead_times = [
                time - current_time
                for time, *coord in track
                if 0 < time - current_time <= 180
                and zone_id in find_containing_zones(*coord)
            ]
            yield zone_id, at(current_time), bool(lead_times), min(
                lead_times, default=None
            )


def test_approach_warnings_match_sequential_reference(spark):
    rng = random.Random(4)

    def generate_random_walk():
        time, lat, lon = 0, 10.005, 180
        for _ in range(40):
            time += rng.choice([20, 45, 120, 121])
            lat = lat + rng.uniform(-0.003, 0.003)
            lon = lon + rng.uniform(-0.003, 0.003)
            yield time, lat, lon

    tracks = {f"trip-{n}": list(generate_random_walk()) for n in range(12)}
    points = [
        point(time, lat, math.remainder(lon, 360), trip_id=trip)
        for trip in tracks
        for time, lat, lon in tracks[trip]
    ]
    invalid_points = [
        point(1, None, trip_id="trip-0"),
        point(2, timestamp_utc="soon", trip_id="trip-0"),
        point(3, trip_id=None),
    ]
    zones = [
        *(square_zone(zone_id, *corner, SIDE) for zone_id, corner in CORNERS.items()),
        zone(3, None),
    ]

    expected = sorted(
        (trip, *warning)
        for trip, track in tracks.items()
        for warning in compute_warnings_sequentially(track)
    )
    assert {entered_zone for *_, entered_zone, _ in expected} == {True, False}
    assert (
        collect_sorted_rows(
            find_zone_approaches(
                points_table(spark, points * 2 + invalid_points),
                zones_table(spark, zones),
            )
        )
        == expected
    )
