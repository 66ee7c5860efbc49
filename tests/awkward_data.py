"""Generate a random dataset of edge cases: ties, boundary values, poles, the antimeridian and malformed values.

All data is synthetic, including the cards and the corrupted payloads.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from curbwatch.functions.values import TRIP_STATUSES
from curbwatch.schemas import TABLE_SCHEMAS
from curbwatch.sources.tables import table_path
from tests.builders import zone

# Points and polygon vertices share a grid that doubles represent exactly, so many points fall exactly on an edge.
GRID_STEP_DEG = 1 / 1024
BASE_COORDINATES = [
    (0, 0),
    (0, 0),
    (10, 180 - 7 * GRID_STEP_DEG),
    (10, -180 + 7 * GRID_STEP_DEG),
    (90 - 8 * GRID_STEP_DEG, 20),
    (-45, -70),
]
EDGE_CASE_IDS = ["", " ", "é", "é", "\U0001f600", "￮", "o'x", "a,b"]
EDGE_CASE_TIMESTAMPS = [
    "",
    "2025-02-30T00:00:00Z",
    "2025-03-03T24:00:00Z",
    "1969-12-31T23:59:59.5Z",
    "2031-01-01T00:00:00Z",
]
ARCHIVE_DAYS = [(2, 25), (3, 1), (3, 3)]
TOPIC_DAYS = [(3, 3), (3, 5), (3, 6), (3, 8)]


def write_edge_case_data(data_dir: str, seed: int) -> None:
    generator = EdgeCaseGenerator(seed)
    tables = {
        "geo_messages": generator.topic(generator.point, 2500),
        "lifecycle_messages": generator.topic(generator.step, 1000),
        "payment_messages": generator.topic(generator.payment, 400),
        "geo_history": generator.archive(generator.point, 2200),
        "lifecycle_history": generator.archive(generator.step, 1200),
        "payment_history": generator.archive(generator.payment, 400),
        "danger_zones": [
            *map(generator.zone, range(24)),
            zone(99, [(-60, -100), (-60, 100), (2 * GRID_STEP_DEG, GRID_STEP_DEG)]),
        ],
        "payment_reviews": [generator.review(review_id) for review_id in range(250)],
    }
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])),
            table_path(data_dir, name),
        )


class EdgeCaseGenerator(random.Random):
    def mostly(self, value, *edge_cases):
        return self.choice([None, *edge_cases]) if self.random() < 0.07 else value

    def one_of(self, cardinality: int) -> str | None:
        return self.mostly(
            str(min(self.randrange(cardinality), self.randrange(cardinality))),
            *EDGE_CASE_IDS,
        )

    def roughly(self, seconds: int) -> timedelta:
        return timedelta(seconds=seconds, microseconds=self.choice([0, 0, 0, 0, 1, -1]))

    def instant(self, days: list[tuple[int, int]]) -> datetime:
        seconds = self.choice([30, 30, 600]) * self.randrange(-20, 20)
        return datetime(2025, *self.choice(days), tzinfo=UTC) + self.roughly(seconds)

    def near(self, center: tuple[float, float]) -> tuple[float, float]:
        return tuple(
            degrees + GRID_STEP_DEG * self.randrange(-7, 8) for degrees in center
        )

    def position(self) -> dict:
        lat, lon = (
            (GRID_STEP_DEG, GRID_STEP_DEG)
            if self.random() < 1 / 3
            else self.near(self.choice(BASE_COORDINATES))
        )
        return {
            "lat": self.mostly(lat, math.nan, 91.0, 90.0),
            "lon": self.mostly(lon, math.inf, -180.0, -0.0),
        }

    def money(self, amount_field: str) -> dict:
        amount = self.mostly(float(self.randrange(1, 5)), 0.0, -1.0, math.nan, math.inf)
        return {
            amount_field: amount,
            "currency": self.mostly(self.choice(["AAA", "BBB"]), "aaa", "AAA\n"),
        }

    def event(self, event_time: datetime, **id_cardinalities: int) -> dict:
        local_time = event_time.astimezone(
            timezone(timedelta(minutes=self.choice([0, -210])))
        )
        timestamp = self.mostly(
            local_time.isoformat().replace("+00:00", "Z"), *EDGE_CASE_TIMESTAMPS
        )
        ids = {
            f"{name}_id": self.one_of(cardinality)
            for name, cardinality in id_cardinalities.items()
        }
        return {
            **ids,
            "timestamp_utc": timestamp,
            "schema_version": self.mostly("1.0", "2"),
        }

    def point(self, event_time: datetime) -> dict:
        status = self.mostly("PROGRESS", "PICKUP")
        return {
            **self.event(event_time, event=900, trip=25, user=6, driver=9),
            **self.position(),
            "status": status,
        }

    def step(self, event_time: datetime) -> dict:
        status = self.mostly(self.choice(TRIP_STATUSES), "", "Started")
        locations = {
            endpoint: {
                **self.position(),
                "city": self.one_of(2),
                "country": self.one_of(2),
            }
            for endpoint in ("origin", "destination")
        }
        trip_fields = {
            "status": status,
            "event_type": self.mostly(f"TRIP_{status}"),
            "ride_type": self.one_of(2),
        }
        base_fields = self.event(event_time, event=600, trip=200, user=6, driver=9)
        return {
            **base_fields,
            **trip_fields,
            **locations,
            **self.money("estimated_price"),
        }

    def payment(self, event_time: datetime) -> dict:
        base_fields = self.event(
            event_time, payment=300, trip=240, user=250, driver=12, card=400
        )
        return {**base_fields, **self.position(), **self.money("amount")}

    def review(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "payment_id": self.one_of(300),
            "is_fraud": self.mostly(self.random() < 0.3),
        }

    def zone(self, zone_id: int) -> dict:
        center = self.choice(BASE_COORDINATES)
        vertices = [self.near(center) for _ in range(self.randrange(2, 8))]
        return zone(
            zone_id,
            self.mostly(vertices, [], [*vertices, vertices[0]], [*vertices, (None, 1)]),
        )

    def archive(self, event_factory, count: int) -> list[dict]:
        rows = []
        for _ in range(count):
            row = event_factory(event_time := self.instant(ARCHIVE_DAYS))
            nested = {
                name: value for name, value in row.items() if isinstance(value, dict)
            }
            flattened = {
                f"{name}_{key}": value
                for name, struct in nested.items()
                for key, value in struct.items()
            }
            rows.append({**row, **flattened, "kafka_ts": event_time})
        return rows + self.sample(rows, count // 8)

    def topic(self, event_factory, count: int) -> list[dict]:
        events = [
            (event_time := self.instant(TOPIC_DAYS), event_factory(event_time))
            for _ in range(count)
        ]
        offsets, rows = [0, 5, 10**12], []
        for event_time, payload in events + self.sample(events, count // 4):
            partition = self.randrange(len(offsets))
            offsets[partition] += self.choice([1] * 9 + [4])
            encoded = (
                json.dumps(payload)
                .replace("NaN", '"NaN"')
                .replace("Infinity", '"Infinity"')
                .encode()
            )
            truncated = encoded[: self.randrange(len(encoded))]
            rows.append(
                {
                    "msg_partition": partition,
                    "msg_offset": offsets[partition],
                    "msg_timestamp": event_time
                    + self.roughly(self.choice([0, 0, 0, 30, 600, 3600, -3600])),
                    "msg_key": self.mostly(
                        (payload["trip_id"] or "").encode(), b"\xff"
                    ),
                    "msg_value": self.mostly(
                        encoded,
                        b"",
                        b"7",
                        truncated,
                        b"[" + encoded + b"]",
                        b" \n" + encoded,
                        encoded + encoded,
                    ),
                }
            )
        return rows
