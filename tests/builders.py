"""Builders for small synthetic test inputs. Times are given as seconds after `START`."""

import hashlib
import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbwatch import schemas
from curbwatch.schemas import Feed
from curbwatch.sinks.base import BatchSink
from curbwatch.sources.tables import table_path
from curbwatch.sources.topics import FolderSource
from curbwatch.storage import Folder
from curbwatch.streaming.app import StreamApp

START = datetime(2025, 3, 3)
MINUTE, HOUR, DAY = 60, 3600, 86_400
TICK = 1e-6


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def to_iso_timestamp(seconds: float) -> str:
    return f"{at(seconds).isoformat()}Z"


def generate_event_ids(alerting: bool) -> list[str]:
    """Return event IDs whose deterministic hash score is below 0.1 if `alerting`, and at least 0.1 otherwise."""
    scores = {
        f"id-{n}": int(hashlib.md5(f"42:id-{n}".encode()).hexdigest()[:13], 16) / 2**52
        for n in range(100, 400)
    }
    return [event_id for event_id, score in scores.items() if (score < 0.1) == alerting]


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def point(seconds: float, lat: float = 10.0, lon: float = 20.0, **fields) -> dict:
    ids = {
        "event_id": f"point-{seconds}",
        "trip_id": "trip",
        "user_id": "rider",
        "driver_id": "driver",
    }
    return {
        **ids,
        "timestamp_utc": to_iso_timestamp(seconds),
        "lat": lat,
        "lon": lon,
        "status": "PROGRESS",
        **fields,
    }


def step(seconds: float, status: str, trip_id: str = "trip", **fields) -> dict:
    ids = {"event_id": f"step-{seconds}", "trip_id": trip_id, "user_id": "rider"}
    return {
        **ids,
        "timestamp_utc": to_iso_timestamp(seconds),
        "status": status,
        "event_type": f"TRIP_{status}",
        **fields,
    }


def payment(seconds: float, lat: float = 10.0, lon: float = 20.0, **fields) -> dict:
    ids = {
        "payment_id": f"payment-{seconds}",
        "trip_id": "trip",
        "user_id": "rider",
        "driver_id": "driver",
    }
    return {
        **ids,
        "timestamp_utc": to_iso_timestamp(seconds),
        "lat": lat,
        "lon": lon,
        "amount": 5.0,
        "currency": "AAA",
        **fields,
    }


def zone(
    zone_id: int, vertices: list[tuple] | None, hazard: str | None = "flooding"
) -> dict:
    ring = vertices and [{"lat": lat, "lon": lon} for lat, lon in vertices]
    return {"zone_id": zone_id, "hazard": hazard, "ring": ring}


def square_zone(zone_id: int, south: float, west: float, side: float) -> dict:
    return zone(
        zone_id,
        [
            (south, west),
            (south, west + side),
            (south + side, west + side),
            (south + side, west),
        ],
    )


def message(
    payload: dict | bytes | None,
    seconds: float = 0,
    offset: int = 0,
    partition: int = 0,
    key=None,
) -> dict:
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    metadata = {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_timestamp": at(seconds),
    }
    return {**metadata, "msg_key": key, "msg_value": value}


def points_table(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(
        spark, schemas.GEO_ARCHIVE, ({"kafka_ts": START, **row} for row in rows)
    )


def lifecycle_table(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, schemas.LIFECYCLE_ARCHIVE, rows)


def payments_table(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, schemas.PAYMENT_EVENT, rows)


def zones_table(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, schemas.DANGER_ZONE, rows)


def messages_table(
    spark: SparkSession, payloads: Iterable[dict | bytes | None]
) -> DataFrame:
    """Create a DataFrame with one message per payload, using the payload's index as its offset."""
    return table(
        spark,
        schemas.MESSAGE,
        (message(payload, offset=index) for index, payload in enumerate(payloads)),
    )


@contextmanager
def crash_after_write(kind: type[BatchSink]) -> Iterator[None]:
    """Patch a sink class to fail after writing a batch but before checkpointing, and assert that the block raises."""
    original_write_batch = kind.write_batch

    def write_and_crash(sink: BatchSink, df: DataFrame, batch_id: int) -> None:
        original_write_batch(sink, df, batch_id)
        raise RuntimeError("simulated crash")

    with patch.object(kind, "write_batch", write_and_crash):
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            yield


class TopicHarness:
    """Publishes test messages to three file-backed topics and builds streaming applications that consume them."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark, self.root = spark, root
        self.data_dir = str(root / "data")
        self._sent = 0

    def send(self, feed: Feed, *records: tuple[float, dict | bytes | None]) -> Path:
        """Append (broker time, payload) records to the topic as one new Parquet file."""
        rows = [
            message(payload, broker_time, self._sent + index)
            for index, (broker_time, payload) in enumerate(records)
        ]
        path = (
            Path(table_path(self.data_dir, f"{feed}_messages"))
            / f"{self._sent}.parquet"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = path.with_name("_draft")
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schemas.MESSAGE)), temp_path
        )
        self._sent += len(rows) + 1
        return temp_path.rename(path)

    def app(self, starting_offsets: str = "earliest", **options) -> StreamApp:
        """Build a new application on the same checkpoints and outputs, as a restarted process would."""
        sources = {
            feed: FolderSource(
                table_path(self.data_dir, f"{feed}_messages"), starting_offsets
            )
            for feed in Feed
        }
        root = Folder(self.spark, str(self.root))
        return StreamApp(
            self.spark,
            sources,
            root / "checkpoints",
            root / "outputs",
            state_partitions=2,
            **options,
        )
