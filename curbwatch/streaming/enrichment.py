"""Enrich the GPS stream with trip details from the lifecycle stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbwatch.operators.asof import asof_join
from curbwatch.operators.decoding import DELIVERY_ORDER, MESSAGE_ID
from curbwatch.operators.spans import TimeSpan
from curbwatch.schemas import Feed
from curbwatch.sinks.base import MultiplexedStreams
from curbwatch.sinks.tables import BatchTable, LookbackTable
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.replay import replay
from curbwatch.streaming.timeliness import (
    EVENT_TIME_DELAY,
    SLOW_TRIGGER_INTERVAL,
    emit_elapsed_periods,
    read_timely_events,
)

_POINT_COLUMNS = (*MESSAGE_ID, "event_id", "trip_id", "event_time")
_REQUEST_DETAIL_COLUMNS = ("ride_type", "origin_city", "estimated_price", "currency")
_LOOKBACK = timedelta(hours=2)


def add_trip_enrichment(app: StreamApp) -> BatchTable:
    """Append each on-time GPS message to `geo_enriched`, with its trip request from the preceding two hours.

    A stream-stream join would pair every point with every request of its trip in a single task. Instead, points
    and requests are buffered in tables as they arrive. Once both topics have advanced far enough that no more
    requests can arrive for a point, an as-of join selects the matching one.
    """
    points = read_timely_events(app, Feed.GEO, ["event_id", "trip_id"]).select(
        *_POINT_COLUMNS, "msg_timestamp"
    )
    requests = (
        read_timely_events(
            app,
            Feed.LIFECYCLE,
            ["trip_id", "status", "origin", *_REQUEST_DETAIL_COLUMNS],
        )
        .filter("status = 'REQUESTED'")
        .withColumn("origin_city", F.col("origin.city"))
        .select("trip_id", "event_time", *DELIVERY_ORDER, *_REQUEST_DETAIL_COLUMNS)
    )
    point_buffer = LookbackTable(
        app.outputs / "trip_points", points.schema, "msg_timestamp"
    )
    request_buffer = LookbackTable(
        app.outputs / "trip_requests", requests.schema, "msg_timestamp"
    )
    request_details = requests.selectExpr(
        "event_time AS requested_at", *_REQUEST_DETAIL_COLUMNS
    )
    table = BatchTable(
        app.outputs / "geo_enriched",
        StructType([*points.select(*_POINT_COLUMNS).schema, *request_details.schema]),
    )

    def enrich_batch(periods: DataFrame, batch_id: int) -> None:
        point_span = TimeSpan.of(periods, "since", "until")
        request_span = point_span.widened(
            before=_LOOKBACK + EVENT_TIME_DELAY, after=EVENT_TIME_DELAY
        )
        enriched = attach_requests(
            point_buffer.during(point_span).select(*_POINT_COLUMNS),
            request_buffer.during(request_span),
        )
        table.write_batch(enriched, batch_id)
        # Periods are processed in order, so neither a retry nor a later batch needs older data.
        point_buffer.release_before(point_span)
        request_buffer.release_before(request_span)

    topics = [app.messages(Feed.GEO), app.messages(Feed.LIFECYCLE)]
    elapsed_periods = emit_elapsed_periods(
        app, topics, "msg_timestamp", EVENT_TIME_DELAY
    )
    branches = MultiplexedStreams(
        (points, point_buffer.write_batch),
        (requests, request_buffer.write_batch),
        (elapsed_periods, enrich_batch),
    )
    app.add(
        "geo_enriched", branches.rows, branches, trigger_interval=SLOW_TRIGGER_INTERVAL
    )
    return table


def attach_requests(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Left join each point to its trip's earliest request in the two hours up to and including its event time."""
    unique_requests = (
        requests.groupBy("trip_id", F.col("event_time").alias("requested_at"))
        .agg(
            F.min_by(
                F.struct(*_REQUEST_DETAIL_COLUMNS), F.struct(*DELIVERY_ORDER)
            ).alias("details")
        )
        .select("trip_id", "requested_at", "details.*")
    )
    points_with_lookback = points.withColumn(
        "earliest", F.col("event_time") - F.lit(_LOOKBACK)
    )
    joined = asof_join(
        points_with_lookback,
        unique_requests,
        ["trip_id"],
        "earliest",
        "requested_at",
        "forward",
    )
    request_exprs = (
        f"if(requested_at <= event_time, {name}, NULL) AS {name}"
        for name in ("requested_at", *_REQUEST_DETAIL_COLUMNS)
    )
    return joined.selectExpr(*points.columns, *request_exprs)


def geo_trip_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time GPS messages enriched with the ride type, city and price from their trip request."""
    return replay(
        spark, data_dir, [Feed.GEO, Feed.LIFECYCLE], add_trip_enrichment
    ).read()
