"""Detect outliers in live price quotes using the saved fare model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.models.fare import QUOTE_COLUMNS, with_predicted_price, train_fare_model
from curbwatch.operators.decoding import MESSAGE_ID, lifecycle_rows
from curbwatch.schemas import Feed
from curbwatch.sinks.tables import StreamTable
from curbwatch.sources.tables import read_table
from curbwatch.streaming.app import StreamApp
from curbwatch.streaming.replay import replay


def add_quote_checks(
    app: StreamApp, fare_model_path: str, max_factor: float = 3
) -> StreamTable:
    """Append ride requests whose price is an outlier under the saved fare model to the `odd_quotes` table.

    An outlier is over `max_factor` times higher or lower than predicted. The job is stateless and needs no shuffle.
    """
    if not fare_model_path:
        raise ValueError("This job needs a saved fare model")
    lifecycle_events = lifecycle_rows(
        app.messages_in_any_order(Feed.LIFECYCLE), keep=MESSAGE_ID
    )
    quotes = with_predicted_price(lifecycle_events, fare_model_path)
    ratio = F.col("estimated_price") / F.col("predicted_price")
    outliers = quotes.filter(~ratio.between(1 / max_factor, max_factor))
    return app.add_table(
        "odd_quotes", outliers.select(*MESSAGE_ID, *QUOTE_COLUMNS, "predicted_price")
    )


def fare_outlier_stream(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return live quotes over three times higher or lower than predicted for their route, ride type and time.

    If `model_path` is not given, a fare model is first trained on the lifecycle archive.
    """
    model_path = model_path or train_fare_model(
        read_table(spark, data_dir, "lifecycle_history")
    )
    job = partial(add_quote_checks, fare_model_path=model_path)
    return replay(spark, data_dir, [Feed.LIFECYCLE], job, keeps_state=False).read()
