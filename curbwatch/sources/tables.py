"""Readers for the data directory tables listed in `curbwatch.schemas.TABLE_SCHEMAS`."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.schemas import TABLE_SCHEMAS, Feed


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, fleet: str | None = None
) -> DataFrame:
    """Read a table with an explicit schema to avoid an inference job. With `fleet`, read `<fleet>_<name>`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, f"{fleet}_{name}" if fleet else name)
    )


def read_messages(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the stored messages of one topic."""
    return read_table(spark, data_dir, f"{feed}_messages")


def read_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored messages of all topics, with a `feed` column identifying the source."""
    return union_feeds(lambda feed: read_messages(spark, data_dir, feed))


def union_feeds(read_feed: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union one table or stream per feed, adding a `feed` column that identifies the source."""
    return reduce(
        DataFrame.unionByName,
        (read_feed(feed).withColumn("feed", F.lit(feed.value)) for feed in Feed),
    )
