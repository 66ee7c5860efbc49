"""Compaction of the GPS archive into daily partitions, removing duplicates left by retried batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.times import utc_date
from curbwatch.sinks.daily import overwrite_daily_partitions
from curbwatch.sources.tables import read_table
from curbwatch.storage import scratch_path


class RowCountMismatch(RuntimeError):
    """Raised when a rewritten table's row counts do not reconcile with its source."""


def compact_archive(archive: DataFrame, output: str) -> DataFrame:
    """Write deduplicated rows partitioned by ingest date, with each row's occurrence count in `copies`.

    Rerunning overwrites the same partitions. Raises `RowCountMismatch` if the sum of `copies` for any date
    differs from that date's input row count.
    """
    source = archive.withColumn("ingest_date", utc_date("kafka_ts"))
    compacted = overwrite_daily_partitions(
        source.groupBy(*source.columns).agg(F.count("*").alias("copies")), output
    )
    validate_row_counts(source, compacted)
    return compacted


def validate_row_counts(source: DataFrame, compacted: DataFrame) -> None:
    """Raise if the row count of any `ingest_date` in `source` differs from its sum of `copies` in `compacted`."""
    expected = source.groupBy("ingest_date").agg(F.count("*").alias("expected"))
    actual = compacted.groupBy("ingest_date").agg(F.sum("copies").alias("found"))
    mismatch = (
        expected.join(actual, "ingest_date", "left")
        .filter("NOT expected <=> found")
        .first()
    )
    if mismatch:
        raise RowCountMismatch(
            f"{mismatch.ingest_date} has {mismatch.expected} rows, but {mismatch.found or 0} were stored"
        )


def geo_archive_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the GPS archive, partitioned by day."""
    return compact_archive(
        read_table(spark, data_dir, "geo_history"),
        output or scratch_path(spark, "geo_by_day"),
    )
