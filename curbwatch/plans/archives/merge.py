"""Insert-only merge that repairs the GPS archive by adding missing events from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators.decoding import DELIVERY_ORDER, geo_rows
from curbwatch.schemas import GEO_ARCHIVE, Feed
from curbwatch.sources.tables import read_messages, read_table
from curbwatch.storage import Folder, scratch_path


def find_missing_events(archive: DataFrame, messages: DataFrame) -> DataFrame:
    """Return an archive row for each event ID missing from the archive, built from its first delivered message."""
    first_deliveries = (
        geo_rows(messages, keep=DELIVERY_ORDER)
        .filter("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(
            F.min_by(F.struct(*GEO_ARCHIVE.names[1:]), F.struct(*DELIVERY_ORDER)).alias(
                "first"
            )
        )
    )
    existing_ids = archive.select("event_id").distinct()
    return first_deliveries.join(existing_ids, "event_id", "left_anti").select(
        "event_id", "first.*"
    )


def merge_messages(target_path: str, messages: DataFrame) -> DataFrame:
    """Append missing events to the archive at `target_path` and return the full archive.

    The merge is idempotent and never modifies existing rows.
    """
    reader = messages.sparkSession.read.schema(GEO_ARCHIVE)
    find_missing_events(reader.parquet(target_path), messages).write.mode(
        "append"
    ).parquet(target_path)
    return reader.parquet(target_path)


def initialize_archive(target: Folder, df: DataFrame) -> None:
    """Atomically seed an archive with `df`, unless it already contains data.

    Raises `FileExistsError` if an unfinished write is found: its output may be incomplete, and the next write would
    commit its leftover files.
    """
    if (target / "_temporary").exists():
        raise FileExistsError(
            f"A write to {target.path} is under way or has crashed; choose another folder"
        )
    if not target.exists():
        target.parent().add_table(target.path.rpartition("/")[2], df)
    elif not target.children():
        df.write.mode("append").parquet(target.path)


def geo_archive_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the topic's events into a copy of the GPS archive, or into the existing archive at `output`."""
    target_path = output or scratch_path(spark, "geo_events")
    initialize_archive(
        Folder(spark, target_path), read_table(spark, data_dir, "geo_history")
    )
    return merge_messages(target_path, read_messages(spark, data_dir, Feed.GEO))
