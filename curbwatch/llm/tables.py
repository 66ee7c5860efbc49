"""Helpers for reading corpus tables, keying their rows and materializing intermediate results as scratch tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.session import session_options
from curbwatch.sources.tables import table_path
from curbwatch.storage import RollingTable

# Other Parquet writers may use different integer widths, and leave all-null columns untyped.
_COLUMN_TYPES = {
    "documents": {"doc_id": "long", "text": "string", "source": "string"},
    "labels": {"doc_id": "long", "toxic": "int"},
    "embeddings": {"vec_id": "long"},
}

# Ids may be null or duplicated, so results are joined back to documents on a composite key of id and text hashes.
DOC_KEY = ["id_hash", "text_hash"]

# Word delimiters: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_SCRATCH_OPTIONS = {
    # Once a step's result is in shared storage, its shuffle files are no longer needed, even for recovery.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows can be wide. Small row groups bound reader and writer memory usage.
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `documents`, `labels` or `embeddings`, casting known columns to their expected types."""
    df = spark.read.parquet(table_path(data_dir, name))
    types = _COLUMN_TYPES[name]
    return df.withColumns(
        {column: df[column].cast(types[column]) for column in types.keys() & df.columns}
    )


def sanitized_text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def doc_key() -> list[Column]:
    """Return the `DOC_KEY` columns, which are never null. Only duplicate rows share a key."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`. Each task drops local duplicates before the shuffle."""
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    )
    return ranked.filter("rank = 1").drop("rank")


def serialize_non_text_columns(struct_col: str) -> Column:
    """Serialize a document struct to JSON without `text`, as a tiebreaker for rows with the same id and text."""
    return F.to_json(F.col(struct_col).dropFields("text"))


def materialize(df: DataFrame, table: RollingTable | str) -> DataFrame:
    """Write `df` to shared storage, as a new scratch table named `table` or the next version of a `RollingTable`."""
    with session_options(df.sparkSession, _SCRATCH_OPTIONS):
        return (RollingTable(table) if isinstance(table, str) else table).replace(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split across all cores. Return larger inputs unchanged."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(num_cores)
        if estimated_bytes < num_cores * min_split_bytes
        else df
    )


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the total size in bytes of a string or binary column."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0
