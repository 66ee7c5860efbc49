"""Date-partitioned tables whose partitions can be overwritten independently."""

from pyspark.sql import DataFrame


def overwrite_daily_partitions(
    df: DataFrame, path: str, date_column: str = "ingest_date"
) -> DataFrame:
    """Overwrite the date partitions present in `df` and return the full table.

    Other partitions are unchanged. The rebalance hint coalesces small partitions into one file each and splits
    large ones into evenly sized files.
    """
    writer = df.hint("rebalance", date_column).write.partitionBy(date_column)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
