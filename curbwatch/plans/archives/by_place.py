"""A copy of the GPS archive clustered by location, so that spatial queries read only a few files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import z_order
from curbwatch.sources.tables import read_table
from curbwatch.storage import write_table


def cluster_by_place(archive: DataFrame, output: str | None = None) -> DataFrame:
    """Write all rows sorted by their Z-order index, added as `z_cell`, and return the written table.

    Each file and row group covers a small area, so Parquet statistics enable data skipping for plain filters on
    `lat` and `lon`. Rows without a valid position have a null `z_cell` and sort first.
    """
    indexed = archive.withColumn("z_cell", z_order())
    # Salt by input partition ID to split hot cells and heavily duplicated rows. Unlike a random salt, this is
    # stable across task retries.
    repartitioned = indexed.withColumn(
        "_reader", F.spark_partition_id()
    ).repartitionByRange("z_cell", "_reader")
    return write_table(
        repartitioned.drop("_reader").sortWithinPartitions("z_cell"), output
    )


def geo_archive_by_place(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Z-ordered copy of the GPS archive for fast spatial queries."""
    return cluster_by_place(read_table(spark, data_dir, "geo_history"), output)
