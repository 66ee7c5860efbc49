"""Data-quality rules for the lifecycle archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import valid_position
from curbwatch.functions.times import parse_iso_timestamp
from curbwatch.functions.values import is_not_true, finite_or_null, is_null_or_empty
from curbwatch.sources.tables import read_table
from curbwatch.storage import scratch_path


def lifecycle_rules() -> dict[str, Column]:
    """Return a mapping from each rule name to its failure condition."""
    return {
        "missing_id": is_null_or_empty("event_id") | is_null_or_empty("trip_id"),
        "bad_time": parse_iso_timestamp("timestamp_utc").isNull(),
        "bad_origin": is_not_true(valid_position("origin_")),
        "bad_destination": is_not_true(valid_position("destination_")),
        "bad_price": is_not_true(finite_or_null("estimated_price") >= 0),
        "bad_currency": is_not_true(F.col("currency").rlike(r"\A[A-Z]{3}\z")),
        "type_mismatch": is_not_true(F.expr("event_type = concat('TRIP_', status)")),
    }


def validate_lifecycle(lifecycle: DataFrame, output: str) -> DataFrame:
    """Split rows into clean and quarantine tables, and return failure counts per schema version and rule.

    A single pass writes both `<output>/quality=clean` and `<output>/quality=quarantine`. For quarantined rows,
    `broken_rules` lists the failed rules.
    """
    rules = lifecycle_rules()
    failed_rules = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    validated = lifecycle.withColumn("broken_rules", failed_rules).withColumn(
        "quality", F.expr("if(size(broken_rules) = 0, 'clean', 'quarantine')")
    )
    validated.write.partitionBy("quality").parquet(output)

    stored = lifecycle.sparkSession.read.schema(validated.schema).parquet(output)
    failure_counts = [
        F.count_if(F.array_contains("broken_rules", name)).alias(name) for name in rules
    ]
    return (
        stored.groupBy("schema_version")
        .agg(F.count("*").alias("rows_checked"), *failure_counts)
        .unpivot(
            ["schema_version", "rows_checked"], list(rules), "rule_name", "rows_failed"
        )
        .select("schema_version", "rule_name", "rows_checked", "rows_failed")
    )


def lifecycle_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the lifecycle archive, quarantine invalid rows and report rule failures per schema version."""
    lifecycle = read_table(spark, data_dir, "lifecycle_history")
    return validate_lifecycle(
        lifecycle, output or scratch_path(spark, "lifecycle_checked")
    )
