"""Column expressions for scores, ids and scalar value checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip statuses in lifecycle order, used to break ties between events with the same timestamp.
TRIP_STATUSES = ("REQUESTED", "ACCEPTED", "STARTED", "COMPLETED", "CANCELLED")


def hashed_score(key: Column, seed: int) -> Column:
    """Hash a key and seed to a deterministic, uniformly distributed score in [0, 1); null for a null key.

    Uses the first 52 bits of the MD5 digest, which a double can represent exactly.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / float(2**52)


def hashed_uuid(name: Column) -> Column:
    """Return the MD5 digest of a string, formatted as a UUID."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END")


def is_null_or_empty(value: str) -> Column:
    """Check whether a string is null or empty. Whitespace-only strings are not considered empty."""
    return F.expr(f"coalesce({value}, '') = ''")


def is_not_true(condition: Column) -> Column:
    """Check whether a condition is false or null."""
    return ~condition.eqNullSafe(True)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not recompute it in every filter that uses it."""
    return F.explode(F.array(expr))


def status_rank(status: str) -> Column:
    """Return the index of a status in `TRIP_STATUSES`. Unknown statuses rank last."""
    cases = " ".join(
        f"WHEN '{name}' THEN {rank}" for rank, name in enumerate(TRIP_STATUSES)
    )
    return F.expr(f"CASE {status} {cases} ELSE {len(TRIP_STATUSES)} END")


def nulls_last(*col_names: str) -> list[Column]:
    """Return the struct fields for a sort key that orders by these columns with nulls last."""
    return [
        field
        for name in col_names
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]
