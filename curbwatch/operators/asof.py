"""As-of join: match each row with the nearest earlier or later row of another table."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.operators.ordered import last_non_null, order_groups


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Left join each row to the right row that has the same join keys and is nearest in time.

    `backward` matches at or before the left timestamp, `forward` at or after it. `right` must be unique on
    the join keys and timestamp. Null keys and null timestamps never match.

    Both sides are unioned into one timeline and the last right row is forward-filled. This avoids a
    many-to-many join, so the work is linear however many rows share a key.
    """
    sign = {"backward": 1, "forward": -1}[direction]
    left_value_cols = [name for name in left.columns if name not in keys]
    right_value_cols = [name for name in right.columns if name not in keys]
    # On timestamp ties, right rows sort first. Left rows follow in hash order, so a large run of ties can be split.
    right_rows = right.dropna(subset=[*keys, right_time]).selectExpr(
        *keys,
        f"{sign} * unix_micros({right_time}) AS _time",
        "-1L AS _turn",
        f"struct({', '.join(right_value_cols)}) AS _right",
    )
    left_rows = left.selectExpr(
        *keys,
        f"{sign} * unix_micros({left_time}) AS _time",
        f"shiftrightunsigned(xxhash64({', '.join(left_value_cols)}), 1) AS _turn",
        *left_value_cols,
    )
    timeline = order_groups(
        left_rows.unionByName(right_rows, allowMissingColumns=True),
        keys,
        ["_time", "_turn"],
    )
    matched = timeline.scan(_match=last_non_null(F.col("_right"))).rows.filter(
        "_turn >= 0"
    )
    return matched.select(*left.columns, "_match.*")
