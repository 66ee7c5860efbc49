"""Detect candidate fraud rings: groups of riders linked by shared payment cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators.graphs import connected_components
from curbwatch.operators.skew import join_group_stats
from curbwatch.sources.tables import read_table

# Node prefixes prevent collisions between rider and card IDs. Riders sort first, so each ring ID is a rider ID.
_RIDER, _CARD = "0", "1"


def find_card_rings(payments: DataFrame) -> DataFrame:
    """Return riders linked by shared cards, directly or transitively, with the ID and size of their ring.

    The graph is bipartite (riders and cards), so the edge count is linear rather than quadratic in riders per card.
    """
    edges = payments.selectExpr(
        f"concat('{_RIDER}', user_id) AS a", f"concat('{_CARD}', card_id) AS b"
    )
    members = connected_components(edges).selectExpr(
        f"startswith(node, '{_RIDER}') AS is_rider",
        "substr(node, 2) AS user_id",
        "substr(component, 2) AS ring_id",
    )
    rings = (
        members.groupBy("ring_id")
        .agg(
            F.expr("count_if(is_rider) AS ring_riders"),
            F.expr("count_if(NOT is_rider) AS ring_cards"),
        )
        .filter("ring_riders >= 2")
    )
    riders = join_group_stats(
        members.filter("is_rider"), rings, ["ring_id"], "ring_riders"
    )
    return riders.select("user_id", "ring_id", "ring_riders", "ring_cards")


def shared_card_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group riders linked by shared cards into rings."""
    return find_card_rings(read_table(spark, data_dir, "payment_history"))
