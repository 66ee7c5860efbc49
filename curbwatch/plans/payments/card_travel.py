"""Detect impossible travel between card payments, which may indicate a cloned or shared card."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators.ordered import order_groups, lag_struct
from curbwatch.operators.tracks import POINT_COLUMNS, filter_located_events, with_leg
from curbwatch.sources.tables import read_table

_AIRLINER_SPEED_MPS = 250
_PAYMENT_COLUMNS = (*POINT_COLUMNS, "payment_id", "user_id")


def find_impossible_travel(
    payments: DataFrame, min_distance_m: float = 50_000
) -> DataFrame:
    """Return payments too far from the card's previous payment to be reached in the elapsed time, even by air.

    `same_rider` distinguishes a compromised account from a card shared by several riders, such as a corporate card.
    `min_distance_m` filters out false positives from imprecise positions within a city.
    """
    charges = (
        filter_located_events(payments.filter("card_id != ''"), "payment_id")
        .select("card_id", *_PAYMENT_COLUMNS)
        .distinct()
    )
    with_previous = (
        order_groups(charges, ["card_id"], _PAYMENT_COLUMNS)
        .scan(before=lag_struct(*_PAYMENT_COLUMNS))
        .rows
    )
    return (
        with_leg(with_previous, "before.", "")
        .filter(
            F.col("leg_m")
            > F.greatest(F.lit(min_distance_m), _AIRLINER_SPEED_MPS * F.col("leg_s"))
        )
        .selectExpr(
            "card_id",
            "payment_id",
            "event_time AS paid_at",
            "before.payment_id AS previous_payment_id",
            "leg_s AS gap_s",
            "leg_m AS distance_m",
            "user_id = before.user_id AS same_rider",
        )
    )


def card_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that imply impossible travel since the same card's previous payment."""
    return find_impossible_travel(read_table(spark, data_dir, "payment_history"))
