"""Route anomaly detection: score each trip by how far its driving deviates from its peer group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import distance_m, valid_position
from curbwatch.models.requests import get_requested_trips
from curbwatch.models.training import bucketize
from curbwatch.operators.ordered import lead_struct
from curbwatch.operators.skew import join_group_stats
from curbwatch.operators.tracks import (
    MAX_REPORT_GAP_S,
    MAX_SPEED_MPS,
    POINT_COLUMNS,
    is_stationary,
    is_signal_loss,
    build_tracks,
    with_leg,
    drop_clock_skewed_points,
)
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize, write_table

# Maps each anomaly reason to its feature column and the minimum scale used for that feature's z-score.
_ANOMALY_SIGNALS = {
    "detour": ("detour_ratio", 0.15),
    "stops": ("stopped_s", 60),
    "speed": ("moving_speed_mps", 1),
    "signal_loss": ("silent_s", 120),
    "wrong_destination": ("missed_destination_m", 300),
}
_PEER_GROUP_KEY = ["city", "length_band"]
_MIN_PEERS = 30
# The combined z-score at which a trip's risk score is 0.5.
_HALF_SCORE_SPREADS = 4
_MIN_DISTANCE_M = 200


def score_routes(
    points: DataFrame, lifecycle: DataFrame, baselines_path: str | None = None
) -> DataFrame:
    """Return each tracked trip with its driving features, a `risk_score` from 0 to 1 and the `main_reason` for it.

    Each feature is compared with its median among trips of similar length in the same city and scaled using the
    interquartile range, so the baselines are robust to outliers. The baselines are written as a table. Small peer
    groups fall back to the global baseline. Only positive deviations count: a direct, steady ride scores 0.
    """
    trips = materialize(build_driving_features(points, lifecycle), "driving")
    features = [feature for feature, _ in _ANOMALY_SIGNALS.values()]
    quartiles = F.struct(
        *(
            F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name)
            for name in features
        )
    )
    baseline = F.when(F.col("peers") >= _MIN_PEERS, F.col("norm")).otherwise(
        trips.agg(quartiles).scalar()
    )
    baselines = (
        trips.groupBy(*_PEER_GROUP_KEY)
        .agg(F.count("*").alias("peers"), quartiles.alias("norm"))
        .withColumn("norm", baseline)
    )

    z_scores = [
        F.struct(
            _positive_robust_z_score(*signal).alias("spreads"),
            F.lit(reason).alias("reason"),
        )
        for reason, signal in _ANOMALY_SIGNALS.items()
    ]
    return (
        join_group_stats(
            trips, write_table(baselines, baselines_path), _PEER_GROUP_KEY, "peers"
        )
        .withColumn("excesses", F.array(*z_scores))
        .withColumn(
            "squares",
            F.expr(
                "aggregate(excesses, 0D, (total, excess) -> total + pow(excess.spreads, 2))"
            ),
        )
        .selectExpr(
            "trip_id",
            f"squares / (squares + {_HALF_SCORE_SPREADS**2}) AS risk_score",
            "if(squares > 0, array_max(excesses).reason, NULL) AS main_reason",
            *features,
        )
    )


def build_driving_features(points: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Compute each trip's driving features and peer group, excluding the drive to the pickup."""
    tracks = (
        build_tracks(drop_clock_skewed_points(points.filter("NOT status <=> 'PICKUP'")))
        .scan(after=lead_struct(*POINT_COLUMNS))
        .rows
    )
    legs = with_leg(tracks, "", "after.").withColumns(
        {
            "is_still": is_stationary("", "after."),
            "is_driven": F.expr(f"leg_m <= {MAX_SPEED_MPS} * leg_s"),
        }
    )
    moving_filter = (
        f"FILTER (WHERE is_driven AND NOT is_still AND leg_s <= {MAX_REPORT_GAP_S})"
    )
    trip_stats = legs.groupBy("trip_id").agg(
        F.expr("sum(if(is_driven, leg_m, 0)) AS driven_m"),
        F.expr("sum(if(is_still, leg_s, 0)) AS stopped_s"),
        F.sum(F.when(is_signal_loss("", "after."), F.col("leg_s")).otherwise(0)).alias(
            "silent_s"
        ),
        F.expr(
            f"try_divide(sum(leg_m) {moving_filter}, sum(leg_s) {moving_filter}) AS moving_speed_mps"
        ),
        F.min(F.struct(*POINT_COLUMNS)).alias("first"),
        F.max(F.struct(*POINT_COLUMNS)).alias("last"),
    )
    is_arrival_expected = F.isnotnull("completed_at") & valid_position("destination_")
    return (
        trip_stats.join(get_requested_trips(lifecycle), "trip_id", "left")
        .withColumn("direct_m", distance_m("first.", "last."))
        .select(
            "trip_id",
            F.concat_ws("/", "origin_country", "origin_city").alias("city"),
            bucketize("direct_m", 1500, 5000).alias("length_band"),
            F.expr(f"driven_m / greatest(direct_m, {_MIN_DISTANCE_M}) AS detour_ratio"),
            "stopped_s",
            "moving_speed_mps",
            "silent_s",
            F.when(is_arrival_expected, distance_m("last.", "destination_")).alias(
                "missed_destination_m"
            ),
        )
    )


def _positive_robust_z_score(feature: str, min_scale: float) -> Column:
    """Return a feature's robust (median/IQR) z-score, or 0 if it is below the median or null."""
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    scale = f"greatest((norm.{feature}[2] - norm.{feature}[0]) / 1.349, {min_scale})"
    return F.expr(f"greatest(({feature} - norm.{feature}[1]) / {scale}, 0)")


def route_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each trip for unusual detours, stops and speeds. The learned baselines are written to `output`."""
    points = read_table(spark, data_dir, "geo_history")
    lifecycle = read_table(spark, data_dir, "lifecycle_history")
    return score_routes(points, lifecycle, output)
