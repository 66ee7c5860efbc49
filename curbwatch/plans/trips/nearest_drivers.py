"""K-nearest-neighbour search for the drivers closest to each pickup at request time."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.functions.geo import cartesian_m, distance_m, valid_position
from curbwatch.functions.times import SECOND_US
from curbwatch.operators.ordered import lead_struct, order_groups
from curbwatch.operators.skew import (
    get_hot_group_threshold,
    join_group_stats,
    with_group_totals,
)
from curbwatch.operators.tracks import get_driver_positions
from curbwatch.operators.trips import filter_trip_events
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize

# Right-shifting a microsecond timestamp by these amounts gives its slot (about a minute) and tick (about a second).
_SLOT_BITS, _TICK_BITS = 26, 20
_BOX_KEYS = ["slot", "box_x", "box_y", "box_z"]
_LOCATION_KEYS = ["slot", "driver_lat", "driver_lon"]
_MAX_POSITIONS_PER_LOCATION = 64
_AXES = ("x", "y", "z")
_REQUEST_COLUMNS = ["trip_id", "asked", "origin_lat", "origin_lon"]
_POSITION_COLUMNS = ["driver_id", "seen_at", "valid_until", "driver_lat", "driver_lon"]
# Position count thresholds: a box is never split at or below the first, and always split above the second.
_FEW_POSITIONS, _MOST_POSITIONS = 4, 4096
_SUB_BOXES_PER_SIDE = 4
_ROUNDING_TOLERANCE_M = 0.001
# The interval during which a position is the driver's latest, clipped to its slot.
_VALID_FROM_SQL = f"greatest(unix_micros(seen_at), slot << {_SLOT_BITS})"
_VALID_UNTIL_SQL = f"least(valid_until, ((slot + 1) << {_SLOT_BITS}) - 1)"


def find_nearest_drivers(
    lifecycle: DataFrame,
    points: DataFrame,
    k: int = 3,
    radius_m: float = 3000,
    max_age_s: int = 300,
) -> DataFrame:
    """Find the `k` nearest drivers within `radius_m`, using their latest positions as of each trip's first request."""
    rank = F.row_number().over(
        Window.partitionBy("trip_id").orderBy("distance_m", "driver_id")
    )
    return (
        reduce(
            DataFrame.union,
            generate_candidate_pairs(lifecycle, points, k, radius_m, max_age_s),
        )
        .filter("asked >= unix_micros(seen_at) AND asked <= valid_until")
        .withColumn("distance_m", distance_m("origin_", "driver_"))
        .filter(F.col("distance_m") <= radius_m)
        .select("trip_id", rank.alias("place"), "driver_id", "seen_at", "distance_m")
        .filter(F.col("place") <= k)
    )


def generate_candidate_pairs(
    lifecycle: DataFrame,
    points: DataFrame,
    k: int = 3,
    radius_m: float = 3000,
    max_age_s: int = 300,
) -> Iterator[DataFrame]:
    """Yield request-position pairs per subdivision level, together forming a superset of the brute-force result.

    Requests are joined to positions on spatiotemporal boxes. A box that would produce too many pairs is subdivided,
    and each request descends only into sub-boxes that could contain one of its nearest drivers. A dense cluster is
    therefore compared only with the near edge of another cluster, and the rest of the grid is unaffected.
    """
    side_m = 2.001 * radius_m
    requests = _assign_boxes(
        materialize(_get_first_requests(lifecycle), "requests"),
        "origin_",
        side_m,
        with_surroundings=True,
    )
    requests = requests.withColumn("reach_m", F.lit(float(radius_m)))
    positions = _prune_colocated_positions(
        materialize(_explode_positions_by_slot(points, max_age_s), "driver-positions"),
        k,
    )
    while True:
        positions = _assign_boxes(
            positions.select("slot", *_POSITION_COLUMNS), "driver_", side_m
        )
        box_stats = materialize(
            _compute_box_stats(requests, positions, side_m), "boxes"
        )
        leaf_groups = positions.join(
            box_stats.filter("NOT is_crowded"), _BOX_KEYS
        ).groupBy(*_BOX_KEYS, "askers")
        leaf_positions = leaf_groups.agg(
            F.collect_list(F.struct(*_POSITION_COLUMNS)).alias("offers")
        )
        yield join_group_stats(requests, leaf_positions, _BOX_KEYS, "askers").select(
            *_REQUEST_COLUMNS, F.inline("offers")
        )

        if box_stats.filter("is_crowded").isEmpty():
            return
        side_m /= _SUB_BOXES_PER_SIDE
        positions = materialize(
            join_group_stats(
                positions, box_stats.filter("is_crowded"), _BOX_KEYS, "offered"
            ),
            "crowds",
        )
        request_sub_boxes = join_group_stats(
            requests, _summarize_sub_boxes(positions, side_m, k), _BOX_KEYS, "askers"
        )
        requests = materialize(
            _select_candidate_sub_boxes(request_sub_boxes, k), "requests"
        )


def _get_first_requests(lifecycle: DataFrame) -> DataFrame:
    return (
        filter_trip_events(
            lifecycle.filter(F.expr("status = 'REQUESTED'") & valid_position("origin_"))
        )
        .groupBy("trip_id")
        .agg(
            F.expr(
                "min(struct(unix_micros(event_time) AS asked, origin_lat, origin_lon)) AS request"
            )
        )
        .selectExpr("trip_id", "request.*", f"request.asked >> {_SLOT_BITS} AS slot")
    )


def _explode_positions_by_slot(points: DataFrame, max_age_s: int) -> DataFrame:
    """Add `valid_until` to each position and emit one row per time slot until it is superseded or expires."""
    ordered = order_groups(
        get_driver_positions(points), ["driver_id"], ["seen_at"]
    ).scan(after=lead_struct("seen_at"))
    valid_until = F.expr(
        f"least(unix_micros(after.seen_at) - 1, unix_micros(seen_at) + {max_age_s * SECOND_US})"
    )
    slots = F.expr(
        f"sequence(unix_micros(seen_at) >> {_SLOT_BITS}, valid_until >> {_SLOT_BITS})"
    )
    return (
        ordered.rows.withColumn("valid_until", valid_until)
        .withColumn("slot", F.explode(slots))
        .drop("after")
    )


def _prune_colocated_positions(positions: DataFrame, k: int) -> DataFrame:
    """Prune large groups of identical coordinates, such as a device default, which subdivision cannot separate.

    Colocated drivers are equidistant from any request, so ties are broken by smallest id. A position can be dropped
    if, for each of its ticks, `k` drivers with smaller ids are at the same location for the entire tick.
    """
    is_hot_key = F.col("crowd") > _MAX_POSITIONS_PER_LOCATION
    if (
        positions.groupBy(*_LOCATION_KEYS)
        .agg(F.count("*").alias("crowd"))
        .filter(is_hot_key)
        .isEmpty()
    ):
        return positions

    def select_top_k(df: DataFrame, *extra_keys: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*_LOCATION_KEYS, *extra_keys).orderBy("driver_id")
        )
        return df.withColumn("place", rank).filter(F.col("place") <= k)

    with_counts = materialize(
        with_group_totals(positions, _LOCATION_KEYS, crowd=F.count("*")), "driver-spots"
    )
    ticks = select_top_k(
        with_counts.filter(is_hot_key), "seen_at", "valid_until"
    ).withColumn(
        "tick",
        F.expr(
            f"explode(sequence({_VALID_FROM_SQL} >> {_TICK_BITS}, {_VALID_UNTIL_SQL} >> {_TICK_BITS}))"
        ),
    )
    full_ticks = ticks.filter(
        f"{_VALID_FROM_SQL} <= (tick << {_TICK_BITS}) AND {_VALID_UNTIL_SQL} + 1 >= ((tick + 1) << {_TICK_BITS})"
    )
    id_cutoffs = (
        select_top_k(full_ticks, "tick")
        .filter(F.col("place") == k)
        .selectExpr(*_LOCATION_KEYS, "tick", "driver_id AS bar")
    )
    candidates = ticks.join(id_cutoffs, [*_LOCATION_KEYS, "tick"], "left").filter(
        "bar IS NULL OR driver_id <= bar"
    )
    retained_positions = (
        candidates.select(*positions.columns)
        .distinct()
        .union(with_counts.filter(~is_hot_key).select(*positions.columns))
    )
    return materialize(retained_positions, "contending-positions")


def _assign_boxes(
    df: DataFrame, prefix: str, side_m: float, with_surroundings: bool = False
) -> DataFrame:
    """Assign each row to its 3D box or, if `with_surroundings`, to all boxes within half a side (up to eight)."""
    for axis, coord_m in cartesian_m(prefix).items():
        grid_coord = coord_m / side_m
        nearby_indices = F.explode(
            F.sequence(F.floor(grid_coord - 0.5), F.floor(grid_coord + 0.5))
        )
        df = df.withColumn(
            f"box_{axis}", nearby_indices if with_surroundings else F.floor(grid_coord)
        )
    return df


def _compute_box_stats(
    requests: DataFrame, positions: DataFrame, side_m: float
) -> DataFrame:
    """Count requests (`askers`) and positions (`offered`) in boxes with both; `is_crowded` flags boxes to split."""
    pairs_per_task = get_hot_group_threshold(requests.sparkSession)
    is_large = f"offered > {_MOST_POSITIONS} OR offered > {_FEW_POSITIONS} AND askers * offered > {pairs_per_task}"
    return (
        positions.select(*_BOX_KEYS, "driver_lat", "driver_lon")
        .unionByName(requests.select(*_BOX_KEYS), allowMissingColumns=True)
        .groupBy(*_BOX_KEYS)
        .agg(
            F.expr("count_if(driver_lat IS NULL) AS askers"),
            F.expr("count(driver_lat) AS offered"),
            F.expr(
                "min(driver_lat) < max(driver_lat) OR min(driver_lon) < max(driver_lon) AS is_spread"
            ),
        )
        .filter("askers > 0 AND offered > 0")
        .withColumn(
            "is_crowded",
            F.expr(f"is_spread AND ({is_large})")
            & F.lit(side_m > _ROUNDING_TOLERANCE_M),
        )
        .drop("is_spread")
    )


def _summarize_sub_boxes(positions: DataFrame, side_m: float, k: int) -> DataFrame:
    """Collect each box's non-empty sub-boxes (`parts`) with their position bounds and occupancy bitmasks (`manned`).

    Drivers are hashed into `k` buckets with one bitmask each. A bit is set if a driver is present for that entire tick.
    """
    ticks_per_slot = 2 ** (_SLOT_BITS - _TICK_BITS)
    start_tick = (
        f"int((({_VALID_FROM_SQL} - 1) >> {_TICK_BITS}) + 1 - slot * {ticks_per_slot})"
    )
    stop_tick = (
        f"int((({_VALID_UNTIL_SQL} + 1) >> {_TICK_BITS}) - slot * {ticks_per_slot})"
    )
    tick_mask = f"if({start_tick} < {stop_tick}, shiftleft(shiftrightunsigned(-1L, 64 - ({stop_tick} - {start_tick})), {start_tick}), 0)"
    occupancy_masks = (
        F.expr(f"bit_or(if(pmod(hash(driver_id), {k}) = {bucket}, {tick_mask}, 0))")
        for bucket in range(k)
    )
    coords_m = cartesian_m("driver_")
    sub_boxes = positions.groupBy(
        *_BOX_KEYS,
        "askers",
        *(F.floor(coords_m[a] / side_m).alias(f"part_{a}") for a in _AXES),
    ).agg(
        *(F.min(coords_m[axis]).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(coords_m[axis]).alias(f"high_{axis}") for axis in _AXES),
        F.array(*occupancy_masks).alias("manned"),
    )
    sub_box = F.struct(*sub_boxes.drop(*_BOX_KEYS, "askers").columns)
    return sub_boxes.groupBy(*_BOX_KEYS, "askers").agg(
        F.collect_list(sub_box).alias("parts")
    )


def _select_candidate_sub_boxes(request_sub_boxes: DataFrame, k: int) -> DataFrame:
    """Select sub-boxes within each request's `reach_m`, tightened to a radius known to contain a driver per bucket."""
    coords_m = cartesian_m("origin_")
    axis_gaps = [
        (F.col(f"low_{axis}") - coords_m[axis], coords_m[axis] - F.col(f"high_{axis}"))
        for axis in _AXES
    ]
    min_distance_m = F.sqrt(
        sum(F.greatest(below, above, F.lit(0.0)) ** 2 for below, above in axis_gaps)
    )
    max_distance_m = F.sqrt(
        sum(F.least(below, above) ** 2 for below, above in axis_gaps)
    )

    def get_distance_bound(bucket: int) -> Column:
        is_occupied = F.expr(
            f"getbit(manned[{bucket}], int(pmod(asked, {2**_SLOT_BITS}) >> {_TICK_BITS})) = 1"
        )
        return F.min(
            F.when(is_occupied, max_distance_m).otherwise(F.col("reach_m"))
        ).over(Window.partitionBy("trip_id"))

    return (
        request_sub_boxes.select(
            *_REQUEST_COLUMNS, "reach_m", "slot", F.inline("parts")
        )
        .filter(min_distance_m <= F.col("reach_m") + _ROUNDING_TOLERANCE_M)
        .withColumn(
            "reach_m",
            F.least(
                "reach_m", F.array_max(F.array(*map(get_distance_bound, range(k))))
            ),
        )
        .filter(min_distance_m <= F.col("reach_m") + _ROUNDING_TOLERANCE_M)
        .selectExpr(
            *_REQUEST_COLUMNS,
            "reach_m",
            "slot",
            *(f"part_{axis} AS box_{axis}" for axis in _AXES),
        )
    )


def nearest_drivers_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three nearest drivers within 3 km of each ride request."""
    return find_nearest_drivers(
        read_table(spark, data_dir, "lifecycle_history"),
        read_table(spark, data_dir, "geo_history"),
    )
