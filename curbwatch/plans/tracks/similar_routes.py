"""Find trips with similar routes, for ride pooling and detection of replayed tracks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import grid_cell, valid_position
from curbwatch.operators.ordered import order_groups, lag_struct
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize

_CELLS_PER_DEGREE = 200
_MIN_CELLS = 5
_NUM_MINHASHES = 48
# Ordering n sorts routes by the MinHashes at these offsets from index n. Any two orderings share at most one hash.
_HASH_OFFSETS = (0, 1, 4, 10, 12, 17)


def find_similar_routes(points: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Find each trip's approximate nearest neighbour by the Jaccard similarity of visited grid cells.

    Based on Bawa et al., "LSH Forest" (2005): routes are sorted by their MinHashes in many different orderings,
    where similar routes tend to be adjacent. Exact similarity is then computed for adjacent pairs only, so the
    work per route is constant, even when a third of all trips share the same road.
    """
    tiles = materialize(_build_route_tiles(points), "route-tiles")
    candidate_pairs = _find_candidate_pairs(
        materialize(_compute_minhash_signatures(tiles), "route-signatures")
    )
    scored_pairs = (
        candidate_pairs.join(tiles.toDF("a", "tile", "a_cells"), "a")
        .join(tiles.toDF("b", "tile", "b_cells"), ["b", "tile"])
        .groupBy("a", "a_size", "b", "b_size")
        .agg(F.expr("sum(size(array_intersect(a_cells, b_cells))) AS shared"))
        .withColumn("similarity", F.expr("shared / (a_size + b_size - shared)"))
        .filter(F.col("similarity") >= min_similarity)
    )
    return (
        scored_pairs.selectExpr(
            "stack(2, a, a_size, b, b, b_size, a) AS (trip_id, cells, other)",
            "similarity",
        )
        .groupBy("trip_id", "cells")
        .agg(
            F.expr("min_by(other, (-similarity, other)) AS similar_trip_id"),
            F.max("similarity").alias("similarity"),
        )
    )


def _build_route_tiles(points: DataFrame) -> DataFrame:
    """Return one row per route and tile of 64x64 cells, which bounds row size regardless of trip length."""
    return (
        points.filter(F.isnotnull("trip_id") & valid_position())
        .select("trip_id", *grid_cell(_CELLS_PER_DEGREE))
        .groupBy(
            "trip_id",
            F.expr(
                "shiftleft(shiftright(cell_y, 6), 20) + shiftright(cell_x, 6) AS tile"
            ),
        )
        .agg(F.expr("collect_set(int((cell_y & 63) * 64 + (cell_x & 63))) AS cells"))
    )


def _compute_minhash_signatures(tiles: DataFrame) -> DataFrame:
    """Compute each route's cell count (`size`), MinHash signature and a fingerprint shared by identical routes."""
    minhashes = ", ".join(
        f"min(hash(cell, {index}))" for index in range(_NUM_MINHASHES)
    )
    return (
        tiles.selectExpr("trip_id", "tile", "explode(cells) AS place")
        .withColumn("cell", F.xxhash64("tile", "place"))
        .groupBy("trip_id")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"array({minhashes}) AS hashes"),
            F.bit_xor("cell").alias("fingerprint"),
        )
        .filter(F.col("size") >= _MIN_CELLS)
    )


def _find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Return distinct trip pairs (`a`, `b`) that are adjacent in some ordering and match on its first hash."""
    sort_keys = {
        f"hash_{offset}": F.expr(f"hashes[pmod(ordering + {offset}, {_NUM_MINHASHES})]")
        for offset in _HASH_OFFSETS
    }
    first_hash, *remaining_hashes = sort_keys
    entries = (
        signatures.withColumn(
            "ordering", F.expr(f"explode(sequence(0, {_NUM_MINHASHES - 1}))")
        )
        .withColumns(sort_keys)
        .drop("hashes")
    )
    orderings = order_groups(
        entries, ["ordering", first_hash], [*remaining_hashes, "fingerprint", "trip_id"]
    )
    return (
        orderings.scan(before=lag_struct("trip_id", "size"))
        .rows.filter("before IS NOT NULL")
        .selectExpr(
            "least(before, struct(trip_id, size)) AS a",
            "greatest(before, struct(trip_id, size)) AS b",
        )
        .selectExpr(
            "a.trip_id AS a", "a.size AS a_size", "b.trip_id AS b", "b.size AS b_size"
        )
        .distinct()
    )


def similar_route_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's best route match with a Jaccard similarity of at least 0.5, if one is found."""
    return find_similar_routes(read_table(spark, data_dir, "geo_history"))
