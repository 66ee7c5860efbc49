"""Link similar sets within groups without materializing all pairs, and cluster the links into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.arrays import counts_to_offsets, flatten_list_array, union_components
from curbwatch.llm.tables import materialize
from curbwatch.operators.graphs import connected_components
from curbwatch.operators.skew import with_group_totals

_MAX_SALTS = 4096
_MEMBERS_PER_SALT = 64
_LINKS_PER_TASK = 500_000


def components(links: DataFrame) -> DataFrame:
    """Return each `node` in the edge list (`a`, `b`) with its `component`, identified by its smallest node id."""
    links = materialize(links, "links")
    # Larger partitions contract more of each component locally, which reduces the number of iterations.
    return connected_components(links.coalesce(links.count() // _LINKS_PER_TASK + 1))


def with_component_min(nodes: DataFrame, links: DataFrame, order_col: str) -> DataFrame:
    """Add `first`, the minimum of `order_col` over each node's connected component."""
    linked = components(links).join(nodes.select("node", order_col), "node")
    component_mins = with_group_totals(
        materialize(linked, "linked-nodes"), ["component"], first=F.min(order_col)
    )
    return nodes.join(
        component_mins.select("node", "first"), "node", "left"
    ).withColumn("first", F.coalesce("first", order_col))


def link_similar_sets(
    members: DataFrame, threshold: float, block_items: int
) -> DataFrame:
    """Return links (`a`, `b`) that transitively connect group members with Jaccard similarity of at least `threshold`.

    `members` has a `group`, a `node`, the group's `leader` and `n_members`, and distinct integers in `items`.
    Each member is first compared with its leader, which resolves a large cluster of near-duplicates in linear time.
    Only outliers (`is_stray`), which don't match their leader, need comparing with the other members. These comparisons
    run in tiles of two blocks of about `block_items` items, and each tile returns at most a spanning forest.
    """
    members = materialize(members, "group-members")
    leaders = members.filter("node = leader").select(
        "group", "n_members", F.col("items").alias("leader_items")
    )
    leader_overlaps = _join_group_stats(members, leaders).selectExpr(
        "*",
        "size(items) AS size",
        "size(array_intersect(items, leader_items)) AS overlap",
    )
    is_outlier = F.expr("overlap / (size + size(leader_items) - overlap)") < threshold
    flagged = materialize(
        leader_overlaps.select(*members.columns, "size", is_outlier.alias("is_stray")),
        "judged-members",
    )
    links = flagged.filter("NOT is_stray AND node != leader").selectExpr(
        "node AS a", "leader AS b"
    )

    max_outlier_items = (
        _find_unresolved_groups(flagged).agg(F.max("stray_items")).first()[0]
    )
    if not max_outlier_items:
        return links
    if max_outlier_items > block_items:
        large_groups = _join_group_stats(
            flagged,
            _find_unresolved_groups(flagged).filter(F.col("stray_items") > block_items),
        )
        flagged = materialize(
            flagged.join(
                _find_prunable_members(large_groups, threshold),
                ["group", "node"],
                "left_anti",
            ),
            "hopeful-members",
        )
    tiles = _tiles(
        _join_group_stats(flagged, _find_unresolved_groups(flagged)), block_items
    )
    return links.unionByName(
        tiles.mapInArrow(
            lambda batches: _link_tiles(batches, threshold), "a long, b long"
        )
    )


def _join_group_stats(members: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Join one row per (`group`, `n_members`) to the members, salting the join key in proportion to group size."""
    num_salts = F.least(
        F.ceil(F.col("n_members") / _MEMBERS_PER_SALT), F.lit(_MAX_SALTS)
    )
    salted_stats = group_stats.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("n_members")
    return members.withColumn("salt", F.pmod(F.xxhash64("node"), num_salts)).join(
        salted_stats, ["group", "salt"]
    )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return groups with outliers left to compare, with outlier and non-outlier item counts and minimum set size."""
    group_sizes = members.groupBy("group", "n_members").agg(
        F.expr("sum(if(is_stray, size, 0)) AS stray_items"),
        F.expr("sum(if(is_stray, 0, size)) AS near_items"),
        F.min("size").alias("fewest"),
    )
    return group_sizes.filter("stray_items > 0 AND n_members > 2")


def _find_prunable_members(members: DataFrame, threshold: float) -> DataFrame:
    """Return members that share too few items with the rest of their group to reach `threshold` with any member.

    This filter runs in linear time and eliminates groups whose members only share a common passage.
    """
    min_match_size = F.greatest("fewest", threshold * F.col("size"))
    max_unshared_items = F.col("size") - F.floor(
        threshold / (1 + threshold) * (F.col("size") + min_match_size)
    )
    items = members.select(
        "group",
        "node",
        max_unshared_items.alias("slack"),
        F.explode("items").alias("item"),
    )
    item_counts = items.groupBy("group", "item").agg(
        F.count("*").alias("holders"),
        F.max("node").alias("node"),
        F.max("slack").alias("slack"),
    )
    return (
        item_counts.filter("holders = 1")
        .groupBy("group", "node", "slack")
        .count()
        .filter("count > slack")
    )


def _tiles(members: DataFrame, block_items: int) -> DataFrame:
    """Return one `members` row per pair of an outlier block (`is_left`) and the same or a later block (`is_right`)."""
    block_counts = {
        f"{kind}_blocks": F.ceil(F.col(f"{kind}_items") / block_items)
        for kind in ("stray", "near")
    }
    paired = members.withColumns(block_counts).selectExpr(
        "*",
        "if(is_stray, pmod(hash(node), stray_blocks), stray_blocks + pmod(hash(node), near_blocks)) AS block",
        "explode(sequence(0, stray_blocks + if(is_stray, near_blocks, 0) - 1)) AS partner",
    )
    member = F.expr(
        "struct(node, block <= partner AS is_left, block >= partner AS is_right, items)"
    )
    tiles = paired.groupBy(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        tiles.agg(F.collect_list(member).alias("members"))
        .select("members")
        .filter("size(members) > 1")
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [
            _build_spanning_forest(tile.values, threshold) for tile in batch["members"]
        ]
        yield pa.record_batch(
            list(np.hstack([np.empty((2, 0), np.int64), *forests])), ["a", "b"]
        )


def _build_spanning_forest(members: pa.StructArray, threshold: float) -> np.ndarray:
    nodes, is_left, is_right = (
        np.asarray(members.field(name)) for name in ("node", "is_left", "is_right")
    )
    items, sizes = flatten_list_array(members.field("items"))
    distinct_items, codes = np.unique(items, return_inverse=True)
    offsets = counts_to_offsets(sizes)
    right_indices = np.flatnonzero(is_right)
    right_codes = codes[np.repeat(is_right, sizes)]
    right_offsets = counts_to_offsets(sizes[right_indices])[:-1]

    roots = np.arange(len(nodes))
    for left_index in np.flatnonzero(is_left):
        in_left_set = np.zeros(len(distinct_items), bool)
        in_left_set[codes[offsets[left_index] : offsets[left_index + 1]]] = True
        overlaps = np.add.reduceat(
            in_left_set[right_codes], right_offsets, dtype=np.int64
        )
        matches = right_indices[
            overlaps / (sizes[left_index] + sizes[right_indices] - overlaps)
            >= threshold
        ]
        roots = union_components(roots, np.full(len(matches), left_index), matches)
    is_non_root = roots != np.arange(len(nodes))
    return np.stack([nodes[is_non_root], nodes[roots[is_non_root]]])
