"""Algorithms on undirected graphs stored as edge lists. High-degree nodes are split across tasks to limit skew."""

from collections.abc import Iterator
from itertools import batched, cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.operators.skew import (
    get_hot_group_threshold,
    join_group_stats,
    with_group_totals,
)
from curbwatch.storage import RollingTable, materialize

_ARROW_BATCHES_PER_BLOCK = 100
_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`, the smallest reachable node.

    `edges` has columns `a` and `b` of the same integer or string type. This alternates the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until
    every component is a star rooted at its smallest node. The number of iterations is logarithmic in the
    length of the longest path, and the number of links never grows.
    """
    links = edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    checkpoint = RollingTable("components")
    for star_step in cycle((_large_star, _small_star)):
        links = checkpoint.replace(
            links.distinct().mapInPandas(_compress_paths_locally, links.schema)
        )
        if _is_star_forest(links):
            break
        links = star_step(links)

    roots = links.selectExpr("parent AS node", "parent").distinct()
    return links.unionByName(roots).withColumnRenamed("parent", "component")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_links = links.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )
    links_with_min = with_group_totals(
        bidirectional_links, ["centre"], smallest=F.min(F.least("centre", "neighbour"))
    )
    return links_with_min.where("neighbour > centre").selectExpr(
        "neighbour AS node", "smallest AS parent"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    links_with_min = with_group_totals(links, ["node"], smallest=F.min("parent"))
    return links_with_min.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _compress_paths_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find with path compression on each block of links to reduce the number of global iterations."""
    for block in batched(batches, _ARROW_BATCHES_PER_BLOCK):
        links = pd.concat(block)
        codes, nodes = pd.factorize(
            pd.concat([links["node"], links["parent"]]), sort=True
        )
        endpoints = codes.reshape(2, -1)
        root = np.arange(len(nodes))
        while not np.array_equal(*root[endpoints]):
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
        has_parent = root != np.arange(len(nodes))
        yield pd.DataFrame(
            {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
        )


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with a parent appears in exactly one link."""
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(has_parent) AND count(*) > 1").alias("unsettled")
    )
    return node_status.where("unsettled").isEmpty()


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, steps: int, damping: float = 0.85
) -> DataFrame:
    """Compute the personalized PageRank of each `node`, with a total mass of 1 and uniform restarts at the seeds.

    `edges` lists each undirected edge once as `a` and `b`, and `seeds` has the column `node`. Seeds without
    an edge are ignored. Returns `node`, `is_seed` and `score`.
    """
    spark = edges.sparkSession
    arcs = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    node_rows = arcs.selectExpr("node", "1L AS arcs", "false AS is_seed").union(
        seeds.selectExpr("node", "0L", "true")
    )
    nodes = materialize(
        node_rows.groupBy("node")
        .agg(F.sum("arcs").alias("degree"), F.bool_or("is_seed").alias("is_seed"))
        .where("degree > 0")
        .withColumn("blocks", F.ceil(F.col("degree") / get_hot_group_threshold(spark))),
        "rank-nodes",
    )
    # Split the adjacency lists of high-degree nodes (hubs) into bounded blocks that are joined independently.
    adjacency = materialize(
        join_group_stats(arcs, nodes, ["node"], "degree")
        .groupBy(
            "node", F.expr("pmod(xxhash64(neighbour), blocks)").alias("block"), "degree"
        )
        .agg(F.collect_list("neighbour").alias("neighbours")),
        "rank-neighbours",
    )

    seed_count, has_hubs = nodes.agg(
        F.count_if("is_seed"), F.bool_or(F.col("blocks") > 1)
    ).first()
    initial_mass = F.when(F.col("is_seed"), 1 / max(seed_count, 1)).otherwise(0.0)
    mass = nodes.select(
        "node",
        "is_seed",
        "blocks",
        F.lit(0.0).alias("settled"),
        initial_mass.alias("moving"),
    )
    checkpoint = RollingTable("rank-mass")
    for step in range(1, steps + 1):
        mass = _propagate_mass(mass, adjacency, damping, has_hubs)
        if step % _CHECKPOINT_INTERVAL == 0 and step < steps:
            mass = checkpoint.replace(mass)
    return mass.selectExpr("node", "is_seed", "settled + moving AS score")


def _propagate_mass(
    mass: DataFrame, adjacency: DataFrame, damping: float, has_hubs: bool
) -> DataFrame:
    """Push the damped share of each node's residual (`moving`) mass to its neighbours and add the rest to `settled`.

    The sum of the two matches standard power iteration, but nodes with no residual send no messages. In a bipartite
    graph, such as riders and drivers, that is half of all nodes. Without hubs, the join reuses the previous
    iteration's partitioning.
    """
    if has_hubs:
        mass = mass.withColumn("block", F.expr("explode(sequence(0L, blocks - 1))"))
    return (
        mass.hint("shuffle_hash")
        .join(adjacency, ["node", "block"] if has_hubs else ["node"])
        .selectExpr(
            "*",
            "posexplode(array_prepend(if(moving > 0, neighbours, array()), node)) AS (place, target)",
        )
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.expr("bool_or(is_seed) FILTER (WHERE place = 0) AS is_seed"),
            F.expr("max(blocks) FILTER (WHERE place = 0) AS blocks"),
            F.expr(
                f"max(settled + double({1 - damping!r}) * moving) FILTER (WHERE place = 0) AS settled"
            ),
            F.expr(
                f"sum(if(place > 0, double({damping!r}) * moving / degree, 0)) AS moving"
            ),
        )
    )
