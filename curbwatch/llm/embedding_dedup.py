"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are collapsed into one node, and each label's nodes are hash-partitioned into shards of bounded size.
Each shard's index is queried with the vectors of all shards with the same label. Links are symmetric, so each shard
pair is searched in one direction only. Before each search, the beam width is calibrated against brute force to meet the
target recall. Candidate pairs are verified in double precision. Each task returns link counts and a spanning forest
instead of all pairs in a cluster.
"""

import io
from collections.abc import Iterator
from math import sqrt
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.arrays import union_components
from curbwatch.llm.hnsw import HnswGraph, Pairs
from curbwatch.llm.linking import with_component_min
from curbwatch.llm.tables import materialize
from curbwatch.llm.vectors import as_matrix, is_valid_vector, normalize_rows
from curbwatch.operators.skew import join_group_stats, with_group_totals
from curbwatch.session import get_shuffle_parallelism

_INITIAL_BEAM_WIDTH = 16
_CALIBRATION_QUERIES = 128
_CALIBRATION_PROBES = 384
# The index uses single precision, so the search radius is padded to allow for rounding error.
_ROUNDING_TOLERANCE = 1e-4


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.995,
    shard_vectors: int = 8192,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Two rows are linked if they have the same non-null `label` and the cosine similarity of their `embedding` is at
    least `threshold`. Pairs below the threshold are never linked, and each search must reach `recall` on its
    calibration sample. `n_links` counts a row's direct links, `component_id` is the smallest id in its connected
    component, and `kept` flags the rows with that id.

    Vectors that are null, zero or contain a null or non-finite value are never linked, nor are vectors of different
    dimensions. Duplicate rows are linked to each other. A null id is never kept or chosen to identify a component.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1]")
    digest = F.md5(F.to_json(F.struct("label", "embedding")))
    rows = embeddings.select("vec_id", "label", "embedding")
    rows = materialize(
        rows.withColumn(
            "digest", F.when(is_valid_vector() & F.isnotnull("label"), digest)
        ),
        "vectors",
    )
    nodes = (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.first(F.struct("label", F.size("embedding").alias("length"))).alias(
                "space"
            ),
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors"
    )

    def search_shard_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_blob, index_blob in zip(batch["asking"], batch["indexed"]):
                yield _link_shards(
                    _Shard.load(query_blob.as_py()),
                    _Shard.load(index_blob.as_py()),
                    threshold,
                    recall,
                )

    matches = _build_shard_pairs(nodes, shard_vectors).mapInArrow(
        search_shard_pairs, "node long, links long, root long"
    )
    matches = materialize(matches, "vector-links")
    links = matches.filter("node != root").selectExpr("node AS a", "root AS b")
    clustered = with_component_min(
        nodes.select("node", "digest", "copies", "first_id"), links, "first_id"
    )
    node_stats = clustered.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )

    linked = join_group_stats(
        rows, materialize(node_stats, "vector-classes"), ["digest"], "copies"
    )
    linked = linked.selectExpr(
        "vec_id", "coalesce(links, 0) + copies - 1 AS n_links", "first AS component_id"
    )
    result = linked.union(
        rows.filter("digest IS NULL").selectExpr("vec_id", "0L", "vec_id")
    )
    return result.withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))


class _Shard(NamedTuple):
    """A shard's node ids, row count per node, double-precision unit vectors and HNSW index."""

    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    graph: HnswGraph

    @classmethod
    def load(cls, serialized: bytes) -> Self:
        nodes, copies, vectors, *layers = np.load(io.BytesIO(serialized)).values()
        return cls(
            nodes, copies, vectors, HnswGraph(vectors.astype(np.float32), layers)
        )


def _build_shard(members: pa.Table) -> pa.Table:
    members = members.sort_by("digest")
    vectors = normalize_rows(as_matrix(members["embedding"]))
    buffer = io.BytesIO()
    np.savez(
        buffer,
        members["node"],
        members["copies"],
        vectors,
        *HnswGraph.build(vectors).layers
    )
    return (
        members.select(["space_id", "shard", "shards"])
        .slice(0, 1)
        .append_column("packed", [[buffer.getvalue()]])
    )


def _build_shard_pairs(nodes: DataFrame, shard_vectors: int) -> DataFrame:
    """Return one row per unordered pair of shards within a label, including self-pairs.

    `asking` holds the serialized query shard and `indexed` the serialized shard to search.
    """
    num_partitions = get_shuffle_parallelism(nodes.sparkSession)
    with_counts = with_group_totals(
        nodes,
        ["space"],
        space_id=F.min("node"),
        shards=F.ceil(F.count("*") / shard_vectors),
    )
    sharded = with_counts.drop("space").withColumn(
        "shard", F.pmod(F.xxhash64("digest"), "shards")
    )
    by_shard = sharded.repartition(num_partitions, "space_id", "shard").groupBy(
        "space_id", "shard"
    )
    shards = by_shard.applyInArrow(
        _build_shard, "space_id long, shard long, shards long, packed binary"
    )
    shards = materialize(shards, "hnsw-shards")

    join_keys = ["space_id", "low", "high"]
    queries = shards.selectExpr(
        "space_id", "shard", "explode(sequence(shard, shards - 1))", "packed"
    )
    indexes = shards.selectExpr(
        "space_id", "explode(sequence(0, shard))", "shard", "packed"
    )
    queries = queries.toDF(*join_keys, "asking")
    indexes = indexes.toDF(*join_keys, "indexed")
    pairs = queries.repartition(num_partitions, *join_keys).join(
        indexes.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return pairs.select("asking", "indexed")


def _link_shards(
    query_shard: _Shard, index_shard: _Shard, threshold: float, recall: float
) -> pa.RecordBatch:
    """Return the linked row count and spanning forest root of each node that has a link between the two shards."""
    is_same_shard = query_shard.nodes[0] == index_shard.nodes[0]
    offset = 0 if is_same_shard else len(query_shard.nodes)
    nodes = np.concatenate([query_shard.nodes[:offset], index_shard.nodes])
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))

    beam_width = _calibrate_beam_width(
        query_shard.vectors, index_shard, threshold, recall
    )
    pairs = _find_verified_pairs(
        query_shard.vectors, index_shard, threshold, beam_width
    )
    for a, b in _deduplicate_pairs(pairs, len(nodes)) if is_same_shard else pairs:
        np.add.at(link_counts, a, index_shard.copies[b])
        np.add.at(link_counts, offset + b, query_shard.copies[a])
        roots = union_components(roots, a, offset + b)
    return pa.record_batch(
        {"node": nodes, "links": link_counts, "root": nodes[roots]}
    ).filter(link_counts > 0)


def _deduplicate_pairs(pairs: Pairs, num_nodes: int) -> Pairs:
    """Yield each unordered pair within a shard once, dropping self-pairs."""
    seen = np.zeros(num_nodes * num_nodes, bool)
    for a, b in pairs:
        pair_keys = np.unique((np.maximum(a, b) * num_nodes + np.minimum(a, b))[a != b])
        yield np.divmod(pair_keys[~seen[pair_keys]], num_nodes)
        seen[pair_keys] = True


def _find_verified_pairs(
    queries: np.ndarray, shard: _Shard, threshold: float, beam_width: int
) -> Pairs:
    """Yield the candidate (query, vector) index pairs whose exact cosine similarity meets `threshold`."""
    if beam_width >= len(shard.nodes):
        # The beam covers the whole shard, so use brute force, which also finds nodes unreachable in the graph.
        for start in range(0, len(queries), _CALIBRATION_QUERIES):
            a, b = np.nonzero(
                queries[start : start + _CALIBRATION_QUERIES] @ shard.vectors.T
                >= threshold
            )
            yield start + a, b
        return
    for a, b in shard.graph.within(
        queries, 1 - threshold + _ROUNDING_TOLERANCE, beam_width
    ):
        is_match = np.vecdot(queries[a], shard.vectors[b]) >= threshold
        yield a[is_match], b[is_match]


def _calibrate_beam_width(
    queries: np.ndarray, shard: _Shard, threshold: float, recall: float
) -> int:
    """Double the beam width until the mean recall of sample queries reaches `recall` or the beam covers the shard.

    Real matches can be too rare to measure recall, so the sample also includes synthetic probes: shard vectors rotated
    in a random direction until their similarity is just above the threshold, which is the hardest case.
    """
    rng = np.random.default_rng(0)
    base_vectors = rng.choice(shard.vectors, _CALIBRATION_PROBES)
    directions = rng.standard_normal(base_vectors.shape)
    directions -= base_vectors * np.vecdot(directions, base_vectors)[:, None]
    directions /= np.maximum(
        np.linalg.norm(directions, axis=1, keepdims=True), _ROUNDING_TOLERANCE
    )
    probes = normalize_rows(
        base_vectors + 0.99 * sqrt(1 - threshold**2) / threshold * directions
    )
    sample = np.vstack([rng.permutation(queries)[:_CALIBRATION_QUERIES], probes])
    exact_counts = (sample @ shard.vectors.T >= threshold).sum(axis=1)
    sample, exact_counts = sample[exact_counts > 0], exact_counts[exact_counts > 0]

    beam_width = _INITIAL_BEAM_WIDTH
    while beam_width < len(shard.nodes):
        recall_sum = sum(
            (1 / exact_counts[a]).sum()
            for a, _ in _find_verified_pairs(sample, shard, threshold, beam_width)
        )
        if recall_sum + _ROUNDING_TOLERANCE >= recall * len(sample):
            break
        beam_width *= 2
    return beam_width
