"""Near-duplicate detection for documents, using the weighted Jaccard similarity of their word shingles.

Identical texts are collapsed into one node. BagMinHash signatures are split into LSH bands, and nodes that share a band
and match in enough other slots form candidate clusters ("families"). Only texts in a candidate cluster are shingled
again, to verify their exact multiset overlap. Neither step materializes all pairs in a bucket or cluster; see `linking`.

The leader of each bucket and candidate cluster is the node with the highest centrality, defined as the total size of
its buckets. Among many edits of one document this selects the original, which is similar to all the edits even when
they aren't similar to each other.
"""

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.llm.arrays import to_list_array
from curbwatch.llm.bag_minhash import build_shingle_bags, compute_signatures
from curbwatch.llm.blocks import iter_text_blocks
from curbwatch.llm.linking import components, link_similar_sets, with_component_min
from curbwatch.llm.tables import (
    WHITESPACE_CHARS,
    repartition_if_small,
    deduplicate_by_key,
    serialize_non_text_columns,
    materialize,
)
from curbwatch.operators.skew import join_group_stats, with_group_totals

# Each 16-bit sketch item packs a slot index and nine bits of that slot's value.
_NUM_SLOTS = 128
_VALUE_BITS = 9
# The maximum LSH false negative rate for a pair exactly at the threshold, and the number of standard deviations by
# which such a pair's estimated similarity may fall below the threshold.
_MAX_MISS_PROBABILITY = 1e-4
_MARGIN = 4.5


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_items: int = 100_000,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `class_id` and `kept` for each input row.

    Two texts are linked if their multisets of `shingle_words`-word shingles have a weighted Jaccard similarity of at
    least `threshold`. Every link is verified. The false negative rate is about 1e-4 at the threshold and much lower
    above it. Words are split on ASCII whitespace and compared without normalization. Each cluster is a connected
    component, `class_id` is its smallest id, and `kept` flags that document. `block_items` only affects task size.

    A text shorter than a shingle counts as one shingle. A null or blank text forms its own cluster. Null ids sort
    last, duplicate rows get the same result, other columns are ignored, and empty input produces empty output.
    """
    texts = _cluster_texts(docs, threshold, shingle_words, block_items)
    rows = docs.select("doc_id", F.when(_has_words(), F.md5("text")).alias("digest"))
    rows = materialize(rows, "text-digests")
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("digest") == F.col("first.digest")
    )
    clustered = join_group_stats(
        rows, texts.select("digest", "copies", "first"), ["digest"], "copies"
    )
    blank_docs = rows.filter("digest IS NULL").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(True).alias("kept")
    )
    return blank_docs.union(clustered.select("doc_id", "first.doc_id", is_canonical))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_items: int = 100_000,
) -> DataFrame:
    """Keep exactly one full row per cluster from `cluster_near_duplicates`. All null or blank texts are kept."""
    texts = _cluster_texts(docs, threshold, shingle_words, block_items)
    canonical_keys = texts.filter("digest = first.digest").select(
        "digest", F.xxhash64("first.doc_id").alias("id_hash")
    )
    rows = docs.filter(_has_words()).select(F.struct("*").alias("row"), *_text_key())
    rows = deduplicate_by_key(
        rows, canonical_keys.columns, serialize_non_text_columns("row")
    )
    return (
        rows.join(canonical_keys, canonical_keys.columns, "left_semi")
        .select("row.*")
        .union(docs.filter(~_has_words()))
    )


def _has_words() -> Column:
    return F.coalesce(F.col("text").rlike(f"[^{WHITESPACE_CHARS}]"), F.lit(False))


def _text_key() -> tuple[Column, Column]:
    return F.md5("text").alias("digest"), F.xxhash64(
        F.col("doc_id").cast("long")
    ).alias("id_hash")


def _cluster_texts(
    docs: DataFrame, threshold: float, shingle_words: int, block_items: int
) -> DataFrame:
    """Return each distinct non-blank text's `digest`, `copies` and its cluster's canonical id and digest (`first`)."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("The threshold must lie in (0, 1], and a shingle needs a word")
    nodes = _sketch_texts(docs, shingle_words)
    min_agreement = max(
        threshold - _MARGIN * sqrt(threshold * (1 - threshold) / _NUM_SLOTS),
        1 / _NUM_SLOTS,
    )
    collisions = _find_band_collisions(nodes, threshold)
    candidate_links = link_similar_sets(
        _bucket_members(nodes, collisions),
        min_agreement / (2 - min_agreement),
        block_items,
    )
    candidate_clusters = components(candidate_links).join(
        collisions.select("node", "centrality").distinct(), "node"
    )
    members = _family_members(docs, nodes, candidate_clusters, shingle_words)
    keyed_nodes = nodes.selectExpr(
        "node",
        "digest",
        "copies",
        "struct(isnull(doc_id) AS is_last, doc_id, digest) AS own",
    )
    return materialize(
        with_component_min(
            keyed_nodes, link_similar_sets(members, threshold, block_items), "own"
        ),
        "classes",
    )


def _sketch_texts(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return one `node` per distinct non-blank text, with its `digest`, `sketch`, `copies` and smallest `doc_id`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_prefixes = np.arange(_NUM_SLOTS, dtype=np.uint64) << _VALUE_BITS
        for rows, block in iter_text_blocks(batches, "body"):
            values = (
                compute_signatures(build_shingle_bags(block, shingle_words), _NUM_SLOTS)
                >> (64 - _VALUE_BITS)
                | slot_prefixes
            )
            sketches = to_list_array(
                values.astype(np.int16).ravel(), np.arange(len(rows) + 1) * _NUM_SLOTS
            )
            yield rows.drop_columns("body").append_column("sketch", sketches)

    texts = repartition_if_small(docs.select("doc_id", "text")).filter(_has_words())
    texts = texts.select(
        F.col("doc_id").cast("long"),
        F.md5("text").alias("digest"),
        F.expr("binary(text) AS body"),
    )
    sketched = texts.mapInArrow(
        sketch_batches, "doc_id long, digest string, sketch array<short>"
    )
    nodes = sketched.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("sketch").alias("sketch"),
    )
    return materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "text-sketches"
    )


def choose_rows_per_band(threshold: float) -> int:
    """Return the largest band size whose miss probability at `threshold` is within the limit, or 1 if none is."""
    valid_sizes = (
        size
        for size in range(1, _NUM_SLOTS + 1)
        if (1 - threshold**size) ** (_NUM_SLOTS // size) <= _MAX_MISS_PROBABILITY
    )
    return max(valid_sizes, default=1)


def _find_band_collisions(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return each `node` of every multi-node LSH bucket with its `centrality`, deduplicating identical buckets."""
    band_size = choose_rows_per_band(threshold)
    bands = [
        F.xxhash64(F.slice("sketch", start + 1, band_size))
        for start in range(0, _NUM_SLOTS - band_size + 1, band_size)
    ]
    entries = nodes.select("node", F.explode(F.array(*bands)).alias("group"))
    buckets = entries.groupBy("group").agg(
        F.min("node").alias("lowest"),
        F.count("*").alias("n_members"),
        F.bit_xor(F.xxhash64("node")).alias("nodes"),
    )
    buckets = buckets.filter("n_members > 1").groupBy("lowest", "n_members", "nodes")
    buckets = buckets.agg(
        F.min("group").alias("group"), F.sum("n_members").alias("entries")
    ).drop("lowest", "nodes")
    collisions = join_group_stats(
        entries, materialize(buckets, "buckets"), ["group"], "n_members"
    )
    centrality = F.sum("entries").over(Window.partitionBy("node"))
    return materialize(
        collisions.select("group", "node", "n_members", centrality.alias("centrality")),
        "shared-bands",
    )


def _group_leader() -> Column:
    """Return an aggregate expression that selects the node with the highest centrality."""
    return F.max(F.struct("centrality", "node"))["node"]


def _bucket_members(nodes: DataFrame, collisions: DataFrame) -> DataFrame:
    """Prepare LSH buckets for `link_similar_sets`, using sketches as `items`."""
    members = with_group_totals(collisions, ["group"], leader=_group_leader()).drop(
        "centrality"
    )
    return members.join(nodes.select("node", F.col("sketch").alias("items")), "node")


def _family_members(
    docs: DataFrame, nodes: DataFrame, candidate_clusters: DataFrame, shingle_words: int
) -> DataFrame:
    """Prepare candidate clusters for `link_similar_sets`, using shingle occurrences as `items`."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_text_blocks(batches, "body"):
            items, offsets = build_shingle_bags(block, shingle_words).as_sets()
            yield rows.drop_columns("body").append_column(
                "items", to_list_array(items.view(np.int64), offsets)
            )

    members = candidate_clusters.join(
        nodes.select("node", "digest", F.xxhash64("doc_id").alias("id_hash")), "node"
    )
    members = materialize(members, "families")
    members = with_group_totals(
        members, ["component"], n_members=F.count("*"), leader=_group_leader()
    )
    # Fetch each text only from the document with the smallest id, so exact duplicates don't create a hot join key.
    texts = docs.select(*_text_key(), F.expr("binary(text) AS body"))
    texts = texts.join(members.hint("shuffle_hash"), ["digest", "id_hash"])
    texts = texts.selectExpr(
        "component AS group", "node", "leader", "n_members", "body"
    ).distinct()
    return texts.mapInArrow(
        shingle_batches,
        "group long, node long, leader long, n_members long, items array<long>",
    )
