"""Approximate nearest neighbours by Euclidean distance.

Vectors are hash-partitioned by id into shards and queries into blocks, both of bounded size, so many identical vectors
cannot skew a single task. Each block is searched against each shard with a `CollisionIndex`, and the per-shard top-k
results are merged.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from curbwatch.llm.collision_index import CollisionIndex
from curbwatch.llm.tables import materialize
from curbwatch.llm.vectors import as_matrix, is_valid_vector
from curbwatch.session import get_shuffle_parallelism

_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query_hash": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
_QUERIES_PER_BLOCK = 2048


def find_nearest_neighbours(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    shard_vectors: int = 8192,
) -> DataFrame:
    """Return each query's `k` nearest vectors: `query_id`, 1-based `rank`, `vec_id` and the exact distance as `score`.

    Both inputs need `vec_id` and `embedding`. Every vector is indexed. The farthest true neighbour is found with a
    probability of about `recall`, and nearer ones with a higher probability; a `recall` of 1 uses brute force. Ties go
    to the smaller id. A query never matches its own id, and gets fewer rows if there are fewer than `k` candidates.

    Rows with a null id are dropped, as are vectors that are null, zero or have a null or non-finite component. Only
    vectors of equal dimension are compared. Identical rows are deduplicated; different vectors with the same id are
    separate queries and candidates. Other columns are ignored, and empty input gives an empty result.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError(
            "The count must be positive, and the recall must lie in (0, 1]"
        )
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(embeddings)
    num_blocks = max(ceil(queries.count() / _QUERIES_PER_BLOCK), 1)
    num_shards = max(ceil(vectors.count() / shard_vectors), 1)

    def replicate_and_group(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        partition_id = (
            F.pmod(F.xxhash64("vec_id", "vector_hash"), F.lit(num_partitions))
            .cast("int")
            .alias(partition_col)
        )
        replicated = df.select(
            "*",
            partition_id,
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
        )
        return replicated.repartition(
            get_shuffle_parallelism(df.sparkSession), "block", "shard"
        ).groupBy("block", "shard")

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(query_block, shard, k, recall), _NEIGHBOUR_SCHEMA
        ).combine_chunks()

    cogrouped = replicate_and_group(
        queries, "block", num_blocks, "shard", num_shards
    ).cogroup(replicate_and_group(vectors, "shard", num_shards, "block", num_blocks))
    candidates = cogrouped.applyInArrow(
        search, "query_id long, query_hash long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def measure_recall(
    neighbours: DataFrame, queries: DataFrame, embeddings: DataFrame, k: int = 10
) -> float:
    """Return the recall@k of `neighbours` against a brute-force search, or 1 if the queries have no true neighbours."""
    ground_truth = find_nearest_neighbours(queries, embeddings, k, recall=1)
    hits = neighbours.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
    recall = (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.zeroifnull("hit")))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    valid_df = embeddings.filter(is_valid_vector() & F.isnotnull("vec_id")).select(
        F.col("vec_id").cast("long"), "embedding"
    )
    return materialize(
        valid_df.distinct().withColumn("vector_hash", F.xxhash64("embedding")),
        "usable-vectors",
    )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, recall: float
) -> Iterator[pa.RecordBatch]:
    dims = [
        pc.list_value_length(table["embedding"]).to_numpy()
        for table in (query_block, shard)
    ]
    for dim in np.intersect1d(*dims):
        queries = query_block.filter(dims[0] == dim)
        candidates = shard.filter(dims[1] == dim).sort_by("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        query_hashes = queries["vector_hash"].to_numpy()
        ids = candidates["vec_id"].to_numpy()
        query_vectors, vectors = as_matrix(queries["embedding"]), as_matrix(
            candidates["embedding"]
        )
        if recall < 1:
            self_match_counts = np.searchsorted(
                ids, query_ids, "right"
            ) - np.searchsorted(ids, query_ids)
            results = CollisionIndex(vectors, recall).search(
                query_vectors, k + self_match_counts
            )
        else:
            results = (
                (np.arange(len(ids)), np.linalg.norm(vectors - query, axis=1))
                for query in query_vectors
            )

        for query_id, query_hash, (indices, distances) in zip(
            query_ids, query_hashes, results
        ):
            order = np.argsort(distances, kind="stable")
            top_k = order[ids[indices[order]] != query_id][:k]
            columns = np.broadcast_arrays(
                query_id, query_hash, ids[indices[top_k]], distances[top_k]
            )
            yield pa.record_batch(
                [np.ascontiguousarray(column) for column in columns],
                schema=_NEIGHBOUR_SCHEMA,
            )
