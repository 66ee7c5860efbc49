"""BPE encoding with chunk-level deduplication across documents, and decoding.

Content-defined chunking splits texts where a rolling hash falls below a threshold, so duplicates, near-duplicates and
quoted passages produce the same chunks at any offset. Each chunk shared by multiple documents is encoded once and
joined back to them. A chunk boundary can fall inside a token, so each one is repaired by re-encoding (`Codec.stitch`).

A fixed-size Bloom filter identifies shared chunks, so documents without any are encoded map-side and never shuffled.
A false positive only sends a chunk through the slower join path.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.arrays import to_list_array, find_list_indices
from curbwatch.llm.blocks import TextBlock, as_bytes, slice_batches
from curbwatch.llm.bpe import Codec
from curbwatch.llm.tables import (
    DOC_KEY,
    doc_key,
    repartition_if_small,
    materialize,
    sanitized_text,
)
from curbwatch.llm.tokenizer_files import read_tokenizer
from curbwatch.operators.skew import join_group_stats

_ROLLING_BYTES = 16
_MEAN_CHUNK_BYTES = 512
_MIN_CHUNK_BYTES = 64
# Limits the broadcast size of the most frequent chunks. Longer chunks are encoded with the surrounding text.
_MAX_CHUNK_BYTES = 16 * _MEAN_CHUNK_BYTES
_BLOOM_FILTER_BITS = 1 << 26
_ROLLING_BASE = 0x9E35
_SLICE_BYTES = 2 << 20


def encode_texts(
    docs: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and `ids` for each input row, identical to the tokenizers library's encoding of the full text.

    No special tokens are added, and nothing is truncated or padded. `with_decoded` adds a `decoded` column
    equivalent to `decode_ids`, without a second round trip to Python.

    Null text is treated as empty and produces no ids. Duplicate rows and null document ids are preserved, and other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer = sc.broadcast({"definition": read_tokenizer(tokenizer_file)})
    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), sanitized_text())
    )
    bloom_filter = sc.broadcast(_build_shared_chunk_filter(texts))
    schema = "doc_id long, ids array<int>" + ", decoded string" * with_decoded

    def build_batch(
        codec: Codec, doc_ids: pa.Array, sequences: list[bytes]
    ) -> pa.RecordBatch:
        ids = codec.as_column(sequences)
        decoded = {"decoded": codec.decode(ids)} if with_decoded else {}
        return pa.record_batch({"doc_id": doc_ids, "ids": ids} | decoded)

    def encode_directly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_worker_codec(tokenizer)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            batch = batch.filter(
                _find_shared_chunks(batch["text"], bloom_filter.value)
                .value_lengths()
                .to_numpy()
                == 0
            )
            yield build_batch(codec, batch["doc_id"], codec.encode(batch["text"]))

    def encode_from_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = _get_worker_codec(tokenizer)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            yield build_batch(
                codec,
                batch["doc_id"],
                _assemble_token_ids(codec, TextBlock(batch["text"]), batch["chunks"]),
            )

    chunked_docs = _with_encoded_chunks(
        _find_docs_with_shared_chunks(texts, bloom_filter), tokenizer
    )
    return texts.mapInArrow(encode_directly, schema).unionByName(
        chunked_docs.mapInArrow(encode_from_chunks, schema)
    )


def decode_ids(ids: Column | str, tokenizer_file: str) -> Column:
    """Decode an array of token ids to text, matching the tokenizers library with special tokens kept.

    Null and out-of-vocabulary ids are skipped. A null array decodes to an empty string.
    """
    definition = read_tokenizer(tokenizer_file)
    vocab_size = Codec(definition).vocabulary_size

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Codec(definition).decode, batches)

    return decode(
        F.coalesce(
            F.filter(ids, lambda token_id: token_id.between(0, vocab_size - 1)),
            F.array(),
        )
    )


def _get_worker_codec(tokenizer: Broadcast) -> Codec:
    """Return the worker's codec, stored on its copy of the broadcast so the word cache is reused across tasks."""
    if "codec" not in tokenizer.value:
        tokenizer.value["codec"] = Codec(tokenizer.value["definition"])
    return tokenizer.value["codec"]


def find_content_defined_chunks(
    block: TextBlock,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and hashes of chunks worth deduplicating. Each text is chunked independently."""
    rolling_hash = block.data.astype(np.uint16)
    window_size = 1
    while window_size < _ROLLING_BYTES:
        shifted = rolling_hash[:-window_size] * np.uint16(
            pow(_ROLLING_BASE, window_size, 2**16)
        )
        rolling_hash = shifted + rolling_hash[window_size:]
        window_size = 2 * window_size
    offsets = np.flatnonzero(rolling_hash < 2**16 // _MEAN_CHUNK_BYTES)
    is_within_text = (
        offsets + _ROLLING_BYTES
        <= block.bounds[find_list_indices(offsets, block.bounds) + 1]
    )
    offsets = np.union1d(
        offsets[is_within_text & (block.data[offsets] & 0xC0 != 0x80)], block.bounds
    )
    offsets = np.union1d(
        offsets[1:][np.diff(offsets) >= _MIN_CHUNK_BYTES], block.bounds
    )

    chunks = block.slices(offsets[:-1], offsets[1:])
    # A chunk without a space would be fully re-encoded when its boundaries are repaired.
    has_space = np.fromiter((b" " in chunk for chunk in chunks), bool)
    is_eligible = (
        has_space
        & (np.diff(offsets) >= _MIN_CHUNK_BYTES)
        & (np.diff(offsets) <= _MAX_CHUNK_BYTES)
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64).view(
        np.int64
    )
    return offsets[:-1][is_eligible], offsets[1:][is_eligible], hashes[is_eligible]


def _build_shared_chunk_filter(texts: DataFrame) -> np.ndarray:
    """Build a Bloom filter, as 64-bit words, with one bit set for each chunk found under multiple document ids.

    Copies of the same document, such as those from dataset mixing, are adjacent and cheaper to encode than to shuffle.
    """

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            block = TextBlock(batch["text"])
            starts, _, hashes = find_content_defined_chunks(block)
            yield pa.record_batch(
                {
                    "hash": hashes,
                    "doc_id": batch["doc_id"].take(
                        find_list_indices(starts, block.bounds)
                    ),
                }
            )

    occurrences = texts.mapInArrow(hash_chunks, "hash long, doc_id long")
    shared_hashes = (
        occurrences.groupBy("hash")
        .agg(F.expr("min(doc_id) < max(doc_id) AS is_shared"))
        .filter("is_shared")
    )
    bits = shared_hashes.selectExpr(f"int(pmod(hash, {_BLOOM_FILTER_BITS})) AS bit")
    words = (
        bits.groupBy(F.expr("bit div 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, bit % 64)) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    bloom_filter[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom_filter


def _find_shared_chunks(texts: pa.Array, bloom_filter: np.ndarray) -> pa.ListArray:
    """Return the `start` and `end` byte offsets of each text's chunks that match the Bloom filter."""
    block = TextBlock(texts)
    starts, ends, hashes = find_content_defined_chunks(block)
    is_shared = (
        bloom_filter[hashes % _BLOOM_FILTER_BITS >> 6] >> (hashes & 63) & 1
    ).astype(bool)
    starts, ends = starts[is_shared], ends[is_shared]
    text_starts = block.bounds[find_list_indices(starts, block.bounds)]
    spans = pa.StructArray.from_arrays(
        [np.int32(starts - text_starts), np.int32(ends - text_starts)], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts, block.bounds))


def _find_docs_with_shared_chunks(
    texts: DataFrame, bloom_filter: Broadcast
) -> DataFrame:
    """Return the documents that contain shared chunks, with the chunk offsets in `spans`."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            spans = _find_shared_chunks(batch["text"], bloom_filter.value)
            yield batch.append_column("spans", spans).filter(
                spans.value_lengths().to_numpy() > 0
            )

    docs = texts.mapInArrow(
        filter_batches,
        "doc_id long, text string, spans array<struct<start: int, end: int>>",
    )
    return materialize(docs.select("*", *doc_key()), "chunk-sharers")


def _with_encoded_chunks(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Encode each distinct chunk once and return `doc_id`, `text` and sorted `chunks` (`start`, `end`, `ids`)."""

    @F.arrow_udf("binary")
    def encode(chunks: pa.Array) -> pa.Array:
        return pa.array(_get_worker_codec(tokenizer).encode(chunks), pa.binary())

    chunks_sql = "transform(spans, s -> struct(s.start, s.end, substr(body, s.start + 1, s.end - s.start) AS chunk))"
    occurrences = docs.select(
        *DOC_KEY,
        F.expr(f"inline(transform(array(binary(text)), body -> {chunks_sql})[0])"),
    )
    counts = occurrences.groupBy("chunk").agg(F.count("*").alias("uses"))
    encoded = materialize(
        counts.select(
            F.md5("chunk").alias("digest"), "uses", encode("chunk").alias("ids")
        ),
        "chunk-ids",
    )

    occurrences = occurrences.select(
        *DOC_KEY, "start", "end", F.md5("chunk").alias("digest")
    ).distinct()
    chunks_by_doc = (
        join_group_stats(occurrences, encoded, ["digest"], "uses")
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "ids"))).alias(
                "chunks"
            )
        )
    )
    return docs.join(chunks_by_doc, DOC_KEY).select("doc_id", "text", "chunks")


def _assemble_token_ids(
    codec: Codec, block: TextBlock, chunks: pa.ListArray
) -> list[bytearray]:
    """Encode each text's unshared segments and merge them with its pre-encoded shared chunks."""
    text_starts, chunks = (
        np.repeat(block.bounds[:-1], chunks.value_lengths()),
        chunks.flatten(),
    )
    starts, ends = (
        text_starts + chunks.field(name).to_numpy() for name in ("start", "end")
    )
    offsets = np.unique(np.concatenate([block.bounds, starts, ends]))
    is_shared = np.isin(offsets[:-1], starts)
    unshared_ids = iter(
        codec.encode(block.slices(offsets[:-1][~is_shared], offsets[1:][~is_shared]))
    )
    shared_ids = iter(as_bytes(chunks.field("ids")))
    return codec.stitch(
        block,
        offsets,
        [next(shared_ids if shared else unshared_ids) for shared in is_shared.tolist()],
    )
