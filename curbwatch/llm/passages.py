"""Find and remove the duplicate passages in a corpus.

A *window* is a fixed number of consecutive units, which are bytes or words. A *passage* is a span of a document in
which every window is still a duplicate candidate: a row of `DOC_KEY`, `offset` and `length` in units, and the bytes in
`body`. Each text starts as one passage. Windows found to occur only once are pruned, which splits their passage,
so each step processes less text than the one before.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.arrays import (
    to_list_array,
    flatten_list_array,
    batch_by_size,
    find_list_indices,
    find_run_offsets,
    window_minima,
)
from curbwatch.llm.blocks import TextBlock, UnitSpans, iter_text_blocks
from curbwatch.llm.tables import DOC_KEY, doc_key, repartition_if_small
from curbwatch.session import get_shuffle_parallelism

PASSAGE_KEY = [*DOC_KEY, "offset"]

# `struck` lists the pruned ranges of window start positions within the passage, as flattened (start, stop) pairs.
PRUNED_WINDOWS_SCHEMA = "id_hash long, text_hash long, offset long, struck array<int>"

_FINGERPRINTS_PER_BUCKET = 500_000
_FINGERPRINTS_PER_RUN = 400_000
_POSITION_MASK = np.uint64(0xFFFFFFFF)

UnitSplitter = Callable[[TextBlock], UnitSpans]


class Anchors(NamedTuple):
    """In text `texts[i]`, the windows that start in `[firsts[i], stops[i])` are anchored at position `places[i]`."""

    texts: np.ndarray
    places: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray


class WindowFingerprints(NamedTuple):
    """Fingerprints of window substrings. `firsts` and `stops` bound the windows to prune if their substring is unique.

    `routes` is a second hash of the same substring, used to partition the fingerprints for counting.
    """

    texts: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray
    fingerprints: np.ndarray
    routes: np.ndarray


def anchor_windows(
    ranks: np.ndarray, bounds: np.ndarray, window: int, num_candidates: int
) -> Anchors:
    """Anchor every window at the lowest-ranked of its first `num_candidates` units, taking the leftmost in a tie.

    The choice depends only on the window's content, so identical windows get the same anchor, and adjacent windows
    usually share one (Schleimer et al., "Winnowing", 2003). Positions are relative to the start of the block.
    """
    num_windows = bounds[-1] - window + 1
    if num_windows <= 0:
        return Anchors(*np.empty((4, 0), np.int64))
    ranks = ranks[: num_windows + num_candidates - 1] & ~_POSITION_MASK
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    minima = window_minima(ranks, num_candidates)

    is_boundary = np.ones(num_windows + 1, bool)
    is_boundary[1:-1] = minima[1:] != minima[:-1]
    has_window = np.diff(bounds) >= window
    is_boundary[bounds[:-1][has_window]] = is_boundary[
        bounds[1:][has_window] - window + 1
    ] = True
    run_offsets = np.flatnonzero(is_boundary)
    text_indices = find_list_indices(run_offsets[:-1], bounds)
    in_bounds = run_offsets[:-1] + window <= bounds[text_indices + 1]
    starts = run_offsets[:-1][in_bounds]
    return Anchors(
        text_indices[in_bounds],
        (minima[starts] & _POSITION_MASK).astype(np.int64),
        starts,
        run_offsets[1:][in_bounds],
    )


def docs_to_passages(docs: DataFrame) -> DataFrame:
    """Convert each document to a single passage."""
    return repartition_if_small(docs.select("doc_id", "text")).select(
        *doc_key(), F.expr("0L AS offset"), _text_bytes()
    )


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary").alias("body")


def find_unique_windows(
    passages: DataFrame,
    fingerprint_fn: Callable[[TextBlock], WindowFingerprints],
    expected_fingerprints: float,
) -> DataFrame:
    """Return the windows whose fingerprint occurs exactly once across all passages, in `PRUNED_WINDOWS_SCHEMA`.

    Fingerprints are packed and shuffled to buckets of bounded size. One that repeats within a task is a known duplicate
    and is sent once, only for others to match against, so a very common passage does not skew any bucket.
    """
    num_buckets = max(
        get_shuffle_parallelism(passages.sparkSession),
        ceil(expected_fingerprints / _FINGERPRINTS_PER_BUCKET),
    )

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = (
            _build_fingerprint_table(batch, fingerprint_fn(block))
            for batch, block in iter_text_blocks(batches, "body")
        )
        for run in batch_by_size(
            tables, lambda table: table.shape[1], _FINGERPRINTS_PER_RUN
        ):
            yield _pack_fingerprints(np.hstack(run), num_buckets)

    packed = passages.select(*PASSAGE_KEY, "body").mapInArrow(
        emit_fingerprints, "bucket long, marks binary"
    )
    return packed.groupBy("bucket").applyInArrow(
        _find_unique_windows_in_bucket, PRUNED_WINDOWS_SCHEMA
    )


def _build_fingerprint_table(
    batch: pa.RecordBatch, windows: WindowFingerprints
) -> np.ndarray:
    """Build a matrix with one column per fingerprint: partition hash, fingerprint, start, stop and passage key."""
    key = [batch[name].to_numpy()[windows.texts] for name in PASSAGE_KEY]
    return np.stack(
        [
            windows.routes.view(np.int64),
            windows.fingerprints.view(np.int64),
            windows.firsts,
            windows.stops,
            *key,
        ]
    )


def _count_occurrences(fingerprints: np.ndarray) -> np.ndarray:
    """Return each fingerprint's count at one of its positions, and 0 at the others."""
    order = np.argsort(fingerprints)
    bounds = find_run_offsets(fingerprints[order])
    counts = np.zeros(len(order), np.int64)
    counts[order[bounds[:-1]]] = np.diff(bounds)
    return counts


def _pack_fingerprints(table: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    counts = _count_occurrences(table[1])
    table[2:, counts > 1] = 0
    bucket = (table[0] % num_buckets).astype(np.min_scalar_type(num_buckets))
    distinct_indices = np.flatnonzero(counts)
    distinct_indices = distinct_indices[
        np.argsort(bucket[distinct_indices], kind="stable")
    ]
    bounds = find_run_offsets(bucket[distinct_indices])
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(table[1:].take(distinct_indices[start:stop], axis=1).tobytes())
        for start, stop in pairwise(bounds)
    ]
    return pa.record_batch(
        {
            "bucket": bucket[distinct_indices[bounds[:-1]]].astype(np.int64),
            "marks": pa.array(payloads, pa.binary()),
        }
    )


def _find_unique_windows_in_bucket(bucket: pa.Table) -> pa.Table:
    payloads = map(zstandard.ZstdDecompressor().decompress, bucket["marks"].to_pylist())
    table = np.hstack(
        [
            np.frombuffer(payload, np.int64).reshape(3 + len(PASSAGE_KEY), -1)
            for payload in payloads
        ]
    )
    return build_pruned_windows_table(table[1:, _count_occurrences(table[0]) == 1])


def build_pruned_windows_table(ranges: np.ndarray) -> pa.Table:
    """Convert (start, stop, passage key) columns to a table in `PRUNED_WINDOWS_SCHEMA`, dropping empty ranges."""
    ranges = ranges[:, ranges[0] < ranges[1]]
    bounds = find_run_offsets(*ranges[2:])
    key = {name: values[bounds[:-1]] for name, values in zip(PASSAGE_KEY, ranges[2:])}
    return pa.table(
        key
        | {"struck": to_list_array(ranges[:2].T.astype(np.int32).ravel(), 2 * bounds)}
    )


def prune_windows(
    passages: DataFrame,
    pruned_windows: DataFrame,
    window: int,
    split_units: UnitSplitter,
) -> DataFrame:
    """Split the passages around `pruned_windows` and return the remaining passages."""

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in iter_text_blocks(batches, "body"):
            units = split_units(block)
            text_starts = units.bounds[:-1]
            pruned_bounds, counts = flatten_list_array(batch["struck"])
            pruned_bounds = pruned_bounds + np.repeat(text_starts, counts)
            starts = np.sort(np.concatenate([text_starts, pruned_bounds[1::2]]))
            stops = np.sort(
                np.concatenate(
                    [
                        pruned_bounds[::2],
                        np.maximum(text_starts, units.bounds[1:] - window + 1),
                    ]
                )
            )
            starts, ends = starts[starts < stops], stops[starts < stops] + window - 1
            text_indices = find_list_indices(starts, units.bounds)
            yield pa.record_batch(
                {name: batch[name].take(text_indices) for name in DOC_KEY}
                | {
                    "offset": batch["offset"].to_numpy()[text_indices]
                    + starts
                    - text_starts[text_indices],
                    "length": ends - starts,
                    "body": pa.array(
                        block.slices(units.starts[starts], units.ends[ends - 1]),
                        pa.binary(),
                    ),
                }
            )

    by_passage = pruned_windows.groupBy(*PASSAGE_KEY).agg(
        F.flatten(F.collect_list("struck")).alias("struck")
    )
    joined = passages.join(by_passage.hint("shuffle_hash"), PASSAGE_KEY, "left")
    return joined.mapInArrow(
        split_passages,
        "id_hash long, text_hash long, offset long, length long, body binary",
    )


def remove_passages(
    docs: DataFrame, passages: DataFrame, split_units: UnitSplitter
) -> DataFrame:
    """Remove each document's passages. Return `doc_id`, the bytes `kept`, `n_units`, `n_removed` and removed `spans`.

    Spans are measured in units, with an exclusive end. Overlapping or adjacent passages are merged into one span.
    """

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in iter_text_blocks(batches, "body"):
            units = split_units(block)
            text_indices, starts, ends = _merge_spans(batch["spans"])
            text_starts = units.bounds[text_indices]
            span_bounds = np.searchsorted(text_indices, np.arange(len(batch) + 1))
            segments = block.slices(
                np.sort(
                    np.concatenate(
                        [block.bounds[:-1], units.ends[text_starts + ends - 1]]
                    )
                ),
                np.sort(
                    np.concatenate(
                        [units.starts[text_starts + starts], block.bounds[1:]]
                    )
                ),
            )
            segment_bounds = span_bounds + np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "kept": pa.array(
                        [b"".join(segments[a:b]) for a, b in pairwise(segment_bounds)],
                        pa.binary(),
                    ),
                    "n_units": np.diff(units.bounds),
                    "n_removed": np.bincount(
                        text_indices, ends - starts, len(batch)
                    ).astype(np.int64),
                    "spans": to_list_array(
                        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                        span_bounds,
                    ),
                }
            )

    span = F.struct(F.col("offset").alias("start"), F.expr("offset + length AS end"))
    spans = passages.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    joined = docs.select("doc_id", *doc_key(), _text_bytes()).join(
        spans.hint("shuffle_hash"), DOC_KEY, "left"
    )
    return joined.select(F.col("doc_id").cast("long"), "body", "spans").mapInArrow(
        remove_spans,
        "doc_id long, kept binary, n_units long, n_removed long, spans array<struct<start: long, end: long>>",
    )


def _merge_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's spans, which must be sorted and not nested. Return the text indices, starts and ends."""
    flat = spans.flatten()
    text_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts = flat.field("start").to_numpy()
    ends = flat.field("end").to_numpy()
    is_boundary = np.ones(len(text_indices) + 1, bool)
    is_boundary[1:-1] = (text_indices[1:] != text_indices[:-1]) | (
        starts[1:] > ends[:-1]
    )
    return (
        text_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )
