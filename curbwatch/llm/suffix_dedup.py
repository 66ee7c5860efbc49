"""Remove duplicate byte substrings using a sparse suffix array built by a distributed merge sort.

1. Every window is anchored at a position that depends only on its content, followed by a *seed* a third of the window
   long. Identical windows have the same anchor, so only the suffixes at anchors need sorting, about one in seventy.
2. A suffix with a unique seed cannot match. These are pruned by fingerprint before any suffix is shuffled.
3. Each task sorts its remaining suffixes and emits them front-coded, one run per bucket. Buckets are assigned by a hash
   of the seed, which balances them without sampling splitters and co-locates all suffixes that can match.
4. A loser tree merges each bucket's runs, which also yields the longest common prefix (LCP) of adjacent suffixes. These
   matches are extended to the left, byte by byte, to determine exactly which windows are duplicates. Nothing is removed
   based on a hash alone.
"""

from bisect import bisect
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.arrays import GOLDEN_RATIO_64, combine
from curbwatch.llm.blocks import TextBlock, iter_text_blocks
from curbwatch.llm.passages import (
    PASSAGE_KEY,
    PRUNED_WINDOWS_SCHEMA,
    Anchors,
    WindowFingerprints,
    anchor_windows,
    remove_passages,
    prune_windows,
    build_pruned_windows_table,
    find_unique_windows,
    docs_to_passages,
)
from curbwatch.llm.suffix_runs import (
    ORIGIN_FIELDS,
    Suffix,
    common_prefix,
    front_code,
    merge_runs,
    read_run,
)
from curbwatch.llm.tables import materialize, total_bytes
from curbwatch.session import get_shuffle_parallelism

_RUN_SCHEMA = "bucket long, suffixes long, windows long, run binary"
_SUFFIXES_PER_SORT = 100_000

# An origin is the anchor's position in its passage, plus the passage key. This sentinel marks a suffix that repeats
# within its task: all its windows are known duplicates, and it is shuffled only for others to match against.
_SENTINEL_ORIGIN = [-1] * ORIGIN_FIELDS


def remove_repeated_bytes(
    docs: DataFrame, window: int = 200, bucket_suffixes: int = 50_000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `window` bytes that also occurs at another position.

    All occurrences are removed, including overlapping ones and those in the same document; a match never spans a
    document boundary. Each merge handles about `bucket_suffixes` suffixes. If a hot seed skews a bucket beyond three
    times that, its windows are sorted individually and redistributed to extra buckets, with the same result.

    Returns `doc_id`, the bytes `kept` (a removal may split a character), `n_bytes`, `n_removed` and the removed `spans`
    for every input row. Null text is treated as empty, and text shorter than `window` bytes is unchanged. Identical
    rows count as duplicates of each other. Null and duplicate ids are passed through, other columns are ignored, and
    empty input gives an empty result.
    """
    cleaned = remove_passages(
        docs,
        find_repeated_byte_passages(docs, window, bucket_suffixes),
        TextBlock.single_bytes,
    )
    return cleaned.withColumnRenamed("n_units", "n_bytes")


def find_repeated_byte_passages(
    docs: DataFrame, window: int = 200, bucket_suffixes: int = 50_000
) -> DataFrame:
    """Return passages that together cover exactly the repeated substrings of `window` bytes."""
    if window < 1:
        raise ValueError("Windows must have at least one byte")
    sorter = _SuffixSorter(window, seed=ceil(window / 3))
    doc_passages = docs_to_passages(docs)
    unmatched = find_unique_windows(
        doc_passages,
        sorter.seed_marks,
        total_bytes(docs, "text") * sorter.anchors_per_byte,
    )
    passages = materialize(
        prune_windows(doc_passages, unmatched, window, TextBlock.single_bytes),
        "byte-passages",
    )

    expected_suffixes = (
        passages.agg(F.sum("length")).first()[0] or 0
    ) * sorter.anchors_per_byte
    buckets = range(
        max(
            get_shuffle_parallelism(docs.sparkSession),
            ceil(expected_suffixes / bucket_suffixes),
        )
    )
    runs = passages.mapInArrow(
        lambda batches: sorter.runs(sorter.anchored(batches), buckets, sorter.seed),
        _RUN_SCHEMA,
    )
    runs = _rebalance_skewed_buckets(
        materialize(runs, "suffix-runs"), sorter, buckets, bucket_suffixes
    )
    unmatched = runs.groupBy("bucket").applyInArrow(
        lambda bucket: sorter.unmatched_windows(bucket), PRUNED_WINDOWS_SCHEMA
    )
    return prune_windows(passages, unmatched, window, TextBlock.single_bytes)


@dataclass(frozen=True)
class _SuffixSorter:
    """Executor-side steps of the distributed suffix sort."""

    window: int
    seed: int

    @property
    def anchors_per_byte(self) -> float:
        return 2 / (self.window - self.seed + 2)

    def _anchors(self, block: TextBlock) -> Anchors:
        ranks = block.leading_bytes(slice(None), self.seed)
        ranks *= GOLDEN_RATIO_64
        return anchor_windows(
            ranks, block.bounds, self.window, self.window - self.seed + 1
        )

    def seed_marks(self, block: TextBlock) -> WindowFingerprints:
        text_indices, positions, starts, stops = self._anchors(block)
        # In a run of identical bytes every position is an anchor, so hash the seeds a slice at a time to bound memory.
        slices = (
            block.leading_bytes(positions + offset, self.seed - offset)
            for offset in range(0, self.seed, 8)
        )
        seed_hashes = reduce(combine, slices, np.ones(len(positions), np.uint64))
        text_starts = block.bounds[text_indices]
        return WindowFingerprints(
            text_indices,
            starts - text_starts,
            stops - text_starts,
            seed_hashes,
            seed_hashes,
        )

    def anchored(self, passages: Iterable[pa.RecordBatch]) -> Iterator[Suffix]:
        """Yield the suffix at each anchor, extending left and right to cover the windows anchored there."""
        for batch, block in iter_text_blocks(passages, "body"):
            text_indices, positions, starts, stops = self._anchors(block)
            origins = [
                positions - block.bounds[text_indices],
                *(batch[name].to_numpy()[text_indices] for name in PASSAGE_KEY),
            ]
            for anchor in np.column_stack(
                [starts, positions, stops + self.window - 1, *origins]
            ):
                start, position, end, *origin = anchor.tolist()
                yield block.raw[position:end], block.raw[start:position][::-1], origin

    def one_per_window(self, runs: Iterable[pa.RecordBatch]) -> Iterator[Suffix]:
        """Expand the suffixes in `runs` into one suffix at the start of each window they cover."""
        for run in (run for batch in runs for run in _read_runs(batch)):
            for _, (text, left_context, origin) in run:
                segment = left_context[::-1] + text
                for start in range(len(segment) - self.window + 1):
                    window_origin = (
                        origin
                        if origin == _SENTINEL_ORIGIN
                        else [origin[0] - len(left_context) + start, *origin[1:]]
                    )
                    yield segment[start : start + self.window], b"", window_origin

    def runs(
        self, suffixes: Iterable[Suffix], buckets: range, prefix_len: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield sorted, front-coded runs, bucketed by a hash of each suffix's first `prefix_len` bytes."""
        compress = zstandard.ZstdCompressor(level=1).compress
        for chunk in batched(suffixes, _SUFFIXES_PER_SORT):
            runs: dict[int, list[Suffix]] = {}
            for suffix in sorted(chunk):
                run = runs.setdefault(
                    buckets[crc32(suffix[0][:prefix_len]) % len(buckets)], []
                )
                if run and run[-1][:2] == suffix[:2]:
                    run[-1] = (*suffix[:2], _SENTINEL_ORIGIN)
                else:
                    run.append(suffix)
            yield pa.record_batch(
                {
                    "bucket": list(runs),
                    "suffixes": [len(run) for run in runs.values()],
                    "windows": [
                        sum(len(a) + len(b) - self.window + 1 for a, b, _ in run)
                        for run in runs.values()
                    ],
                    "run": [compress(front_code(run)) for run in runs.values()],
                }
            )

    def unmatched_windows(self, bucket: pa.Table) -> pa.Table:
        """Merge a bucket's runs and return the windows to prune: those beyond their suffix's longest matches."""
        ranges = []
        for suffixes, lcps in self._equal_seeds(merge_runs(list(_read_runs(bucket)))):
            for (text, left_context, origin), left_len, right_len in zip(
                suffixes, *self._longest_matches(suffixes, lcps)
            ):
                if origin != _SENTINEL_ORIGIN and (
                    left_len < len(left_context) or right_len < len(text)
                ):
                    position, *key = origin
                    start = position - len(left_context)
                    stop = position + len(text) - self.window + 1
                    duplicate_range = (
                        (position - left_len, position + right_len - self.window + 1)
                        if right_len
                        else (stop, stop)
                    )
                    ranges += (start, duplicate_range[0], *key), (
                        duplicate_range[1],
                        stop,
                        *key,
                    )
        return build_pruned_windows_table(
            np.array(ranges, np.int64).reshape(-1, 2 + len(PASSAGE_KEY)).T
        )

    def _equal_seeds(
        self, merged: Iterable[tuple[int, Suffix]]
    ) -> Iterator[tuple[list[Suffix], list[int]]]:
        """Yield each suffix array interval that shares a seed, with the LCP lengths of its adjacent suffixes."""
        suffixes, lcps = [], []
        for lcp, suffix in merged:
            if lcp < self.seed and suffixes:
                yield suffixes, lcps
                suffixes, lcps = [], []
            suffixes.append(suffix)
            lcps.append(lcp)
        yield suffixes, lcps

    def _longest_matches(
        self, suffixes: list[Suffix], lcps: list[int]
    ) -> tuple[list[int], list[int]]:
        """Return how far left and right each suffix is covered by matches of at least one full window.

        Adjacent intervals are merged in descending LCP order, each kept sorted by the reversed left context of its
        suffixes. The longest left match at that prefix length is then between neighbours in that order.
        """
        count = len(suffixes)
        max_left, max_right = [0] * count, [0] * count
        other_end = list(range(count))
        intervals = {
            index: [(suffix[1], index)] for index, suffix in enumerate(suffixes)
        }
        for boundary in sorted(range(1, count), key=lcps.__getitem__, reverse=True):
            first = other_end[boundary - 1]
            last = other_end[boundary]
            right_len = lcps[boundary]
            smaller, larger = sorted(
                (intervals[first], intervals.pop(boundary)), key=len
            )
            for member in smaller:
                position = bisect(larger, member)
                for neighbour in larger[max(position - 1, 0) : position + 1]:
                    left_len = common_prefix(member[0], neighbour[0])
                    if left_len + right_len >= self.window:
                        for index in member[1], neighbour[1]:
                            max_left[index], max_right[index] = max(
                                max_left[index], left_len
                            ), max(max_right[index], right_len)
                larger.insert(position, member)
            intervals[first], other_end[first], other_end[last] = larger, last, first
        return max_left, max_right


def _read_runs(
    batch: pa.Table | pa.RecordBatch,
) -> Iterator[Iterator[tuple[int, Suffix]]]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (
        read_run(decompress(run.as_py()), count.as_py())
        for run, count in zip(batch["run"], batch["suffixes"])
    )


def _rebalance_skewed_buckets(
    runs: DataFrame, sorter: _SuffixSorter, buckets: range, bucket_suffixes: int
) -> DataFrame:
    """Replace the runs of skewed buckets with runs of individual windows, bucketed by a hash of the full window."""
    sizes = runs.groupBy("bucket").agg(
        F.sum("suffixes").alias("suffixes"), F.sum("windows").alias("windows")
    )
    skewed_buckets = sizes.filter(F.col("suffixes") > 3 * bucket_suffixes)
    num_windows = skewed_buckets.agg(F.sum("windows")).first()[0]
    if not num_windows:
        return runs
    extra_buckets = range(
        buckets.stop, buckets.stop + ceil(num_windows / bucket_suffixes)
    )
    rebalanced = (
        runs.join(skewed_buckets, "bucket", "left_semi")
        .repartition(get_shuffle_parallelism(runs.sparkSession))
        .mapInArrow(
            lambda batches: sorter.runs(
                sorter.one_per_window(batches), extra_buckets, sorter.window
            ),
            _RUN_SCHEMA,
        )
    )
    return runs.join(skewed_buckets, "bucket", "left_anti").unionByName(rebalanced)
