"""Remove duplicate word sequences by level-wise pruning with doubling window lengths.

A sequence can only be a duplicate if its sub-windows are. Short windows are counted first, and only passages with
duplicates are rescanned at twice the window length, until the full length is reached or no passages remain. Below the
full length, it is enough to count each sequence's minimizer (the sub-window with the smallest hash), since identical
sequences share the same minimizer. Only the last level counts every window, and by then little text remains.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.arrays import mix64, window_hashes
from curbwatch.llm.blocks import TextBlock
from curbwatch.llm.passages import (
    WindowFingerprints,
    anchor_windows,
    remove_passages,
    prune_windows,
    find_unique_windows,
    docs_to_passages,
)
from curbwatch.llm.tables import materialize, total_bytes
from curbwatch.storage import RollingTable

# A deliberately low estimate, which favors more, smaller buckets.
_BYTES_PER_WORD = 4


def remove_repeated_words(
    docs: DataFrame, window: int = 35, shortest: int = 8
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    overlapping ones and those within a single document. Surrounding whitespace is preserved. Sequences are compared
    using two independent hashes; the false positive probability per sequence is below 1e-13 at any corpus size.

    Returns `doc_id`, the remaining `text`, `n_words`, `n_removed` and the removed `spans` (word offsets) per input row.
    Null text is treated as empty, and texts under `window` words are unchanged. Duplicate rows count as repeats of each
    other. Null and duplicate IDs are preserved, other columns are ignored, and empty input produces empty output.
    """
    cleaned = remove_passages(
        docs, find_repeated_word_passages(docs, window, shortest), TextBlock.words
    )
    text = F.col("kept").cast("string").alias("text")
    n_words = F.col("n_units").alias("n_words")
    return cleaned.select("doc_id", text, n_words, "n_removed", "spans")


def find_repeated_word_passages(
    docs: DataFrame, window: int = 35, shortest: int = 8
) -> DataFrame:
    """Return passages in which every sequence of `window` words is a duplicate. `shortest` only affects performance."""
    passages = docs_to_passages(docs)
    rolling_table = RollingTable("word-passages")
    n_bytes = total_bytes(docs, "text")
    for length in doubling_lengths(window, shortest):
        level = _PruningLevel(length, window)
        unique_windows = find_unique_windows(
            passages, level.marks, n_bytes / _BYTES_PER_WORD * level.marks_per_word
        )
        passages = materialize(
            prune_windows(passages, unique_windows, window, TextBlock.words),
            rolling_table,
        )
        if length == window or not (n_bytes := total_bytes(passages, "body")):
            break
    return passages


def doubling_lengths(window: int, shortest: int) -> list[int]:
    """Return window lengths from at least `shortest` up to `window`, where length n is followed by 2n or 2n - 1."""
    if window < 1 or shortest < 1:
        raise ValueError("Windows must have at least one word")
    half = ceil(window / 2)
    return (
        [*doubling_lengths(half, shortest), window]
        if shortest <= half < window
        else [window]
    )


@dataclass(frozen=True)
class _PruningLevel:
    """A pruning pass that fingerprints sequences of `window` words using sub-windows of `length` words."""

    length: int
    window: int

    @property
    def marks_per_word(self) -> float:
        return 2 / (self.window - self.length + 2)

    def marks(self, block: TextBlock) -> WindowFingerprints:
        words = block.words()
        word_hashes = block.hashes(words.starts, words.ends)
        hashes = window_hashes(word_hashes, self.length)
        # A hash collision at a lower level only retains a passage for one more level.
        partition_hashes = (
            window_hashes(mix64(word_hashes), self.length)
            if self.length == self.window
            else hashes
        )
        text_idx, anchors, starts, ends = anchor_windows(
            hashes, words.bounds, self.window, self.window - self.length + 1
        )
        offsets = words.bounds[text_idx]
        return WindowFingerprints(
            text_idx,
            starts - offsets,
            ends - offsets,
            hashes[anchors],
            partition_hashes[anchors],
        )
