"""Store blocks of texts as contiguous UTF-8 byte arrays for vectorized processing without per-word loops."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbwatch.llm.arrays import (
    counts_to_offsets,
    combine,
    ragged_indices,
    find_run_offsets,
    mix64,
)

# Small enough for the arrays derived from a block to fit in the CPU cache.
BLOCK_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class UnitSpans(NamedTuple):
    """Byte ranges of the words or other units in a block. Text i contains spans `bounds[i]` to `bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBlock:
    """Non-null texts concatenated in `data`. Text i is `data[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, texts: pa.Array | Sequence[bytes]):
        values = as_bytes(texts) if isinstance(texts, pa.Array) else texts
        self.bounds = counts_to_offsets(
            np.fromiter(map(len, values), np.int64, len(values))
        )
        self.raw = b"".join([*values, bytes(8)])
        self.data = np.frombuffer(self.raw, np.uint8, self.bounds[-1])
        # Overlapping view that reads the eight bytes at each offset as a little-endian uint64.
        self.octets = np.ndarray(len(self.data) + 1, "<u8", self.raw, strides=1)

    def single_bytes(self) -> UnitSpans:
        offsets = np.arange(len(self.data) + 1)
        return UnitSpans(offsets[:-1], offsets[1:], self.bounds)

    def words(self) -> UnitSpans:
        """Return the spans of words delimited by ASCII whitespace (0x20 and 0x09-0x0D)."""
        return self.runs(
            (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        )

    def runs(self, mask: np.ndarray) -> UnitSpans:
        """Return the maximal runs of bytes selected by `mask`, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return UnitSpans(
            starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
            np.searchsorted(starts, self.bounds),
        )

    def leading_bytes(
        self, starts: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Pack up to the first eight bytes of each range into a uint64."""
        return self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each range."""
        lengths = ends - starts
        hashes = combine(mix64(self.leading_bytes(starts, lengths)), lengths)
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            extra_part_counts = (lengths[long_spans] - 1) >> 3
            parents, part_indices = ragged_indices(extra_part_counts)
            parents = long_spans[parents]
            offsets = 8 * part_indices + 8
            parts = combine(
                mix64(
                    self.leading_bytes(
                        starts[parents] + offsets, lengths[parents] - offsets
                    )
                ),
                -offsets,
            )
            hashes[long_spans] += np.add.reduceat(
                parts, counts_to_offsets(extra_part_counts)[:-1]
            )
        return hashes

    def cut_at(self, offsets: np.ndarray) -> pa.Array:
        """Return a zero-copy array of the segments between consecutive offsets."""
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        raw = self.raw
        return [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


class CharacterClassifier:
    """Label each byte of valid UTF-8 with its character's class. `classify` is called once per distinct character."""

    def __init__(self, classify: Callable[[str], int]):
        self._ascii = bytes(classify(chr(code)) for code in range(128)) + bytes(128)
        self._classify = cache(
            lambda code: classify(code.to_bytes(4, "little").rstrip(b"\0").decode())
        )

    def of(self, block: TextBlock) -> np.ndarray:
        classes = np.frombuffer(
            bytearray(block.raw).translate(self._ascii), np.uint8, len(block.data)
        )
        non_ascii = np.flatnonzero(block.data >= 0x80)
        lead_offsets = non_ascii[block.data[non_ascii] >= 0xC0]
        widths = (
            2 + (block.data[lead_offsets] >= 0xE0) + (block.data[lead_offsets] >= 0xF0)
        )
        codes, inverse = np.unique(
            block.leading_bytes(lead_offsets, widths), return_inverse=True
        )
        classes[non_ascii] = np.repeat(
            np.fromiter(map(self._classify, codes.tolist()), np.uint8)[inverse], widths
        )
        return classes


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert a string or binary column to a list of bytes. Going through NumPy is much faster than `to_pylist`."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices containing about `size` bytes of `column`. Larger values are never split."""
    for batch in batches:
        offsets = counts_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for start, stop in pairwise(find_run_offsets(offsets // size)):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Yield batch slices, each paired with a `TextBlock` built from `column`."""
    return (
        (batch, TextBlock(batch[column])) for batch in slice_batches(batches, column)
    )
