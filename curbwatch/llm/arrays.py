"""Small NumPy routines for the work inside tasks: hashing, ragged arrays and connected components."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    mixed = values >> 30
    mixed ^= values
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """The hash of ordered pairs of a hash and any non-negative integer."""
    return mix64(
        left * GOLDEN_RATIO_64 + np.asarray(right).astype(np.uint64, copy=False)
    )


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every `length` consecutive values, each built from those of its two halves."""
    return _reduce_windows(hashes, length, combine)


def window_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every `length` consecutive values."""
    return _reduce_windows(values, length, np.minimum)


def _reduce_windows(values: np.ndarray, length: int, join: Callable) -> np.ndarray:
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = join(values[:-step], values[step:])
        covered = covered + step
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several lists begins when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of these lengths, laid end to end: each element's list, and its place in that list."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - counts_to_offsets(counts)[owners]


def find_list_indices(places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The list that holds each of these places."""
    return np.searchsorted(bounds, places, "right") - 1


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal consecutive rows."""
    begins = np.ones(len(columns[0]) + 1, bool)
    begins[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(begins)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow column of lists, from their elements and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements and the lengths of an Arrow column of lists. A null list is empty."""
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def batch_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int], enough: int
) -> Iterator[list[T]]:
    """Consecutive items in lists, each of which ends as soon as its sizes add up to `enough`."""
    held, size = [], 0
    for item in items:
        held.append(item)
        size += size_of(item)
        if size >= enough:
            yield held
            held, size = [], 0
    if held:
        yield held


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add the links `a`-`b` to a forest in which every node points at the smallest node of its component."""
    while (apart := roots[a] != roots[b]).any():
        a = roots[a[apart]]
        b = roots[b[apart]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, above := roots[roots]):
            roots = above
    return roots
