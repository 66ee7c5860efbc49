"""Weighted MinHash signatures for bags of word shingles, based on Ertl, "BagMinHash" (2018).

Weights are counts, so the weight levels are 1, 2, 3 and so on. Each (element, level) pair has a Poisson process of
rate 1 whose points are assigned to random slots. For each slot, a bag's signature stores the minimum arrival time over
all levels up to each element's weight. The probability that two signatures match in a slot is then exactly the
weighted Jaccard similarity of the bags.

Levels are not simulated individually, but grouped into ranges of doubling width: (0, 1], (1, 2], (2, 4] and so on.
Each range is simulated as one process with the summed rate, and random bits assign each point to a single level.
A process stops once it passes the signature's maximum arrival time. The cost is therefore logarithmic in the weight,
and most elements of a long text sample only one point.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from curbwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    combine,
    ragged_indices,
    find_run_offsets,
    mix64,
    window_hashes,
)
from curbwatch.llm.blocks import TextBlock

# Of a point's 64 random bits, the low bits select its slot and the rest determine its inter-arrival time.
_SLOT_BITS = 24


class WeightedBags(NamedTuple):
    """A batch of `count` multisets. Bag `owners[i]` contains `elements[i]` with weight `weights[i]`, sorted by bag."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one hash per element occurrence, and the bag offsets. These sets overlap exactly as the bags do."""
        element_idx, occurrence = ragged_indices(self.weights)
        offsets = np.searchsorted(self.owners[element_idx], np.arange(self.count + 1))
        return combine(self.elements[element_idx], occurrence), offsets


def build_shingle_bags(block: TextBlock, shingle_size: int) -> WeightedBags:
    """Count the shingles of `shingle_size` words in each text. A shorter text with at least one word is one shingle."""
    words = block.words()
    counts = np.diff(words.bounds)
    padded_counts = np.where(counts > 0, np.maximum(counts, shingle_size), 0)
    hashes = np.insert(
        block.hashes(words.starts, words.ends),
        np.repeat(words.bounds[1:], padded_counts - counts),
        0,
    )
    n_shingles = np.maximum(padded_counts - shingle_size + 1, 0)
    bag_ids, positions = ragged_indices(n_shingles)
    shingles = window_hashes(hashes, shingle_size)[
        counts_to_offsets(padded_counts)[bag_ids] + positions
    ]
    for start, stop in pairwise(counts_to_offsets(n_shingles).tolist()):
        shingles[start:stop].sort()
    run_offsets = find_run_offsets(bag_ids, shingles)
    return WeightedBags(
        len(counts),
        bag_ids[run_offsets[:-1]],
        shingles[run_offsets[:-1]],
        np.diff(run_offsets),
    )


def compute_signatures(bags: WeightedBags, n_slots: int) -> np.ndarray:
    """Compute BagMinHash signatures, returning one row of `n_slots` 64-bit values per bag."""
    element_idx, range_idx = ragged_indices(np.frexp(bags.weights - 1)[1] + 1)
    lower_bounds = (1 << range_idx) >> 1
    seeds, bag_ids = (
        combine(bags.elements[element_idx], range_idx),
        bags.owners[element_idx],
    )
    widths, residuals = (
        np.maximum(lower_bounds, 1),
        bags.weights[element_idx] - lower_bounds,
    )

    min_times = np.full((bags.count, n_slots), np.inf)
    elapsed, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        # Small bags need many points per element, so later iterations sample several at once.
        draw_indices = np.arange(
            n_drawn, n_drawn := n_drawn + 1 + n_drawn // 4, dtype=np.uint64
        )
        bits = mix64(seeds + GOLDEN_RATIO_64 * draw_indices[:, None])
        uniform = ((bits >> _SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (_SLOT_BITS - 64)
        times = elapsed - np.cumsum(np.log(uniform), axis=0) / widths
        elapsed = times[-1].copy()

        partial_ranges = np.flatnonzero(residuals < widths)
        levels = mix64(bits[:, partial_ranges]).view(np.int64) & (
            widths[partial_ranges] - 1
        )
        times[:, partial_ranges] = np.where(
            levels < residuals[partial_ranges], times[:, partial_ranges], np.inf
        )
        slot_idx = (bits.view(np.int64) & (2**_SLOT_BITS - 1)) * n_slots >> _SLOT_BITS
        np.minimum.at(
            min_times.ravel(), (bag_ids * n_slots + slot_idx).ravel(), times.ravel()
        )

        active = np.flatnonzero(elapsed < min_times.max(axis=1)[bag_ids])
        seeds, bag_ids, widths, residuals, elapsed = (
            a[active] for a in (seeds, bag_ids, widths, residuals, elapsed)
        )
    # Round to float32 to discard the low-order digits, where logarithm results can differ between CPUs.
    return mix64(min_times.astype(np.float32).view(np.uint32).astype(np.uint64))
