"""Sorted runs of suffixes: front coding for the shuffle, and a merge that tracks longest common prefixes (LCPs).

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

# A suffix is a tuple of its bytes, its left context (the preceding bytes, reversed) and its origin (source location).
Suffix = tuple[bytes, bytes, Sequence[int]]

ORIGIN_FIELDS = 4

_HEADER_FIELDS = 3 + ORIGIN_FIELDS
_EXHAUSTED = (-1, None)


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix. The first `known` bytes are assumed equal and skipped."""
    end = min(len(a), len(b))
    difference = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (difference.bit_length() + 7) // 8


def front_code(run: Sequence[Suffix]) -> bytes:
    """Serialize a sorted run, replacing the prefix each suffix shares with its predecessor by that prefix's length."""
    lcps = [0, *(common_prefix(a[0], b[0]) for a, b in pairwise(run))]
    headers = [
        (lcp, len(text) - lcp, len(left_context), *origin)
        for lcp, (text, left_context, origin) in zip(lcps, run)
    ]
    bodies = (
        left_context[::-1] + text[lcp:]
        for lcp, (text, left_context, _) in zip(lcps, run)
    )
    return b"".join([np.array(headers, np.int64).T.tobytes(), *bodies])


def read_run(encoded: bytes, count: int) -> Iterator[tuple[int, Suffix]]:
    """Decode the `count` suffixes of a front-coded run, yielding each with its LCP length with the previous suffix."""
    headers = np.frombuffer(encoded, np.int64, count * _HEADER_FIELDS).reshape(
        _HEADER_FIELDS, count
    )
    text, end = b"", headers.nbytes
    for lcp, tail_len, context_len, *origin in headers.T.tolist():
        start, tail_start = end, end + context_len
        end = tail_start + tail_len
        text = text[:lcp] + encoded[tail_start:end]
        yield lcp, (text, encoded[start:tail_start][::-1], origin)


def merge_runs(
    runs: Sequence[Iterator[tuple[int, Suffix]]],
) -> Iterator[tuple[int, Suffix]]:
    """Merge runs from `read_run` into a single run of the same form, using an LCP-aware loser tree.

    Each node stores the losing run and its suffix's LCP with the winner. When the overall winner is replaced, all LCPs
    on its path are relative to it, as is that of its successor. The suffix with the longer LCP therefore sorts first
    without a byte comparison, and suffixes with equal LCPs are compared from that offset.
    """
    num_runs = len(runs)
    heads: list[Suffix | None] = [None] * num_runs
    losers: list[int | None] = [None] * num_runs
    loser_lcps = [0] * num_runs

    def advance(run: int) -> tuple[int, int]:
        """Push a run's next suffix up the tree. Return the winning run and its LCP with the previous winner."""
        lcp, heads[run] = next(runs[run], _EXHAUSTED)
        node = (num_runs + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                text = heads[run][0]
                other_text = heads[other_run][0]
                loser_lcps[node] = pair_lcp = common_prefix(text, other_text, lcp)
                if other_text[pair_lcp : pair_lcp + 1] < text[pair_lcp : pair_lcp + 1]:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    # During initialization, the first suffix to reach a node is stored there. Only the last call produces a winner.
    winner, lcp = 0, -1
    for run in range(num_runs):
        winner, lcp = advance(run)
    while lcp >= 0:
        yield lcp, heads[winner]
        winner, lcp = advance(winner)
