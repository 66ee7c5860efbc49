"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import groupby


def compute_repeat_masks(sequences: list[Sequence], window: int) -> list[list[bool]]:
    ngram_counts = Counter(
        sequence[i : i + window]
        for sequence in sequences
        for i in range(len(sequence) - window + 1)
    )
    masks = [[False] * len(sequence) for sequence in sequences]
    for sequence, mask in zip(sequences, masks):
        for i in range(len(sequence) - window + 1):
            if ngram_counts[sequence[i : i + window]] > 1:
                mask[i : i + window] = [True] * window
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(indices)
        for is_set, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    ]
    return [(indices[0], indices[-1] + 1) for indices in runs]


def find_base_spans(text: str) -> list[tuple[str, int, int]]:
    """Find spans of the base credential kinds by matching greedily, then dropping matches that are too short."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return [
        *(
            ("assign", *m.span())
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node from 0 to `num_nodes` - 1, including the node itself."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[a]:
                components[node] = components[a]
    return components
