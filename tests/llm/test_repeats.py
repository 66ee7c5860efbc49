"""Test byte- and word-level substring deduplication against brute-force window counts."""

import random
from itertools import pairwise
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from curbwatch.llm import suffix_runs
from curbwatch.llm.suffix_dedup import remove_repeated_bytes
from curbwatch.llm.suffix_runs import front_code, merge_runs, read_run
from curbwatch.llm.window_dedup import doubling_lengths, remove_repeated_words
from tests.llm.brute_force import compute_repeat_masks, mask_to_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    to_multiset,
    documents_table,
    replace_random_words,
    generate_text,
)


def build_realistic_rows() -> list[tuple]:
    """Build exact and near duplicates, shared passages near both window sizes, internal repeats and very long texts."""
    base = generate_text(1, 400)
    passage = generate_text(2, 80)
    texts = [
        base,
        base,
        replace_random_words(base, 1, 3),
        replace_random_words(base, 2, 12),
        "ab " * 300,
        "x" * 120_000,
        generate_text(3, 60_000) + base,
    ]
    texts += [
        f"{generate_text(n, 30)}\n{passage[n % 7 : n]}\t{generate_text(-n - 1000, 30)}"
        for n in range(190, 330, 3)
    ]
    texts += [
        " - ".join([generate_text(4, 50), generate_text(5, 20), generate_text(4, 50)]),
        generate_text(6, 45),
        generate_text(6, 45).replace(" ", "\n "),
    ]
    # Matches must not cross document boundaries: the first two texts concatenate to the third.
    texts += [
        generate_text(7, 20) + " ",
        generate_text(8, 20),
        f"{generate_text(7, 20)} {generate_text(8, 20)}",
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, generate_text(9, 70))] * 2]


def build_small_alphabet_rows(alphabet: list[str]) -> list[tuple]:
    """Build random texts from a small alphabet to produce many matches of varying lengths."""
    rng = random.Random(0)
    return [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(120)))) for n in range(80)
    ] + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    ("rows", "window", "bucket_suffixes"),
    [
        (build_realistic_rows(), 200, 50_000),
        (build_small_alphabet_rows(["a", "b"]), 15, 50_000),
        (build_small_alphabet_rows(["a", "b"]), 14, 20),
    ],
    ids=["realistic", "dense", "crowded buckets"],
)
def test_repeated_bytes_are_removed(spark, rows, window, bucket_suffixes):
    encoded_texts = [(text or "").encode() for _, text in rows]
    expected = [
        (
            doc_id,
            bytes(byte for byte, is_repeated in zip(encoded, mask) if not is_repeated),
            len(encoded),
            sum(mask),
            mask_to_spans(mask),
        )
        for (doc_id, _), encoded, mask in zip(
            rows, encoded_texts, compute_repeat_masks(encoded_texts, window)
        )
    ]
    assert to_multiset(
        remove_repeated_bytes(documents_table(spark, rows), window, bucket_suffixes)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("rows", "window", "shortest"),
    [
        (build_realistic_rows(), 35, 8),
        (build_small_alphabet_rows(["a ", "b\n"]), 13, 1),
    ],
    ids=["realistic", "dense"],
)
def test_repeated_words_are_removed(spark, rows, window, shortest):
    word_sequences = [tuple(WORD_PATTERN.findall(text or "")) for _, text in rows]
    expected = [
        (
            doc_id,
            [word for word, is_repeated in zip(words, mask) if not is_repeated],
            len(words),
            sum(mask),
            mask_to_spans(mask),
        )
        for (doc_id, _), words, mask in zip(
            rows, word_sequences, compute_repeat_masks(word_sequences, window)
        )
    ]
    result = remove_repeated_words(
        documents_table(spark, rows), window, shortest
    ).collect()
    assert to_multiset(
        (doc_id, WORD_PATTERN.findall(text), *rest) for doc_id, text, *rest in result
    ) == to_multiset(expected)


def test_corpus_without_repeats_is_unchanged(spark):
    rows = [(n, generate_text(n, 60).replace(" ", " \n", 3)) for n in range(5)]
    assert to_multiset(
        remove_repeated_words(documents_table(spark, rows)).select("doc_id", "text")
    ) == to_multiset(rows)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents_table(spark, [])).collect() == []


def test_lengths_double_up_to_window_size():
    assert doubling_lengths(35, 8) == [9, 18, 35]
    assert doubling_lengths(8, 1) == [1, 2, 4, 8]
    assert doubling_lengths(5, 8) == [5]


def round_trip_front_coding(runs: list[list[bytes]]) -> list:
    sorted_runs = [
        sorted((text, text[:2], [n, 0, 0, 0]) for text in run)
        for n, run in enumerate(runs)
    ]
    return [read_run(front_code(run), len(run)) for run in sorted_runs]


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=8), max_size=9
    )
)
def test_merged_runs_are_sorted_with_correct_common_prefix_lengths(runs):
    merged = list(merge_runs(round_trip_front_coding(runs)))
    texts = sorted(text for run in runs for text in run)
    assert [text for _, (text, _, _) in merged] == texts
    assert [prefix_length for prefix_length, _ in merged] == [
        len(commonprefix(pair)) for pair in pairwise([b"", *texts])
    ]
    assert all(
        preceding == text[:2] and text in runs[origin[0]]
        for _, (text, preceding, origin) in merged
    )


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    texts = [b"p" * 1000 + bytes([n]) for n in range(64)]
    runs = round_trip_front_coding([texts[n::8] for n in range(8)])
    matched_lengths = []
    original_common_prefix = suffix_runs.common_prefix

    def common_prefix_spy(a: bytes, b: bytes, known: int) -> int:
        matched_lengths.append(original_common_prefix(a, b, known) - known)
        return known + matched_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs(runs))) == 64
    assert sum(matched_lengths) == 7 * 1000
