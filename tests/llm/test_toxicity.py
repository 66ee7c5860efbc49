"""Test toxicity detection. The "toxic" terms in this file are made-up nonsense words."""

from itertools import pairwise, product

import numpy as np
import pytest

from curbwatch.llm.crf import ChainCrf, TokenSequences
from curbwatch.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents_table,
    generate_labelled_text,
    generate_text,
)


def labels_table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [generate_labelled_text(doc_id) for doc_id in range(600)]
    labels = [(doc_id, is_toxic) for doc_id, _, is_toxic in rows] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9001, 0),
        (-5, 1),
    ]
    docs_df = documents_table(spark, [row[:2] for row in rows] + EDGE_CASE_ROWS)
    return train_toxicity_model(
        docs_df, labels_table(spark, labels), max_docs_per_label=200
    )


def test_unseen_documents_are_classified_correctly(spark, model):
    rows = [generate_labelled_text(doc_id) for doc_id in range(1000, 1400)]
    docs_df = documents_table(spark, [row[:2] for row in rows] + EDGE_CASE_ROWS)
    clean_df = documents_table(
        spark, [row[:2] for row in rows if not row[2]] + EDGE_CASE_ROWS
    )
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(clean_df)


def test_detects_toxic_spans_at_end_of_long_text(spark, model):
    clean_text = "🚕 İ " + generate_text(1, 100_000)
    toxic_text = f"{clean_text} «SNARFLE grumblewort», {generate_text(2, 5)} Zörkab! {generate_text(3, 5)} zörkug"
    scored_rows = score_toxicity(
        documents_table(spark, [(1, clean_text), (2, toxic_text), *EDGE_CASE_ROWS]),
        model,
    ).collect()
    [toxic_row] = [row for row in scored_rows if row.score >= 0.5]
    assert [toxic_text[span.start : span.end] for span in toxic_row.spans] == [
        "SNARFLE grumblewort",
        "Zörkab",
        "zörkug",
    ]
    assert all(
        0 <= row.score < 0.5 and row.spans == []
        for row in scored_rows
        if row.doc_id != 2
    )
    assert len(scored_rows) == 2 + len(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "labels", [[], [(9001, 0), (9004, 0)], [(9001, 1)]], ids=["none", "clean", "toxic"]
)
def test_keeps_all_documents_when_no_toxic_words_are_learned(spark, labels):
    docs_df = documents_table(spark, EDGE_CASE_ROWS)
    assert to_multiset(
        drop_toxic(docs_df, train_toxicity_model(docs_df, labels_table(spark, labels)))
    ) == to_multiset(docs_df)


def test_empty_input_returns_no_rows(spark):
    docs_df = documents_table(spark, [])
    assert (
        score_toxicity(
            docs_df, train_toxicity_model(docs_df, labels_table(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_crf_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=9), rng.normal(size=1), rng.normal(size=(2, 2)))
    sequences = TokenSequences(
        rng.integers(9, size=(2, 15)), np.array([0, 1, 1, 8, 10, 15])
    )
    tags = rng.random(15) < 0.5
    emission_scores = crf.weights[sequences.features].sum(axis=0) + crf.bias

    def count_transitions(tag_sequence) -> np.ndarray:
        return np.bincount(
            [2 * int(a) + int(b) for a, b in pairwise(tag_sequence)], minlength=4
        ).reshape(2, 2)

    expected_marginals = []
    expected_gradient = np.zeros((2, 2))
    for start, end in pairwise(sequences.bounds):
        tag_sequences = np.array(list(product((0, 1), repeat=end - start)))
        counts = np.array(
            [count_transitions(tag_sequence) for tag_sequence in tag_sequences]
        )
        potentials = np.exp(
            tag_sequences @ emission_scores[start:end]
            + (counts * crf.transitions).sum(axis=(1, 2))
        )
        expected_marginals.extend(potentials @ tag_sequences / potentials.sum())
        expected_gradient += count_transitions(tags[start:end]) - np.average(
            counts, axis=0, weights=potentials
        )
    assert crf.marginals(sequences) == pytest.approx(expected_marginals)
    assert crf.gradient(sequences, tags)[1] == pytest.approx(expected_gradient)
