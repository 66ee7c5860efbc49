"""End-to-end pipeline tests on a small corpus. The toxic words and the password are synthetic."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from curbwatch.llm.queries import ENCODING_TOKENIZER
from curbwatch.llm.tokenizer_files import tokenizer_path
from curbwatch.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    to_multiset,
    documents_table,
    replace_random_words,
    generate_labelled_text,
    generate_text,
)

LABELLED_ROWS = [generate_labelled_text(doc_id) for doc_id in range(400)]
TEXT_WITH_CREDENTIAL = (
    f"{generate_text(1001, 30)} password=madeup123 {generate_text(1002, 30)}"
)
INJECTED_ROWS = [
    (1000, generate_text(1000, 30_000)),
    (1001, TEXT_WITH_CREDENTIAL),
    (1002, TEXT_WITH_CREDENTIAL),
    (1003, replace_random_words(generate_text(1000, 30_000), 0, 100)),
]
EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    sources = ["a", "b", None]
    texts = [*(row[:2] for row in LABELLED_ROWS), *INJECTED_ROWS, *EDGE_CASE_ROWS]
    rows = [
        (doc_id, text, None, sources[n % 3], len(text or ""))
        for n, (doc_id, text) in enumerate(texts)
    ]
    documents_table(spark, rows, EXTRA_COLUMNS_DDL).write.parquet(
        table_path(corpus_dir, "documents")
    )
    labels = spark.createDataFrame(
        [(doc_id, toxic) for doc_id, _, toxic in LABELLED_ROWS],
        "doc_id long, toxic int",
    )
    labels.write.parquet(table_path(corpus_dir, "labels"))
    return corpus_dir


def test_each_stage_processes_previous_stage_output(spark, data_dir, monkeypatch):
    stage_inputs, schemas = [], set()

    def spy_on(stage):
        def wrapper(spark, docs, corpus_dir):
            stage_inputs.append(
                Counter((row.doc_id, row.text, row.n_chars) for row in docs.collect())
            )
            schemas.add(tuple(docs.dtypes))
            return stage(spark, docs, corpus_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, data_dir)
    raw, non_toxic, deduplicated, redacted, mixed = stage_inputs
    assert len(schemas) == 1
    assert {row[0] for row in raw - non_toxic} == {
        doc_id for doc_id, _, toxic in LABELLED_ROWS if toxic
    }
    assert sorted(row[0] for row in (non_toxic - deduplicated).elements()) == [
        1002,
        1003,
        9004,
    ]
    redacted_text = TEXT_WITH_CREDENTIAL.replace("password=madeup123", "[REDACTED]")
    assert (deduplicated - redacted, redacted - deduplicated) == (
        {(1001, TEXT_WITH_CREDENTIAL, len(TEXT_WITH_CREDENTIAL)): 1},
        {(1001, redacted_text, len(redacted_text)): 1},
    )

    def count_words(rows: Counter) -> int:
        return sum(
            len(WORD_PATTERN.findall(text or "")) for _, text, _ in rows.elements()
        )

    assert set(mixed) <= set(redacted) and max(mixed.values()) == 2
    assert count_words(mixed) == pytest.approx(1.5 * count_words(redacted), abs=15_500)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(ENCODING_TOKENIZER))
    expected = [
        (doc_id, reference_tokenizer.encode(text or "").ids)
        for doc_id, text, _ in mixed.elements()
    ]
    assert to_multiset(encoded) == to_multiset(
        (doc_id, token_ids, len(token_ids)) for doc_id, token_ids in expected
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, data_dir, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](
            spark, documents_table(spark, [], EXTRA_COLUMNS_DDL), data_dir
        ).collect()
        == []
    )
