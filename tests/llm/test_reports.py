"""Test reports on the sample data against brute-force results and the tokenizers library."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from curbwatch.llm import queries
from curbwatch.llm.tokenizer_files import tokenizer_path
from curbwatch.sources.tables import table_path
from tests.llm.brute_force import find_base_spans, compute_repeat_masks, mask_to_spans
from tests.llm.corpora import WORD_PATTERN, to_multiset


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(table_path(data_dir, table_name))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def assert_report(report_df, schema: str, expected: list[tuple]) -> None:
    """Assert that the report's leading columns match the expected schema and rows."""
    actual_df = report_df.select(report_df.columns[: schema.count(",") + 1])
    assert ", ".join(map(" ".join, actual_df.dtypes)) == schema
    assert to_multiset(actual_df) == to_multiset(expected)


@pytest.fixture(scope="module")
def texts(small_data) -> dict[int, str]:
    return read_column_by_id(small_data, "documents", "text")


def test_credential_report(spark, small_data, texts):
    kinds, expected = ["assign", "access", "hex"], []
    for doc_id, text in texts.items():
        spans = sorted(
            find_base_spans(text), key=lambda span: (span[1], kinds.index(span[0]))
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *(serialized_spans.count(kind) for kind in kinds),
                sha256(serialized_spans),
                serialized_spans,
            )
        )
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    assert_report(queries.credential_report(spark, small_data), schema, expected)


def test_repeated_bytes_report(spark, small_data, texts):
    encoded_texts = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, encoded, mask in zip(
        texts, encoded_texts, compute_repeat_masks(encoded_texts, 200)
    ):
        deduplicated = bytes(
            byte for byte, is_repeated in zip(encoded, mask) if not is_repeated
        )
        expected.append(
            (
                doc_id,
                len(encoded),
                sum(mask),
                len(mask_to_spans(mask)),
                sha256(deduplicated),
            )
        )
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert_report(queries.repeated_bytes_report(spark, small_data), schema, expected)


def test_repeated_words_report(spark, small_data, texts):
    word_sequences = [tuple(WORD_PATTERN.findall(text)) for text in texts.values()]
    expected = []
    for doc_id, words, mask in zip(
        texts, word_sequences, compute_repeat_masks(word_sequences, 35)
    ):
        deduplicated = " ".join(
            word for word, is_repeated in zip(words, mask) if not is_repeated
        )
        expected.append((doc_id, len(words), sum(mask), sha256(deduplicated)))
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    assert_report(queries.repeated_words_report(spark, small_data), schema, expected)


def test_token_count_report(spark, small_data, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.COUNTING_TOKENIZER))
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    ]
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    assert_report(queries.token_count_report(spark, small_data), schema, expected)


def test_encoding_report(spark, small_data, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.ENCODING_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert_report(queries.encoding_report(spark, small_data), schema, expected)


def test_toxicity_report_classifies_held_out_documents_accurately(spark, large_data):
    labels = read_column_by_id(large_data, "labels", "toxic")
    report = queries.toxicity_report(spark, large_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in report
    )
    held_out = [
        (labels[row.doc_id], row.predicted)
        for row in report
        if row.held_out and row.doc_id in labels
    ]
    is_toxic, predicted = np.array(held_out, bool).T
    assert predicted[is_toxic].mean() > 0.9 and predicted[~is_toxic].mean() < 0.005


def test_nearest_neighbour_report_meets_recall_target(spark, large_data):
    vectors_by_id = read_column_by_id(large_data, "embeddings", "embedding")
    ids = np.array(list(vectors_by_id))
    vectors = np.array(list(vectors_by_id.values()))
    exact_neighbours = {
        n: ids[np.argsort(np.linalg.norm(vectors - vectors_by_id[n], axis=1))[1:11]]
        for n in vectors_by_id
        if n % 100 == 0
    }
    report = queries.nearest_neighbour_report(spark, large_data).collect()
    assert len(report) == 10 * len(exact_neighbours)
    assert (
        np.mean([row.vec_id in exact_neighbours[row.query_id] for row in report])
        >= 0.95
    )
