"""Test token counts and encodings against the tokenizers library's output for unchunked texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbwatch.llm import bpe, token_counts
from curbwatch.llm.blocks import TextBlock
from curbwatch.llm.bpe import Codec
from curbwatch.llm.chunked_encoding import (
    find_content_defined_chunks,
    decode_ids,
    encode_texts,
)
from curbwatch.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from curbwatch.llm.token_counts import count_tokens
from curbwatch.llm.tokenizer_files import read_tokenizer, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents_table,
    replace_random_words,
    generate_text,
)

TEXT_FRAGMENTS = [
    *"'''stdm   \n\n\t.,!7²Ⅷ<|",
    "re",
    "ve",
    "ll",
    "The",
    "  ",
    *"\xa0　\x85\x1c\0",
    "東京",
    "🚕",
]
TEXT_FRAGMENTS += [
    *"éÉßǅİΣ́\xad\U00031350",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]


def generate_fuzz_text(seed: int, num_fragments: int) -> str:
    """Generate deliberately garbled text to exercise pre-tokenization edge cases."""
    return "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=num_fragments))


def build_edge_case_rows() -> list[tuple]:
    shared_text = generate_text(1, 2000)
    fuzz_text = generate_fuzz_text(0, 4000)
    texts = [generate_fuzz_text(n, n % 25) for n in range(1500)] + [
        shared_text,
        shared_text,
        replace_random_words(shared_text, 1, 5),
        generate_text(2, 30_000) + shared_text,
    ]
    texts += [
        fuzz_text,
        f"a{fuzz_text[7:]}",
        "x" * 3000,
        *[shared_text.replace(" ", "")] * 2,
        "<|endof",
        "text|>",
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, generate_text(3, 500))] * 2]


@pytest.mark.parametrize("max_common", [0, 300])
def test_counts_match_reference_tokenizer(spark, max_common):
    path = tokenizer_path(COUNTING_TOKENIZER)
    rows = build_edge_case_rows()
    encode = Tokenizer.from_file(path).encode
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    ]
    assert to_multiset(
        count_tokens(documents_table(spark, rows), path, max_common)
    ) == to_multiset(expected)


def test_frequent_long_pre_token_does_not_skew_partitions(spark, monkeypatch):
    path = tokenizer_path(COUNTING_TOKENIZER)
    long_pre_token = "=" * 200
    captured_dfs = []
    original_with_pieces = token_counts._with_pieces
    monkeypatch.setattr(
        token_counts,
        "_with_pieces",
        lambda df, *args: captured_dfs.append(df) or original_with_pieces(df, *args),
    )
    counts_df = count_tokens(
        documents_table(spark, [(n, long_pre_token) for n in range(400)]), path
    )
    assert {row.n_tokens for row in counts_df.collect()} == {
        len(Tokenizer.from_file(path).encode(long_pre_token))
    }
    pre_tokens_df = (
        captured_dfs[-1]
        .select("*", F.spark_partition_id().alias("task"))
        .filter("pre_token IS NOT NULL")
    )
    assert max(to_multiset(pre_tokens_df.select("task")).values()) < 100


def test_count_tokens_rejects_unsupported_pre_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents_table(spark, []), tokenizer_path(ENCODING_TOKENIZER))


def test_encodings_match_reference_tokenizer(spark, small_groups_are_hot):
    path = tokenizer_path(ENCODING_TOKENIZER)
    rows = build_edge_case_rows() + [(-n, generate_text(4, 400)) for n in range(1, 50)]
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert to_multiset(
        encode_texts(documents_table(spark, rows), path, with_decoded=True)
    ) == to_multiset(expected)


def test_full_word_cache_stays_bounded_and_preserves_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_MAX_CACHED_WORDS", 30)
    path = tokenizer_path(ENCODING_TOKENIZER)
    text = generate_text(1, 2000)
    codec = Codec(read_tokenizer(path))
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    for _ in range(2):
        assert codec.as_column(codec.encode([text.encode()])).to_pylist() == [expected]
    assert len(codec._words) <= 30


def test_byte_level_encoding_round_trips(spark):
    path = tokenizer_path(COUNTING_TOKENIZER)
    rows = build_edge_case_rows()
    decoded_df = encode_texts(documents_table(spark, rows), path).select(
        "doc_id", decode_ids("ids", path)
    )
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_unknown_and_null_ids_are_skipped(spark):
    path = tokenizer_path(ENCODING_TOKENIZER)
    ids_df = spark.createDataFrame(
        [([320, None, -1, 10**6, 49407],), ([],), (None,)], "ids array<int>"
    )
    assert to_multiset(ids_df.select(decode_ids("ids", path))) == {
        ("a</w> <|endoftext|>",): 1,
        ("",): 2,
    }


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, ENCODING_TOKENIZER])
def test_stitching_handles_arbitrary_chunk_boundaries(name):
    codec = Codec(read_tokenizer(tokenizer_path(name)))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = [generate_fuzz_text(seed, seed % 90) for seed in range(3000)]
    block = TextBlock(pa.array(texts))
    boundaries = np.union1d(
        np.random.default_rng(0).choice(
            np.flatnonzero(block.data & 0xC0 != 0x80), 20_000
        ),
        block.bounds,
    )
    stitched = codec.stitch(block, boundaries, codec.encode(block.cut_at(boundaries)))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.as_column(stitched).to_pylist() == expected


def test_chunk_boundaries_depend_on_content_not_offset():
    def get_chunks(*texts: str) -> set[bytes]:
        block = TextBlock(pa.array(texts))
        return set(block.slices(*find_content_defined_chunks(block)[:2]))

    text = generate_text(1, 5000)
    chunks = get_chunks(text)
    assert len(chunks) > 30
    assert chunks <= get_chunks(generate_text(2, 100), text, generate_text(3, 100))
    assert len(chunks - get_chunks(f"A new beginning. {text}")) <= 2


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents_table(spark, []), tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
        == []
    )
    assert (
        encode_texts(
            documents_table(spark, []), tokenizer_path(ENCODING_TOKENIZER)
        ).collect()
        == []
    )
