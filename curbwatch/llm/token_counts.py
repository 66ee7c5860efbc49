"""Count BPE tokens without materializing token IDs.

A tokenizer first splits a text into *pre-tokens* (roughly words), then splits each one into subword pieces
independently. A text's token count is therefore the sum of frequency times piece count over its distinct pre-tokens,
so BPE only has to run once per distinct pre-token in the corpus.

Pre-tokens are a heavily skewed join key, so frequencies are joined to piece counts in two parts. Piece counts for a
bounded number of common pre-tokens are broadcast. Only rare pre-tokens are shuffled to the task that tokenizes them.
Very long pre-tokens, such as horizontal rules, are salted by document and tokenized once per task.
"""

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Replace

from curbwatch.llm.blocks import CharacterClassifier, TextBlock, slice_batches
from curbwatch.llm.tables import repartition_if_small, total_bytes, sanitized_text
from curbwatch.llm.tokenizer_files import read_tokenizer
from curbwatch.session import get_shuffle_parallelism

# Character classes and English contractions used by the byte-level BPE pre-tokenizer.
_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
_CLASS_PATTERNS = (r"\p{L}", r"\p{N}", r"\s")
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_SLICE_BYTES = 2 << 20
_SAMPLE_BYTES = 32 << 20
_MAX_COMMON_BYTES = 64
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_common: int = 300_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` per input row, matching the tokenizers library exactly.

    `tokenizer_file` must define a byte-level BPE tokenizer. No special tokens are added, and any found in the text
    count as one token each. Texts are not truncated. `max_common` caps the broadcast size without affecting results.

    Null text is treated as empty and has no tokens. Duplicate rows each get their own count, null IDs are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        _validate_tokenizer(read_tokenizer(tokenizer_file))
    )
    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), sanitized_text())
    )
    common_pieces = spark.sparkContext.broadcast(
        _sample_common_pieces(texts, definition, max_common)
    )

    def join_common_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = _PreTokenizer(definition.value)
        for rows in slice_batches(batches, "text", _SLICE_BYTES):
            yield from _count_common_tokens(
                rows, *pre_tokenizer.frequencies(rows["text"]), common_pieces.value
            )

    # Each input row emits one row with a null pre-token, whose frequency is the token count of its common pre-tokens.
    frequencies = texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        join_common_pieces,
        "doc_id long, text_hash long, n_bytes long, pre_token binary, frequency long",
    )
    piece_counts = _with_pieces(
        frequencies.repartition(get_shuffle_parallelism(spark), _partition_key()),
        definition,
    )
    doc_totals = piece_counts.groupBy(*_DOCUMENT_KEY).agg(
        F.max("n_bytes").alias("n_bytes"),
        F.count("n_bytes").alias("repeats"),
        F.sum(F.expr("frequency * pieces")).alias("tokens"),
    )
    exploded = doc_totals.select("*", F.explode(F.expr("sequence(1L, repeats)")))
    return exploded.selectExpr("doc_id", "n_bytes", "tokens div repeats AS n_tokens")


def _partition_key() -> Column:
    """Return the shuffle key. Pre-tokens too long to broadcast may be hot keys, so they are partitioned by document."""
    is_rare = F.octet_length("pre_token") <= _MAX_COMMON_BYTES
    return F.when(is_rare, F.xxhash64("pre_token")).otherwise(
        F.xxhash64(*_DOCUMENT_KEY)
    )


def _validate_tokenizer(definition: str) -> str:
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    token_flags = [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
        or any(token_flags)
    ):
        raise ValueError(
            "Tokens can be counted for plain byte-level BPE only; encode the texts for other tokenizers"
        )
    return definition


class _PreTokenizer:
    """Vectorized byte-level BPE pre-tokenizer. Characters are classified by the tokenizers library's regex engine."""

    def __init__(self, definition: str):
        removers = [Replace(Regex(pattern), "") for pattern in _CLASS_PATTERNS]
        self._classes = CharacterClassifier(
            lambda char: next(
                (
                    i
                    for i, remover in enumerate(removers)
                    if not remover.normalize_str(char)
                ),
                _OTHER,
            )
        )
        special_tokens = sorted(_get_special_tokens(definition), key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, special_tokens)))
            if special_tokens
            else None
        )

    def frequencies(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
        """Return the text index, pre-token and occurrence count for each distinct (text, pre-token) pair."""
        block = TextBlock(texts)
        offsets = np.flatnonzero(self._cuts(block))
        encoded = block.cut_at(offsets).dictionary_encode()
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(offsets, block.bounds))
        )
        pairs, counts = np.unique(
            text_idx << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        pre_tokens = pa.DictionaryArray.from_arrays(
            pairs.astype(np.int32), encoded.dictionary.cast(pa.binary())
        )
        return pairs >> 32, pre_tokens, counts

    def _cuts(self, block: TextBlock) -> np.ndarray:
        """Return a mask of pre-token boundaries over all byte offsets, including the end of the block."""
        special_spans = np.array(list(self._special_spans(block)), np.int64).reshape(
            -1, 2
        )
        is_hard_boundary = np.zeros(len(block.data) + 1, bool)
        is_hard_boundary[block.bounds] = is_hard_boundary[special_spans] = True

        classes = self._classes.of(block)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word. If it is a space, attach it to that word.
        last_spaces = np.flatnonzero(
            (classes == _SPACE) & is_boundary[1:] & ~is_hard_boundary[1:]
        )
        is_boundary[last_spaces[block.data[last_spaces] == ord(" ")] + 1] = False
        while (is_continuation_byte := block.data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation_byte
        is_boundary[last_spaces] = True

        apostrophes = np.flatnonzero((block.data == ord("'")) & is_boundary[:-1])
        for contraction in _CONTRACTIONS:
            size = len(contraction)
            matches = apostrophes[
                block.leading_bytes(apostrophes, size)
                == int.from_bytes(contraction, "little")
            ]
            matches = matches[
                ~is_hard_boundary[matches + 1] & ~is_hard_boundary[matches + size - 1]
            ]
            is_boundary[matches + 1], is_boundary[matches + size] = False, True
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return is_boundary

    def _special_spans(self, block: TextBlock) -> Iterator[tuple[int, int]]:
        if self._special and self._special.search(block.raw):
            for start, end in zip(block.bounds, block.bounds[1:]):
                yield from (
                    match.span()
                    for match in self._special.finditer(block.raw, start, end)
                )


def _get_special_tokens(definition: str) -> set[bytes]:
    return {
        token["content"].encode() for token in json.loads(definition)["added_tokens"]
    }


def _sample_common_pieces(
    texts: DataFrame, definition: Broadcast, max_common: int
) -> pa.Table:
    """Return piece counts for a sample's top pre-tokens by document frequency. The selection doesn't affect results."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = _PreTokenizer(definition.value)
        for rows in slice_batches(batches, "text", _SLICE_BYTES):
            pre_tokens = pre_tokenizer.frequencies(rows["text"])[1]
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.dictionary,
                    "texts": np.bincount(pre_tokens.indices),
                }
            )

    sample = texts.select("text").sample(
        min(1.0, _SAMPLE_BYTES / max(total_bytes(texts, "text"), 1)), seed=0
    )
    doc_frequencies = (
        sample.mapInArrow(count_doc_frequencies, "pre_token binary, texts long")
        .filter(F.octet_length("pre_token") <= _MAX_COMMON_BYTES)
        .groupBy("pre_token")
        .agg(F.sum("texts").alias("texts"))
        .filter("texts > 1")
    )
    return (
        _with_pieces(doc_frequencies, definition)
        .orderBy(F.desc("texts"))
        .limit(max_common)
        .drop("texts")
        .toArrow()
    )


def _count_common_tokens(
    rows: pa.RecordBatch,
    text_idx: np.ndarray,
    pre_tokens: pa.DictionaryArray,
    counts: np.ndarray,
    lookup: pa.Table,
) -> Iterable[pa.RecordBatch]:
    """Return one row per text with its common-token total, and one per (text, rare pre-token) with its frequency."""
    matched_pieces = lookup["pieces"].take(
        pc.index_in(pre_tokens.dictionary, lookup["pre_token"])
    )
    piece_counts = matched_pieces.fill_null(0).to_numpy()[pre_tokens.indices]
    rare_idx = np.flatnonzero(piece_counts == 0)
    common_columns = {
        "n_bytes": pc.binary_length(rows["text"]).cast(pa.int64()),
        "pre_token": pa.nulls(len(rows), pa.binary()),
        "frequency": np.bincount(text_idx, counts * piece_counts, len(rows)).astype(
            np.int64
        ),
    }
    rare_columns = {
        "n_bytes": pa.nulls(len(rare_idx), pa.int64()),
        "pre_token": pre_tokens.take(rare_idx).dictionary_decode(),
        "frequency": counts[rare_idx],
    }
    return (
        pa.record_batch({name: rows[name] for name in _DOCUMENT_KEY} | common_columns),
        pa.record_batch(
            {name: rows[name].take(text_idx[rare_idx]) for name in _DOCUMENT_KEY}
            | rare_columns
        ),
    )


def _with_pieces(rows: DataFrame, definition: Broadcast) -> DataFrame:
    """Add `pieces`, the BPE token count of `pre_token` (1 if null). Sorting lets BPE run once per distinct value."""

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = Tokenizer.from_str(definition.value).model.tokenize
        specials = _get_special_tokens(definition.value)
        # The vocabulary maps bytes that are not printable in Latin-1 to code points starting at U+0100.
        unprintable = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_to_unicode = {byte: byte for byte in range(256)} | dict(
            zip(unprintable, range(256, 512))
        )

        def count_pieces(pre_token: bytes | None) -> int:
            if pre_token is None or pre_token in specials:
                return 1
            return len(tokenize(pre_token.decode("latin-1").translate(byte_to_unicode)))

        for batch in batches:
            encoded = batch["pre_token"].dictionary_encode(null_encoding="encode")
            piece_counts = np.fromiter(
                map(count_pieces, encoded.dictionary.to_pylist()), np.int64
            )
            yield batch.append_column("pieces", pa.array(piece_counts[encoded.indices]))

    schema = rows.withColumn("pieces", F.lit(None).cast("long")).schema
    return rows.sortWithinPartitions("pre_token").mapInArrow(add_piece_counts, schema)
