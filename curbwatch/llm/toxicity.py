"""Detect toxic spans and documents with a conditional random field (CRF).

Labels are provided per document, so token labels are derived first. A *cue* is a word or prefix that is significantly
overrepresented in toxic documents. A token is labelled toxic if it matches a cue and occurs in a toxic document. The
CRF is trained on these weak labels. Its marginals identify the toxic spans, and a logistic regression converts them
into a document-level toxicity probability. Scoring takes a single pass over each text and requires no shuffle.
"""

from __future__ import annotations

import io
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    find_run_offsets,
    window_hashes,
)
from curbwatch.llm.blocks import (
    CharacterClassifier,
    TextBlock,
    UnitSpans,
    slice_batches,
    iter_text_blocks,
)
from curbwatch.llm.crf import ChainCrf, TokenSequences
from curbwatch.llm.tables import repartition_if_small, materialize, sanitized_text

_PREDICTION_TYPE = "struct<score: double, spans: array<struct<start: long, end: long, probability: double>>>"

# Feature templates: the whole lowercased word (None) and its prefixes of the given lengths in bytes.
_TEMPLATES = (None, 8, 7, 6, 5, 4, 3)
_FEATURE_BITS = 22
_TRAINING_BATCH_BYTES = 1 << 16

# Minimum toxic-to-clean frequency ratio for a cue, and the tolerated number of false positive cues per template.
_CUE_RATIO = 6
_FALSE_CUES = 0.1
_COPY_SHINGLE_WORDS = 5
_MIN_MARGINAL = 0.01
_RIDGE = 0.1


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and the toxic `spans` of the full text for each input row.

    A span is a run of words that are each more likely toxic than not. It has a `start` and exclusive `end` in code
    points, and the words' mean `probability`. Only the text is used. Null or empty text scores below 0.5, like any text
    without toxic words. Duplicate rows get the same score, null IDs are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    prediction = model.verdict(docs.sparkSession).alias("verdict")
    return (
        repartition_if_small(docs.select("doc_id", "text"))
        .select("doc_id", prediction)
        .select("doc_id", "verdict.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    return docs.where(model.verdict(docs.sparkSession)["score"] < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_label: int = 4000,
    max_bytes_per_label: int = 4 << 20,
) -> ToxicityModel:
    """Train on a sample of the documents whose `doc_id` has `toxic` = 0 or 1 in `labels`.

    Whole texts are sampled by hash, up to `max_docs_per_label` documents and `max_bytes_per_label` bytes per label.
    Texts larger than a quarter of the byte budget are excluded. Null labels are ignored, and a document with
    conflicting labels is treated as toxic. With no toxic examples, the model never predicts toxicity.
    """
    doc_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    toxic_rate = doc_labels.agg(F.avg("toxic")).first()[0] or 0.0
    clean, toxic = (
        doc_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_docs_per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", sanitized_text()).join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    texts = (
        texts.where(F.octet_length("text") <= max_bytes_per_label // 4)
        .select("text", "toxic")
        .distinct()
    )
    texts = materialize(
        texts.withColumn("draw", F.xxhash64("text", "toxic")), "toxicity-sample"
    )

    sizes = texts.selectExpr("draw", "toxic", "octet_length(text) AS bytes").orderBy(
        "draw"
    )
    sizes = sizes.limit(2 * max_docs_per_label).toArrow().to_pandas()
    sample_keys = sizes.draw[
        sizes.groupby("toxic").bytes.cumsum() <= max_bytes_per_label
    ]
    if sample_keys.empty:
        return ToxicityModel(
            ChainCrf.fit([], 1 << _FEATURE_BITS), np.array([-np.inf, 0, 0, 0])
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel.fit(
            pa.Table.from_batches(batches).sort_by("draw"), toxic_rate
        )
        yield pa.record_batch({"model": [model.to_bytes()]})

    sample = texts.join(
        F.broadcast(docs.sparkSession.createDataFrame(pa.table({"draw": sample_keys}))),
        "draw",
    )
    [(model_bytes,)] = (
        sample.coalesce(1).mapInArrow(fit_partition, "model binary").collect()
    )
    return ToxicityModel.from_bytes(model_bytes)


class _Tokens(NamedTuple):
    """Lowercased words from a batch of texts, with each word's hash and first eight bytes."""

    block: TextBlock
    words: UnitSpans
    hashes: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_classifier: CharacterClassifier) -> _Tokens:
        # Arrow lowercases one character at a time, so code point offsets are preserved.
        block = TextBlock(pc.utf8_lower(texts))
        words = block.runs(char_classifier.of(block).view(bool))
        return cls(
            block,
            words,
            block.hashes(words.starts, words.ends),
            block.octets[words.starts],
        )

    def features(self, template: int | None) -> np.ndarray:
        """Return each word's 64-bit feature hash for `template`, or 0 if the word is too short."""
        if template is None:
            return self.hashes
        return (
            (self.heads & np.uint64(256**template - 1))
            * GOLDEN_RATIO_64
            * (self.words.ends - self.words.starts > template)
        )

    @property
    def texts(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.words.bounds) - 1), np.diff(self.words.bounds)
        )

    @property
    def chains(self) -> TokenSequences:
        feature_ids = [
            (self.features(template) >> (64 - _FEATURE_BITS)).astype(np.int32)
            for template in _TEMPLATES
        ]
        return TokenSequences(np.stack(feature_ids), self.words.bounds)

    def evidence(self, marginals: np.ndarray) -> np.ndarray:
        """Return per-text features: an intercept and the scaled count, distinct count and density of toxic words.

        Marginals are squared and the smallest are dropped, so low probabilities don't accumulate over a long text.
        """
        candidates = np.flatnonzero(marginals >= _MIN_MARGINAL)
        text_idx = self.texts[candidates]
        weights = marginals[candidates] ** 2
        counts = np.diff(self.words.bounds)
        unique_idx = np.unique(
            self.hashes[candidates] ^ text_idx.astype(np.uint64), return_index=True
        )[1]
        total, distinct = (
            np.bincount(text_idx[idx], weights[idx], len(counts))
            for idx in (slice(None), unique_idx)
        )
        density = np.tanh(100 * distinct / np.maximum(counts, 1))
        return np.column_stack(
            [np.ones(len(counts)), np.tanh(total / 2), np.log1p(distinct), density]
        )

    def spans(self, marginals: np.ndarray) -> pa.ListArray:
        toxic = np.flatnonzero(marginals >= 0.5)
        text_idx = self.texts[toxic]
        runs = find_run_offsets(text_idx, toxic - np.arange(len(toxic)))
        text_idx = text_idx[runs[:-1]]
        cumsum = np.concatenate([[0], np.cumsum(marginals[toxic])])
        offsets = [
            self.block.bounds[text_idx],
            self.words.starts[toxic[runs[:-1]]],
            self.words.ends[toxic[runs[1:] - 1]],
        ]
        base, start, end = offsets - np.searchsorted(
            np.flatnonzero(self.block.data & 0xC0 == 0x80), offsets
        )
        fields = {
            "start": start - base,
            "end": end - base,
            "probability": np.diff(cumsum[runs]) / np.diff(runs),
        }
        bounds = np.searchsorted(text_idx, np.arange(len(self.block.bounds)))
        return to_list_array(pa.record_batch(fields).to_struct_array(), bounds)


def _word_character_classifier() -> CharacterClassifier:
    return CharacterClassifier(lambda char: unicodedata.category(char)[0] in "LMN")


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size CRF tagger and the coefficients that convert its marginals into document-level log-odds."""

    tagger: ChainCrf
    coefficients: np.ndarray

    @classmethod
    def fit(cls, sample: pa.Table, toxic_rate: float) -> ToxicityModel:
        """Fit on shuffled rows of `text` and `toxic`. `toxic_rate` is the fraction of toxic documents in the corpus."""
        char_classifier = _word_character_classifier()
        batches = list(
            slice_batches(_deduplicate_sample(sample), "text", _TRAINING_BATCH_BYTES)
        )
        tokens = [_Tokens.of(rows["text"], char_classifier) for rows in batches]
        labels = [rows["toxic"].to_numpy() == 1 for rows in batches]
        cue_masks = _find_cue_tokens(tokens, labels)
        tagged = [
            (batch.chains, mask & label[batch.texts])
            for batch, mask, label in zip(tokens, cue_masks, labels)
        ]
        tagger = ChainCrf.fit(tagged, 1 << _FEATURE_BITS)
        doc_features = np.vstack(
            [batch.evidence(tagger.marginals(batch.chains)) for batch in tokens]
        )
        intercept, *slopes = _fit_logistic_regression(
            doc_features, np.concatenate(labels), toxic_rate
        )
        # Cap the intercept so a text with no candidate toxic words is never rejected, whatever the class balance.
        return cls(tagger, np.array([min(intercept, -0.1), *slopes]))

    def to_bytes(self) -> bytes:
        """Serialize the model to a compact format for storage or transfer."""
        buffer, tagger = io.BytesIO(), self.tagger
        feature_ids = np.flatnonzero(tagger.weights).astype(np.int32)
        np.savez(
            buffer,
            feature_ids,
            tagger.weights[feature_ids],
            tagger.bias,
            tagger.transitions,
            self.coefficients,
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, model_bytes: bytes) -> ToxicityModel:
        feature_ids, values, bias, transitions, coefficients = np.load(
            io.BytesIO(model_bytes)
        ).values()
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        weights[feature_ids] = values
        return cls(ChainCrf(weights, bias, transitions), coefficients)

    def judge(
        self, texts: pa.Array, char_classifier: CharacterClassifier
    ) -> pa.StructArray:
        """Predict the toxicity `score` and toxic `spans` for each text."""
        tokens = _Tokens.of(texts, char_classifier)
        marginals = self.tagger.marginals(tokens.chains)
        score = _sigmoid(tokens.evidence(marginals) @ self.coefficients)
        return pa.StructArray.from_arrays(
            [score, tokens.spans(marginals)], ["score", "spans"]
        )

    def verdict(self, spark: SparkSession) -> Column:
        """Return a column expression that applies `judge` to the `text` column."""
        model_bytes = spark.sparkContext.broadcast(self.to_bytes())

        @F.arrow_udf(_PREDICTION_TYPE)
        def predict_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = ToxicityModel.from_bytes(model_bytes.value)
            char_classifier = _word_character_classifier()
            for rows in slice_batches(
                (pa.record_batch({"text": texts}) for texts in text_batches), "text"
            ):
                yield model.judge(rows["text"], char_classifier)

        return predict_udf(sanitized_text())


def _deduplicate_sample(sample: pa.Table) -> Iterator[pa.RecordBatch]:
    """Deduplicate by label and MinHash so that rare words in heavily duplicated texts aren't mistaken for cues."""
    seen = set()
    for rows, block in iter_text_blocks(sample.to_batches(), "text"):
        words = block.words()
        hashes = block.hashes(words.starts, words.ends)
        unique_idx = []
        for row_idx, (label, (start, end)) in enumerate(
            zip(rows["toxic"].to_pylist(), pairwise(words.bounds))
        ):
            shingles = window_hashes(
                hashes[start:end], min(_COPY_SHINGLE_WORDS, end - start)
            )
            if (key := (label, shingles.min(initial=2**64 - 1))) not in seen:
                seen.add(key)
                unique_idx.append(row_idx)
        yield rows.take(pa.array(unique_idx, pa.int64()))


def _find_cue_tokens(
    tokens: list[_Tokens], labels: list[np.ndarray]
) -> list[np.ndarray]:
    """Return a boolean mask per batch marking the tokens that match a cue.

    Whole words are tested first, then progressively shorter prefixes. Each cue must be mostly toxic among the tokens
    not yet matched, so benign words aren't flagged for sharing a prefix with a toxic word.
    """
    text_indices = [batch.texts for batch in tokens]
    cue_masks = [np.zeros(len(text_idx), bool) for text_idx in text_indices]
    for template in _TEMPLATES:
        features = [batch.features(template) for batch in tokens]
        unmatched_features = [
            np.where(mask, 0, values) for values, mask in zip(features, cue_masks)
        ]
        cues = _FeatureCounts.of(features, text_indices, labels).beyond_chance()
        cues = cues[
            np.isin(
                cues,
                _FeatureCounts.of(
                    unmatched_features, text_indices, labels
                ).mostly_toxic(),
            )
        ]
        cue_masks = [
            mask | np.isin(values, cues) for values, mask in zip(features, cue_masks)
        ]
    return cue_masks


class _FeatureCounts(NamedTuple):
    """Per-feature `toxic` and `clean` document counts. `chance` is the toxic rate under the null hypothesis."""

    features: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    chance: float

    @classmethod
    def of(
        cls,
        token_features: list[np.ndarray],
        text_indices: list[np.ndarray],
        labels: list[np.ndarray],
    ) -> _FeatureCounts:
        features, is_toxic = [], []
        for values, text_idx, label in zip(token_features, text_indices, labels):
            values, text_idx = values[values != 0], text_idx[values != 0]
            unique_idx = np.unique(
                values ^ text_idx.astype(np.uint64), return_index=True
            )[1]
            features.append(values[unique_idx])
            is_toxic.append(label[text_idx[unique_idx]])
        is_toxic = np.concatenate(is_toxic)
        features, inverse, doc_counts = np.unique(
            np.concatenate(features), return_inverse=True, return_counts=True
        )
        toxic_counts = np.bincount(inverse, is_toxic)
        return cls(
            features,
            toxic_counts,
            doc_counts - toxic_counts,
            (is_toxic.sum() + 0.5) / (len(is_toxic) + 1),
        )

    def mostly_toxic(self) -> np.ndarray:
        return self.features[
            self.toxic / self.chance >= _CUE_RATIO * self.clean / (1 - self.chance)
        ]

    def beyond_chance(self) -> np.ndarray:
        """Return statistically significant features, correcting for the number of features at least as frequent."""
        doc_counts = self.toxic + self.clean
        classes = (self.toxic, self.chance), (self.clean, 1 - self.chance)
        # By the Chernoff bound, the probability of such a split arising by chance is below exp(-log_ratio).
        log_ratio = sum(
            count * np.log(np.maximum(count, 1) / (doc_counts * prior))
            for count, prior in classes
        )
        n_comparisons = len(doc_counts) - np.searchsorted(
            np.sort(doc_counts), doc_counts
        )
        return self.features[log_ratio >= np.log(n_comparisons / _FALSE_CUES)]


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Fit coefficients with Newton's method, reweighting both classes to match their proportions in the corpus."""
    target_counts = np.array([1 - toxic_rate, toxic_rate]) * len(is_toxic)
    weights = (target_counts / np.maximum(np.bincount(is_toxic, minlength=2), 1))[
        is_toxic.astype(int)
    ]
    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (is_toxic - predicted)) - _RIDGE * coefficients
        )
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + _RIDGE * np.eye(len(gradient))
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
