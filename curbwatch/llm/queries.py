"""Run each operator with default settings on a data directory's full tables. Long outputs are reported as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.llm.chunked_encoding import encode_texts
from curbwatch.llm.credentials import BASE_KINDS, scan_credentials
from curbwatch.llm.embedding_dedup import find_embedding_duplicates
from curbwatch.llm.mixing import plan_mix
from curbwatch.llm.near_duplicates import cluster_near_duplicates
from curbwatch.llm.neighbours import find_nearest_neighbours
from curbwatch.llm.suffix_dedup import remove_repeated_bytes
from curbwatch.llm.tables import WHITESPACE_CHARS, read_corpus_table
from curbwatch.llm.token_counts import count_tokens
from curbwatch.llm.tokenizer_files import tokenizer_path
from curbwatch.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from curbwatch.llm.window_dedup import remove_repeated_words

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's `BASE_KINDS` findings, and all its findings as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return scan_credentials(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        _array_size(F.filter("spans", lambda span: span.is_linked)).alias("n_linked"),
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling 3, 1, 2 and a budget of 150% of all words."""
    return plan_mix(_read_documents(spark, data_dir))


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's bytes are in repeated 200-byte substrings, and a digest of the rest."""
    cleaned = remove_repeated_bytes(_read_documents(spark, data_dir))
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", _array_size("spans").alias("n_spans"), digest
    )


def token_count_report(
    spark: SparkSession, data_dir: str, max_tokens: int = 1024
) -> DataFrame:
    """Report each document's byte and byte-level BPE token counts, and whether it exceeds a context of `max_tokens`."""
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, prediction and toxic spans as `start:end`, and whether it was held out."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), build_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(
            F.transform("spans", lambda span: F.concat_ws(":", span.start, span.end)),
            ",",
        ).alias("spans"),
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on a data directory's labels, holding out 20% for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity_model(_read_documents(spark, data_dir), labels)


def embedding_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's edges to same-label vectors with cosine similarity >= 0.98, and its connected component."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are in repeated 35-grams, and a digest of the rest joined by spaces."""
    cleaned = remove_repeated_words(_read_documents(spark, data_dir))
    normalized_text = F.trim(
        F.regexp_replace(
            "text", rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_neighbour_report(
    spark: SparkSession, data_dir: str, query_stride: int = 100
) -> DataFrame:
    """Report the ten nearest neighbours, among all vectors, of each vector whose id is a multiple of `query_stride`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % query_stride == 0), embeddings
    )


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word-level BPE token count, and digests of its token ids and decoded text."""
    encoded = encode_texts(
        _read_documents(spark, data_dir),
        tokenizer_path(ENCODING_TOKENIZER),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
