"""Build a tokenized training mix from raw documents in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input columns. See each stage's operator for how it handles null, empty and very long texts, duplicate
rows, extra columns and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.llm.chunked_encoding import encode_texts
from curbwatch.llm.credentials import redact_credentials
from curbwatch.llm.mixing import mix_sources
from curbwatch.llm.near_duplicates import drop_near_duplicates
from curbwatch.llm.queries import ENCODING_TOKENIZER, build_toxicity_model
from curbwatch.llm.tables import read_corpus_table
from curbwatch.llm.tokenizer_files import tokenizer_path
from curbwatch.llm.toxicity import drop_toxic
from curbwatch.session import build_session
from curbwatch.storage import ScratchFolder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in `sf_dir`. Null and empty texts are kept."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars` for modified texts. No rows are dropped."""
    return redact_credentials(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target proportion. Repeated documents keep their ids."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, token `ids` and `n_tokens`. A null text yields no tokens."""
    encoded_df = encode_texts(docs, tokenizer_path(ENCODING_TOKENIZER))
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is materialized as Parquet for the next stage. Its intermediate input and scratch tables are
    then deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    stage_outputs = []
    for name, stage in STAGES:
        stage_outputs.append(ScratchFolder(spark, name))
        with scratch_scope():
            docs = stage_outputs[-1].hold(stage(spark, docs, sf_dir))
        if len(stage_outputs) > 1:
            stage_outputs.pop(0).discard()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds the tables documents and labels"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
