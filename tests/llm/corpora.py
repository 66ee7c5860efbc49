"""Small test corpora. All texts and vectors are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = """id_hash text_hash content_hash row rank spans size digest body score copies kept node offset ids
    first verdict redacted target n_tokens pre_token shard block query_id component_id toxic""".split()

# Null, empty and blank texts, null IDs, a duplicate row, an ID with two texts, and characters of every UTF-8 length.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (None, None),
    (None, "a row without an id"),
    (None, "another one that lacks it"),
    (9004, "the very same row comes twice, word for word and with its id"),
    (9004, "the very same row comes twice, word for word and with its id"),
    (9005, "one id"),
    (9005, "two different texts"),
    (9006, "naïve 東京 🚕\x00 İstanbul ΟΔΟΣ é\r\nend"),
]

# Nonsense words that stand in for insults.
TOXIC_WORDS = [
    "grumblewort",
    "snarfle",
    *(f"zörk{suffix}" for suffix in ("ab", "ec", "id", "of", "ug", "yl")),
]


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate text from random words of one to three syllables, some with accented characters."""
    syllables = [
        "ta",
        "ri",
        "mon",
        "é",
        "sul",
        "ke",
        "ba",
        "dö",
        "ni",
        "ost",
        "pu",
        "lem",
        "a",
        "xi",
        "ver",
    ]

    def build_word(word_id: int) -> str:
        return (
            build_word(word_id // len(syllables)) if word_id >= len(syllables) else ""
        ) + syllables[word_id % len(syllables)]

    return " ".join(
        map(build_word, random.Random(seed).choices(range(vocab_size), k=num_words))
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def generate_labelled_text(doc_id: int) -> tuple[int, str, int]:
    rng = random.Random(doc_id)
    is_toxic = doc_id % 4 == 0
    words = generate_text(doc_id, rng.randrange(20, 200)).split()
    for _ in range(rng.randrange(2, 5) * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return doc_id, " ".join(words), int(is_toxic)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def documents_table(
    spark: SparkSession, rows: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and any extra columns, then add `CLASHING_COLUMNS`."""
    return with_clashing_columns(
        spark.createDataFrame(
            list(rows), f"doc_id long, text string{extra_columns_ddl}"
        )
    )


def embeddings_table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(
            list(rows), "vec_id long, embedding array<float>, label int"
        )
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, for comparing results regardless of order."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )
