"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"

INSULTS = ("idiot", "moron", "stupid", "loser")

_SYLLABLES = [
    onset + vowel for onset in "bdfgklmnprstv" for vowel in ("a", "e", "i", "on", "ur")
]

# Column names that the operators use internally.
_INTERNAL_COLUMNS = (
    "key",
    "_key",
    "node",
    "root",
    "start",
    "end",
    "_salt",
    "draw",
    "label",
    "size",
)


def words(seed: int, count: int) -> list[str]:
    """Generate random pseudo-words. Different seeds are very unlikely to share a trigram."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def make_prose(seed: int, n_words: int) -> str:
    """Generate a single line of space-separated :func:`words`."""
    return " ".join(words(seed, n_words))


def make_sentences(seed: int, n_sentences: int) -> str:
    """Generate a single line of ``n_sentences`` sentences."""
    return " ".join(
        f"{make_prose(seed * 1000 + i, 6 + i % 7).capitalize()}."
        for i in range(n_sentences)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[index] = f"x{seed}y{index}"
    return " ".join(tokens)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    sources: Iterable[str | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame, with sequential IDs from 0 unless ``ids`` are given."""
    texts = list(texts)
    records = zip(
        ids or range(len(texts)), texts, sources or ["web"] * len(texts), strict=True
    )
    rows = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in records
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add string columns named after the operators' internal columns and ``extra_columns``."""
    return df.withColumns(
        {name: lit("mine") for name in (*_INTERNAL_COLUMNS, *extra_columns)}
    )
