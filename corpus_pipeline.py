"""Five-stage pipeline that turns raw documents into a training sequence.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
but the last return only the ``documents`` columns. Null ids, languages and sources are preserved,
and every stage accepts an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from supplywarden.llm.curriculum import Curriculum, assign_schedules_round_robin
from supplywarden.llm.decontamination import decontaminate
from supplywarden.llm.jaccard_join import near_duplicate_groups
from supplywarden.llm.linking import JaccardSimilarity
from supplywarden.llm.queries import SCHEDULE_CYCLE, read_corpus_table
from supplywarden.llm.repeats import remove_repeated_strings
from supplywarden.llm.toxicity import ToxicityModel
from supplywarden.sources.scratch import materialize_result

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fit on ``sf_dir``. Keep all if unlabelled."""
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored = ToxicityModel.fit(corpus, labels).score(docs.select(DOCUMENT_COLUMNS))
    return scored.filter("predicted = 0").select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of exact or near duplicates. Blank texts are all kept."""
    similarity = JaccardSimilarity(shingle_words=5, threshold=0.8)
    groups = near_duplicate_groups(docs.select(DOCUMENT_COLUMNS), similarity)
    return groups.filter("is_representative").select(DOCUMENT_COLUMNS)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes, and drop documents that become blank.

    ``n_chars`` is recomputed for modified documents. Texts that were already null or blank are kept.
    """
    deduplicated = remove_repeated_strings(docs.select(DOCUMENT_COLUMNS), min_bytes=200)
    is_unchanged = size("removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered = deduplicated.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents sharing a 10-word n-gram with a benchmark item. Keep texts with no words."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontaminate(docs.select(DOCUMENT_COLUMNS), benchmark, window_words=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence, sorted by ``position``, with ``epoch`` and ``taken``.

    Texts with no words are excluded from the training sequence.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return Curriculum(
        docs, assign_schedules_round_robin(docs, SCHEDULE_CYCLE)
    ).sequence()


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the checkpoint directory as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = materialize_result(spark, partial(stage_fn, spark, docs, sf_dir), name)
    return docs
