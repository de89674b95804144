"""Predefined queries that run each corpus operator with production settings on a data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_sort,
    asc_nulls_last,
    col,
    crc32,
    get,
    length,
    sha2,
    size,
)

from supplywarden.llm.curriculum import Curriculum, assign_schedules_round_robin
from supplywarden.llm.decontamination import find_contamination
from supplywarden.llm.jaccard_join import near_duplicate_groups
from supplywarden.llm.linking import JaccardSimilarity
from supplywarden.llm.paragraphs import remove_repeated_paragraphs
from supplywarden.llm.posting_lists import build_index
from supplywarden.llm.quality import QualityModel
from supplywarden.llm.repeats import remove_repeated_strings
from supplywarden.llm.spans import removed_bytes
from supplywarden.llm.toxicity import ToxicityModel
from supplywarden.llm.url_filter import ALLOW, BLOCK, classify_urls
from supplywarden.llm.vector_search import find_nearest_neighbours
from supplywarden.llm.warc import extract_page_id, read_archives, write_archives
from supplywarden.sources import files
from supplywarden.sources.scratch import new_scratch_path

# All sources start with equal weights and then diverge, giving mean weights of 5, 2 and 1.
SCHEDULE_CYCLE = [(1, 9), (1, 3), (1, 1)]

# Each rule is a (host, path, verdict) tuple.
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(files.join_path(data_dir, f"{name}.parquet"))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(2, 4)
    scored = ToxicityModel.fit(docs, labels.filter(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a fifth of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, 5)
    scored = QualityModel.fit(docs, labels.filter(~held_out)).score(docs)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        size("lines").alias("n_lines"),
        size(array_remove("lines.good", True)).alias("n_bad_lines"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and read the records back."""
    archive_dir = new_scratch_path(spark, "archives")
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, captured=now
    )
    return read_archives(spark, archive_dir).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages, returning each text with its removal statistics."""
    deduplicated = remove_repeated_paragraphs(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "text",
        removed_bytes().alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and return per-document statistics."""
    deduplicated = remove_repeated_strings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=200
    )
    return deduplicated.select(
        "doc_id",
        (length("kept_bytes") + removed_bytes()).alias("n_bytes"),
        removed_bytes().alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the matching rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        docs, JaccardSimilarity(shingle_words=3, threshold=0.9)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a digest of the matched item ids."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, items, window_words=10).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the curriculum uses from each document, ordered by first position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    usage = Curriculum(docs, assign_schedules_round_robin(docs, SCHEDULE_CYCLE)).usage()
    first_position = get("positions", 0).alias("first_position")
    mix = usage.select(
        "doc_id", "size", "source_size", "target", "taken", first_position
    )
    return mix.orderBy(asc_nulls_last("first_position"), "doc_id")
