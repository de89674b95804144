"""Allow or block URLs by host and path, without joining the pages to the rules.

Each URL expands to candidate keys: every domain suffix combined with every path prefix. The keys of
all pages form the universe of two Bloom filter cascades, one for allow rules and one for block
rules. The cascades are exact within that universe, so classifying pages is a map-only operation.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    left,
    length,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from supplywarden.distributed.batches import to_list_array
from supplywarden.llm.bloom_cascade import build_cascade, contains, fingerprint
from supplywarden.llm.corpus import unique_column_name
from supplywarden.llm.staging import checkpoint_and_cleanup
from supplywarden.settings import Setting

ALLOW, BLOCK = "allow", "block"

# Maximum rules per broadcast cascade pair, at under 8 bytes each. Larger rule sets take more passes.
CASCADE_RULES = Setting("spark.supplywarden.llm.cascadeRules", 8_000_000)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path continues up to ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``.

    ``rules_df`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL path; a null path matches any path. The longest
    rule wins, with ties going to block rules and then to the last in code point order. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Rules without a host are ignored. An
    unknown verdict or a non-empty path without a leading slash raises an error.

    Duplicate pages get the same verdict, and duplicate rules have no extra effect. Existing columns
    with the output names are overwritten, and empty input gives empty output.
    """
    rule_keys_df = checkpoint_and_cleanup(_build_rule_keys(rules_df), "url-rules")
    n_rules, *key_shapes = rule_keys_df.agg(
        count("*"), collect_set("n_labels"), collect_set("path_length")
    ).first()
    keys_col = unique_column_name(pages_df, "_keys")
    best_match_col = unique_column_name(pages_df, "_best")
    classified_df = pages_df.withColumns(
        {"host": _lowercase_host(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    classified_df = classified_df.withColumns(
        {keys_col: _build_candidate_keys(*key_shapes), best_match_col: lit(None)}
    )
    universe_df = classified_df.select(explode(keys_col).alias("key"))
    universe_size = universe_df.count()

    n_buckets = max(1, math.ceil(n_rules / CASCADE_RULES.get(pages_df.sparkSession)))
    for bucket in range(n_buckets):
        if bucket:
            classified_df = checkpoint_and_cleanup(classified_df, "judged-pages")
        bucket_rules_df = rule_keys_df.filter(
            pmod(xxhash64("key"), lit(n_buckets)) == bucket
        )
        matches = _match_rules(
            col(keys_col), bucket_rules_df, universe_df, universe_size
        )
        classified_df = classified_df.withColumn(
            best_match_col, greatest(best_match_col, array_max(matches))
        )
    verdict = coalesce(col(best_match_col).verdict, lit(default))
    return classified_df.withColumns(
        {"rule": col(best_match_col).rule, "verdict": verdict}
    ).drop(keys_col, best_match_col)


def _lowercase_host(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))


def _build_rule_keys(rules_df: DataFrame) -> DataFrame:
    path = coalesce("path", lit(""))
    is_valid = col("verdict").isin(ALLOW, BLOCK) & ((path == "") | path.startswith("/"))
    error_message = concat(lit("Unsound verdict or path in the rule for "), "host")
    return rules_df.filter(col("host") != "").select(
        concat(_lowercase_host(col("host")), path).alias("key"),
        when(is_valid, col("verdict"))
        .otherwise(raise_error(error_message))
        .alias("verdict"),
        size(split("host", r"\.")).alias("n_labels"),
        length(path).alias("path_length"),
    )


def _build_candidate_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build a URL's candidate keys for the host label counts and path lengths used by the rules."""

    def build_domain_keys(n_labels: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -n_labels)
        prefix_lengths = F.filter(
            _int_array_literal(path_lengths), lambda n: n <= length("path")
        )
        return transform(prefix_lengths, lambda n: concat(domain, left("path", n)))

    return array_distinct(
        flatten(transform(_int_array_literal(label_counts), build_domain_keys))
    )


def _int_array_literal(values: list[int]) -> Column:
    return lit(sorted(values)).cast("array<int>")


def _match_rules(
    keys: Column, rules_df: DataFrame, universe_df: DataFrame, universe_size: int
) -> Column:
    """Map each key to a (``length``, ``verdict``, ``rule``) struct, or null if no rule matches."""
    key_fingerprint = fingerprint(col("key")).alias("print")
    cascades = {
        verdict: build_cascade(
            rules_df.filter(col("verdict") == verdict).select(key_fingerprint),
            universe_df.select(key_fingerprint),
            universe_size,
        )
        for verdict in (ALLOW, BLOCK)
    }
    broadcast_cascades = rules_df.sparkSession.sparkContext.broadcast(cascades)

    @arrow_udf("array<string>")
    def lookup_verdicts_udf(fingerprints: pa.Array) -> pa.Array:
        flat_fingerprints = fingerprints.flatten()
        verdicts = np.full(len(flat_fingerprints), None)
        for verdict, cascade in broadcast_cascades.value.items():
            verdicts[contains(cascade, flat_fingerprints)] = verdict
        return to_list_array(
            pa.array(verdicts, pa.string()), fingerprints.value_lengths().to_numpy()
        )

    def build_match_struct(key: Column, verdict: Column) -> Column:
        fields = (
            length(key).alias("length"),
            verdict.alias("verdict"),
            key.alias("rule"),
        )
        return when(verdict.isNotNull(), struct(*fields))

    return zip_with(
        keys, lookup_verdicts_udf(transform(keys, fingerprint)), build_match_struct
    )
