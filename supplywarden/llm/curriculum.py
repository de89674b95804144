"""Mix data sources using weights that change over the course of training.

Training runs from position 0 to position 1. A source's schedule gives its weight at evenly spaced
knots, with linear interpolation between them. The area under the schedule determines how many
words the source contributes, and the cumulative area determines how many are read by a given
position. Inverting the cumulative area gives each document's position. Only built-in DataFrame
functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    exists,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    raise_error,
    regexp_count,
    shiftright,
    sort_array,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from supplywarden.distributed.joins import join_lookup
from supplywarden.distributed.windows import with_running_totals
from supplywarden.functions.draws import DEFAULT_SEED, random_bits
from supplywarden.llm.corpus import Corpus
from supplywarden.llm.staging import checkpoint_and_cleanup
from supplywarden.settings import SHUFFLE_PARTITIONS

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BUCKETS_PER_PARTITION = 8


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with null last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    numbered = with_running_totals(
        checkpoint_and_cleanup(sources, "sources"),
        [],
        ["unnamed", "source"],
        {"number": lit(1)},
    )
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = ((col("number") - 1) % len(schedules)).cast("int")
    return numbered.select("source", schedule_array[schedule_index].alias("schedule"))


class Curriculum:
    """A training order for ``docs``, driven by a ``schedules`` table of ``source`` and ``schedule``.

    The mixture contains ``budget`` times the corpus word count. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed to the other sources by weight. A
    source is read in a seeded random order that repeats each epoch, and its last document is
    truncated at the target word count. A capped source keeps the shape of its schedule.

    Null is treated as its own source. A source with a missing or all-zero schedule contributes
    nothing, and a source with multiple schedules uses the maximum. Null or blank text has size 0
    and is never scheduled. Duplicate rows are separate documents, and ties in position are broken
    by ID. Output columns overwrite input columns of the same name, and empty input produces an
    empty result.
    """

    def __init__(
        self,
        docs: DataFrame,
        schedules: DataFrame,
        budget: float = 1.0,
        max_epochs: int = 3,
        seed: int = DEFAULT_SEED,
    ):
        if budget < 0 or max_epochs < 1:
            raise ValueError(
                "The budget must not be negative, and max_epochs must be at least 1"
            )
        self._corpus = Corpus(docs)
        word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast(
            "long"
        )
        self._sizes = checkpoint_and_cleanup(
            self._corpus.select(_null_safe_source_key(), word_count.alias("size")),
            "sizes",
        )
        self._targets = checkpoint_and_cleanup(
            _targets(self._sizes, schedules, budget, max_epochs), "targets"
        )
        self._slots = checkpoint_and_cleanup(
            _slots(self._sizes, self._targets, seed), "slots"
        )

    def sequence(self) -> DataFrame:
        """Return the documents range-sorted in training order, one row per document and epoch read.

        Adds ``position``, a zero-based ``epoch``, and ``taken``, the number of words read.
        """
        return self._corpus.attach(self._slots, "inner").orderBy(
            "position", "doc_id", "epoch"
        )

    def usage(self) -> DataFrame:
        """Return one row per document with its ``size`` in words, ``source_size`` and ``target``.

        ``taken`` is the number of words read across all epochs, and ``positions`` lists the
        training positions at which the document is read.
        """
        read_stats = self._slots.groupBy("key").agg(
            F.sum("taken").alias("taken"),
            sort_array(collect_list("position")).alias("positions"),
        )
        with_targets = join_lookup(self._sizes, self._targets, ["source"], ["key"])
        usage_stats = with_targets.join(
            read_stats.hint("shuffle_hash"), "key", "left"
        ).select(
            "key",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            coalesce("positions", array()).alias("positions"),
        )
        return self._corpus.attach(usage_stats)


def _null_safe_source_key() -> Column:
    """Encode ``source`` as a non-null string join key, so that null sources also match."""
    prefixed = concat(lit("="), col("source").cast("string"))
    return coalesce(prefixed, lit("")).alias("source")


def _cumulative_areas(schedule: Column) -> Column:
    """Compute the cumulative area at each knot using the trapezoidal rule with unit spacing."""

    def append_area(areas: Column, knot: Column) -> Column:
        return array_append(
            areas, areas[knot - 1] + (schedule[knot - 1] + schedule[knot]) / 2
        )

    return aggregate(F.sequence(lit(1), F.size(schedule) - 1), lit([0.0]), append_area)


def _validate_schedule() -> Column:
    schedule = col("schedule").cast("array<double>")
    has_invalid_weight = exists(
        schedule, lambda w: w.isNull() | (w < 0) | (w >= float("inf"))
    )
    return (
        when(
            has_invalid_weight,
            raise_error("A schedule's weights must be finite and not negative"),
        )
        .when(F.size(schedule) > 1, schedule)
        .otherwise(array_repeat(coalesce(get(schedule, 0), lit(0.0)), 2))
    )


def _targets(
    sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling: ``min(cap, weight * level)``.

    Sources reach their caps in order of cap per weight. Assuming that all sources before a given
    one are capped yields a lower bound on the common level, and the highest such bound is exact.
    """
    deduped_schedules = schedules.groupBy(_null_safe_source_key()).agg(
        F.max("schedule").alias("schedule")
    )
    weight = col("weight")
    cap = col("source_size") * max_epochs
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(deduped_schedules, "source", "left")
        .withColumn("schedule", _validate_schedule())
        .withColumn("areas", _cumulative_areas(col("schedule")))
        .withColumn("weight", element_at("areas", -1) / (F.size("areas") - 1))
        .withColumn("cap_per_weight", try_divide(cap, weight))
    )
    sources = checkpoint_and_cleanup(sources, "weighted-sources")
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    running_total_cols = {"caps_so_far": cap, "weights_so_far": weight}
    active_sources = sources.filter(weight > 0)
    cumulative = with_running_totals(
        active_sources, [], ["cap_per_weight", "source"], running_total_cols
    )
    remaining_budget = budget * (total_words or 0) - (col("caps_so_far") - cap)
    remaining_weight = (
        greatest((total_weight or 0.0) - col("weights_so_far"), lit(0.0)) + weight
    )
    level = cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    target = least(cap.cast("double"), weight * level).alias("target")
    return sources.select("source", "source_size", "schedule", "areas", target)


def _with_cumulative_words(sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``through``, the inclusive running word count per source in seeded random order.

    The leading bits of the random sort key split each source into even buckets, so that no task
    processes an entire source. Each bucket is offset by the total of the preceding buckets.
    """
    bucket_bits = (
        _BUCKETS_PER_PARTITION * SHUFFLE_PARTITIONS.get(sizes.sparkSession)
    ).bit_length()
    sort_key = random_bits("curriculum", seed, "key")
    bucket_cols = ["source", "stretch"]
    bucketed = sizes.withColumns(
        {"draw": sort_key, "stretch": shiftright(sort_key, 64 - bucket_bits)}
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("stretch")
    ) - col("words")
    bucket_totals = bucketed.groupBy(bucket_cols).agg(F.sum("size").alias("words"))
    bucket_offsets = bucket_totals.select(
        *bucket_cols, preceding_words.alias("before")
    ).hint("shuffle_hash")
    running_words = F.sum("size").over(
        Window.partitionBy(bucket_cols).orderBy("draw", "key")
    )
    return bucketed.join(bucket_offsets, bucket_cols).withColumn(
        "through", col("before") + running_words
    )


def _slots(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Return ``key``, ``position``, ``epoch`` and ``taken`` for each time a document is read."""
    size = col("size")
    source_size = col("source_size")
    target_words = F.round("target").cast("long")
    start_offset = col("through") - size
    last_epoch = floor((target_words - start_offset - 1) / source_size).cast("int")
    preceding_words = col("epoch") * source_size + start_offset
    words_read = least(size, target_words - preceding_words)
    return (
        join_lookup(
            _with_cumulative_words(sizes.filter(size > 0), seed),
            targets,
            ["source"],
            ["key"],
        )
        .filter(start_offset < target_words)
        .withColumn("epoch", explode(F.sequence(lit(0), last_epoch)))
        .withColumn(
            "area",
            element_at("areas", -1) * (preceding_words + words_read / 2) / target_words,
        )
        .withColumn(
            "knot", F.size(F.filter("areas", lambda area: area < col("area"))) - 1
        )
        .select(
            "key", _position().alias("position"), "epoch", words_read.alias("taken")
        )
    )


def _position() -> Column:
    """Solve for where the area under ``schedule`` reaches ``area``, in the segment after ``knot``."""
    schedule, knot = col("schedule"), col("knot")
    remaining_area = col("area") - col("areas")[knot]
    intercept = schedule[knot]
    slope = schedule[knot + 1] - schedule[knot]
    # Solve intercept * x + slope * x^2 / 2 = remaining_area, in a form that allows a slope of 0.
    sqrt_discriminant = sqrt(
        greatest(intercept * intercept + 2 * slope * remaining_area, lit(0.0))
    )
    return (knot + 2 * remaining_area / (intercept + sqrt_discriminant)) / (
        F.size(schedule) - 1
    )
