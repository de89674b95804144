"""Utilities for document spans: rows of ``key`` and zero-based ``start``/``end`` byte offsets."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import BinaryType, StructType

from supplywarden.llm.corpus import Corpus
from supplywarden.llm.texts import iter_text_blocks, to_utf8_bytes

SPAN_SCHEMA = "key long, start int, end int"


def with_span_text(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each span's bytes as ``text``, shuffling each document once for all of its spans."""
    spans_by_key = spans.groupBy("key").agg(
        collect_list(struct(*spans.columns)).alias("spans")
    )
    schema = StructType(list(spans.schema)).add("text", BinaryType()).toNullable()
    return texts.join(spans_by_key.hint("shuffle_hash"), "key").mapInArrow(
        _slice_texts, schema
    )


def _slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        texts = to_utf8_bytes(block["text"])
        spans = pa.RecordBatch.from_struct_array(block["spans"].flatten())
        byte_ranges = (
            block["spans"].value_parent_indices(),
            spans["start"],
            spans["end"],
        )
        byte_ranges = zip(
            *(column.to_numpy().tolist() for column in byte_ranges), strict=True
        )
        span_texts = pa.array(
            [texts[row][start:end] for row, start, end in byte_ranges], pa.binary()
        )
        yield pa.record_batch(
            [*spans.columns, span_texts], [*spans.schema.names, "text"]
        )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted ``removed`` array per ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", when(col("start") > max_previous_end, col("start")))
        .withColumn("run", F.max("opens").over(window))
        .groupBy("key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("removed"))
    )


def remove_spans(corpus: Corpus, removals: DataFrame) -> DataFrame:
    """Remove the byte ranges produced by :func:`merge_spans` from the documents.

    ``removed`` lists the ranges and ``kept_bytes`` holds the remaining bytes. ``text`` holds the
    same content without any partial UTF-8 characters left by a removal; a null text stays null.
    """
    has_removals = col("removed").isNotNull()
    affected_text = when(has_removals, col("text").cast("binary"))

    def get_remaining_bytes(drop_partial_chars: bool) -> Column:
        def remove_ranges(texts: pa.Array, removed: pa.Array) -> pa.Array:
            rows = zip(to_utf8_bytes(texts), removed.to_pylist(), strict=True)
            return pa.array(
                [_remove_byte_ranges(*row, drop_partial_chars) for row in rows],
                pa.binary(),
            )

        remaining = arrow_udf(remove_ranges, BinaryType())(affected_text, "removed")
        return when(has_removals, remaining).otherwise(col("text").cast("binary"))

    return corpus.attach(removals).withColumns(
        {
            "text": get_remaining_bytes(drop_partial_chars=True).cast("string"),
            "removed": coalesce("removed", array()),
            "kept_bytes": coalesce(
                get_remaining_bytes(drop_partial_chars=False), lit(b"")
            ),
        }
    )


def _remove_byte_ranges(
    text: bytes, removed: list[dict] | None, drop_partial_chars: bool
) -> bytes:
    boundaries = [
        0,
        *(span[bound] for span in removed or () for bound in ("start", "end")),
        len(text),
    ]
    fragments = [
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]
    if drop_partial_chars:
        fragments = [
            fragment.decode(errors="ignore").encode() for fragment in fragments
        ]
    return b"".join(fragments)


def removed_bytes() -> Column:
    """Return a column with the total byte length of the ranges in ``removed``."""
    return aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
