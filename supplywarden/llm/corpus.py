"""Assign each document a unique join key, so that narrow results can be joined back to its row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import LongType

from supplywarden.llm.staging import shuffle_hash_lookup, checkpoint_and_cleanup


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


class Corpus:
    """Documents with a unique ``bigint`` key that preserves ``doc_id`` order.

    The key is ``doc_id`` itself where possible. If IDs are null, duplicated or of another type,
    rows get a surrogate key, with null IDs last, and are checkpointed to keep the keys stable.
    """

    def __init__(self, docs: DataFrame):
        self._key = unique_column_name(docs, "_key")
        self._keyed_by_id = _has_valid_ids(docs)
        if self._keyed_by_id:
            self._rows = docs.withColumn(self._key, col("doc_id"))
        else:
            sorted_docs = docs.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
            keyed_docs = sorted_docs.withColumn(
                self._key, monotonically_increasing_id()
            )
            self._rows = checkpoint_and_cleanup(keyed_docs, "numbered-documents")

    def select(self, *columns) -> DataFrame:
        """Select ``key`` and the given columns from the documents."""
        return self._rows.select(col(self._key).alias("key"), *columns)

    def attach(self, results: DataFrame, how: str = "left") -> DataFrame:
        """Join ``results`` to the documents on ``key``, overwriting columns of the same name."""
        docs = self._rows.drop(*(name for name in results.columns if name != "key"))
        keyed_results = results.withColumnRenamed("key", self._key).hint("shuffle_hash")
        return docs.join(keyed_results, self._key, how).drop(self._key)

    def keys_to_ids(self, results: DataFrame, key_col: str) -> DataFrame:
        """Replace the keys in column ``key_col`` of ``results`` with their document IDs."""
        if self._keyed_by_id:
            return results
        id_lookup = self.select("doc_id").toDF(key_col, "_id")
        return (
            shuffle_hash_lookup(results, id_lookup, key_col, ["key"])
            .withColumn(key_col, col("_id"))
            .drop("_id")
        )


def _has_valid_ids(docs: DataFrame) -> bool:
    ids = docs.select("doc_id")
    if ids.schema[0].dataType != LongType():
        return False
    return (
        ids.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").count() == 0
    )
