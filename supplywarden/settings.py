"""Size thresholds for choosing execution plans. Set them on the session like any Spark config.

They affect how work is partitioned, but not the results of exact operators.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1 << 20


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the value configured on ``spark``, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Tables up to this size on disk may be broadcast and skip hot key detection.
SMALL_TABLE_BYTES = Setting("spark.supplywarden.smallTableBytes", 10 * MIB)

# Approximate minimum rows per chunk when splitting large window partitions, skewed join keys and
# keyed tables.
CHUNK_ROWS = Setting("spark.supplywarden.chunkRows", 50_000)

# Fitted models up to this size on disk are broadcast; larger ones are shuffled with the input rows.
# Models use about five times their on-disk size in memory, in every Python worker.
MODEL_BROADCAST_BYTES = Setting("spark.supplywarden.modelBroadcastBytes", 32 * MIB)

# The exact nearest-neighbour index splits any cell with more training rows than this.
CELL_ROWS = Setting("spark.supplywarden.cellRows", 32_768)

# Target bytes of training vectors per neighbour search task. A task may hold up to twice this.
DISTRICT_BYTES = Setting("spark.supplywarden.districtBytes", 256 * MIB)

# CSV part files are gzip-compressed when the input size on disk exceeds this.
PLAIN_CSV_BYTES = Setting("spark.supplywarden.plainCsvBytes", 64 * MIB)

# Maximum records per CSV part file, since a part file may have to be read by a single task.
CSV_PART_ROWS = Setting("spark.supplywarden.csvPartRows", 250_000)

# After a table larger than this is written, its upstream shuffle files are cleaned up.
RELEASE_BYTES = Setting("spark.supplywarden.releaseBytes", 32 * MIB)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
