"""Deterministic pseudorandom values derived from a seed and a row's key.

``rand(seed)`` depends on partitioning, so a task retried after executor loss may produce different
values. Hashing the key gives each row the same value on every attempt and every cluster.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42
_MANTISSA_BITS = 53


def random_bits(namespace: str, seed: int, *key_cols: str | Column) -> Column:
    """Return 64 pseudorandom bits per key. Values in different namespaces are independent."""
    return xxhash64(lit(f"{namespace}:{seed}"), *key_cols)


def uniform(namespace: str, seed: int, *key_cols: str | Column) -> Column:
    """Return a uniformly distributed value in [0, 1) per key."""
    bits = shiftrightunsigned(
        random_bits(namespace, seed, *key_cols), 64 - _MANTISSA_BITS
    )
    return bits / float(1 << _MANTISSA_BITS)
