"""Deterministic hashes of row content, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, shiftrightunsigned, xxhash64


def key_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the key columns. Spark's hash skips nulls, so null indicators are hashed as well."""
    return xxhash64(lit(seed), *columns, *[isnull(name) for name in columns])


def hash_to_unit_interval(identifier: Column, seed: int) -> Column:
    """Hash the identifier and seed to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), identifier), 11) / float(2**53)
