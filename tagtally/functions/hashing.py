"""Deterministic pseudorandom numbers hashed from row values, so task retries are reproducible."""

from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned, xxhash64

_BITS = 52


def hash_to_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniformly distributed number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*cols), 64 - _BITS) + 0.5) / float(1 << _BITS)
