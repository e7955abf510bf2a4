"""Seeded key hash used for reproducible sampling and splitting.

The hash of a text ``k`` is the first 8 hex digits of MD5(``seed:k``) read as an
unsigned 32-bit integer. It depends on the key alone, never on row order or
partitioning, so every sample and split is the same on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = float(2**32)


def key_hash(key, seed="42") -> Column:
    """Unsigned 32-bit hash of ``seed:key`` as BIGINT."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_hash(key, seed="42") -> Column:
    """The key hash scaled into [0, 1)."""
    return key_hash(key, seed) / F.lit(HASH_RANGE)
