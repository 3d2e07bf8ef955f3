"""Seeded, partition-independent unit hashes used for train/test splits and folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SEPARATOR = "\u0001"


def unit_hash(seed: int, *keys: Column) -> Column:
    """First 32 bits of md5(seed, keys...) as a non-negative long in [0, 2^32).

    The value depends only on the seed and the key values, never on partitioning
    or row order, and is reproducible in any SQL engine with md5.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(k.cast("string"), F.lit("")) for k in keys]
    digest = F.md5(F.concat_ws(UNIT_SEPARATOR, *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def unit_uniform(seed: int, *keys: Column) -> Column:
    """unit_hash scaled to [0, 1)."""
    return unit_hash(seed, *keys) / F.lit(4294967296.0)
