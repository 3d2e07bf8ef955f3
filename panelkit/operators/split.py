"""Train/test splits and folds on units, reproducible under any partitioning.

Every unit (a distinct key combination) gets a seeded md5-based hash. The random
split thresholds that hash; the exact split takes the ceil(f * u) smallest hashes
(ties broken on the keys) through a distributed global rank.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.hashing import unit_hash, unit_uniform
from panelkit.operators.rank import global_row_number


def _units(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(f"`{k}`") for k in keys]).distinct()


def split_random(df: DataFrame, keys: Sequence[str], test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """(keys..., side): each unit is test with probability ``test_fraction``."""
    units = _units(df, keys)
    u = unit_uniform(seed, *[F.col(f"`{k}`") for k in keys])
    return units.withColumn("side", F.when(u < F.lit(test_fraction), "test").otherwise("train"))


def split_exact(df: DataFrame, keys: Sequence[str], test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """(keys..., side): exactly ceil(test_fraction * units) units on the test side."""
    units = _units(df, keys).withColumn("_h", unit_hash(seed, *[F.col(f"`{k}`") for k in keys]))
    n_units = units.count()
    n_test = math.ceil(round(test_fraction * n_units, 9))
    ranked = global_row_number(units, [F.col("_h")] + [F.col(f"`{k}`") for k in keys], out="_rank", rows=n_units)
    return ranked.select(*[F.col(f"`{k}`") for k in keys],
                         F.when(F.col("_rank") < n_test, "test").otherwise("train").alias("side"))


def assign_folds(units: DataFrame, keys: Sequence[str], folds: int = 5, seed: int = 42) -> DataFrame:
    """(keys..., fold): a seeded shuffle cut into ``folds`` folds whose sizes differ by at most one."""
    hashed = units.select(*[F.col(f"`{k}`") for k in keys]).distinct().withColumn(
        "_h", unit_hash(seed, *[F.col(f"`{k}`") for k in keys]))
    ranked = global_row_number(hashed, [F.col("_h")] + [F.col(f"`{k}`") for k in keys], out="_rank")
    return ranked.select(*[F.col(f"`{k}`") for k in keys], ((F.col("_rank") % folds) + 1).cast("int").alias("fold"))


def attach_side(df: DataFrame, sides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join the unit sides back to the rows (every row of a unit lands on its side)."""
    return df.join(sides, on=list(keys), how="inner")
