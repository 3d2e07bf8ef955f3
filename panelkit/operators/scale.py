"""Feature scaling in long form, fitted by one aggregate over the non-NULL values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _long(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").cast("double").alias("x")) for f in features])
    return df.select(*[F.col(f"`{k}`") for k in keys], F.inline(pairs))


def fit_scaler(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, mean, std, min, max) with the population deviation."""
    long = _long(df, [], features)
    return long.groupBy("feature").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"),
                                       F.min("x").alias("min"), F.max("x").alias("max"))


def scale_long(df: DataFrame, keys: Sequence[str], features: Sequence[str], how: str = "standard",
               fitted: DataFrame | None = None) -> DataFrame:
    """(keys..., feature, value) with value z-scored (``standard``) or mapped to [0, 1] (``minmax``).

    A constant feature maps to 0; NULL stays NULL. The fitted statistics hold one row
    per feature, a size fixed by the schema, so they are broadcast.
    """
    stats = fitted if fitted is not None else fit_scaler(df, features)
    x = F.col("x")
    if how == "standard":
        value = F.when(x.isNull(), None).when(F.col("min") == F.col("max"), F.lit(0.0)).otherwise((x - F.col("mean")) / F.col("std"))
    elif how == "minmax":
        span = F.col("max") - F.col("min")
        value = F.when(x.isNull(), None).when(span == 0, F.lit(0.0)).otherwise((x - F.col("min")) / span)
    else:
        raise ValueError(f"unknown scaling {how!r}")
    return _long(df, keys, features).join(F.broadcast(stats), "feature").select(
        *[F.col(f"`{k}`") for k in keys], "feature", value.cast("double").alias("value"))
