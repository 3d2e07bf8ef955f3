"""Profiles and Pearson correlations in long form.

Correlation uses ``regr_sxy / sqrt(regr_sxx * regr_syy)`` through ``try_divide``:
the regr_* aggregates skip rows where either side is NULL (pairwise-complete), are
numerically stable under partial/final aggregation, and a constant column or fewer
than two pairs gives NULL instead of an error or a NaN. Features are unpivoted
into (feature, x) before grouping, so every grouped correlation is one aggregate
with map-side partial aggregation, whatever the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def q(name: str) -> Column:
    """Column reference that tolerates dots, spaces and other odd characters."""
    return F.col(f"`{name}`")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def _unpivot(df: DataFrame, keep: Sequence[str], features: Sequence[str], name: str = "feature",
             value: str = "x") -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias(name), q(f).cast("double").alias(value)) for f in features])
    return df.select(*[q(k) for k in keep], F.inline(pairs))


def pearson_r(sxy: Column, sxx: Column, syy: Column) -> Column:
    """sxy / sqrt(sxx * syy), clamped to [-1, 1] against rounding; NULL when undefined."""
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def corr_with_target(df: DataFrame, target: str, features: Sequence[str],
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """(group..., feature, n, r) of each feature with ``target`` within each group; r is NULL if a side is constant."""
    long = _unpivot(df.withColumn("_y", q(target).cast("double")), [*group_cols, "_y"], features)
    y, x = F.col("_y"), F.col("x")
    complete = x.isNotNull() & y.isNotNull()
    varies = [F.min(F.when(complete, c)) < F.max(F.when(complete, c)) for c in (x, y)]
    agg = long.groupBy(*[q(g) for g in group_cols], "feature").agg(
        F.count(F.when(complete, 1)).alias("n"), (varies[0] & varies[1]).alias("varies"),
        F.regr_sxy(y, x).alias("sxy"), F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"),
    )
    return agg.select(*[q(g) for g in group_cols], "feature", "n",
                      F.when(F.col("varies"), pearson_r(F.col("sxy"), F.col("sxx"), F.col("syy"))).alias("r"))


PAIR_SCHEMA = "a int, b int, n long, ma double, mb double, m2a double, m2b double, c double"


def _pair_partials(p: int):
    """Per batch of rows: pairwise-complete count, means, centred sums of squares and cross-products.

    Each pair is shifted by its first complete row, so a constant column yields exact
    zeros (and a NULL correlation) instead of rounding noise.
    """
    def run(batches):
        for batch in batches:
            if len(batch):
                yield part(np.vstack([np.asarray(v, dtype=float) for v in batch["z"]]))

    def part(x):
        present = ~np.isnan(x)
        cols = np.arange(p)
        out = []
        for b in range(p):
            both = present & present[:, [b]]
            n = both.sum(axis=0)
            first = both.argmax(axis=0)
            xs_a = np.where(both, x - x[first, cols][None, :], 0.0)
            xs_b = np.where(both, x[:, [b]] - x[first, b][None, :], 0.0)
            sa, sb = xs_a.sum(axis=0), xs_b.sum(axis=0)
            with np.errstate(invalid="ignore", divide="ignore"):
                ma = np.where(n > 0, x[first, cols] + sa / np.maximum(n, 1), np.nan)
                mb = np.where(n > 0, x[first, b] + sb / np.maximum(n, 1), np.nan)
                m2a = (xs_a * xs_a).sum(axis=0) - sa * sa / np.maximum(n, 1)
                m2b = (xs_b * xs_b).sum(axis=0) - sb * sb / np.maximum(n, 1)
                c = (xs_a * xs_b).sum(axis=0) - sa * sb / np.maximum(n, 1)
            keep = (cols <= b) & (n > 0)
            out.append(pd.DataFrame({"a": cols[keep].astype("int32"), "b": np.full(keep.sum(), b, dtype="int32"),
                                     "n": n[keep].astype("int64"), "ma": ma[keep], "mb": mb[keep],
                                     "m2a": m2a[keep], "m2b": m2b[keep], "c": c[keep]}))
        return pd.concat(out, ignore_index=True)

    return run


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All ordered pairs (a, b) with pairwise-complete n and r.

    Tasks compute the moments of all pairs with NumPy, holding one Arrow batch at a time; the
    partials (one row per pair and batch) are merged per pair with the parallel
    formula for centred sums. Only the upper triangle is computed; the lower is its
    mirror, so r(a, b) = r(b, a) holds exactly.
    """
    from panelkit.session import ship_package

    spark = df.sparkSession
    ship_package(spark)
    p = len(columns)
    z = df.select(F.array(*[F.coalesce(q(c).cast("double"), F.lit(float("nan"))) for c in columns]).alias("z"))
    parts = z.mapInPandas(_pair_partials(p), PAIR_SCHEMA)
    pooled = parts.groupBy("a", "b").agg(
        F.sum("n").alias("tot_n"),
        F.when(F.min("ma") == F.max("ma"), F.min("ma")).otherwise(F.sum(F.col("n") * F.col("ma")) / F.sum("n")).alias("pool_ma"),
        F.when(F.min("mb") == F.max("mb"), F.min("mb")).otherwise(F.sum(F.col("n") * F.col("mb")) / F.sum("n")).alias("pool_mb"))
    # One row per column pair: a size fixed by the column list.
    merged = parts.join(F.broadcast(pooled), ["a", "b"]).groupBy("a", "b").agg(
        F.first("tot_n").alias("pairs"),
        F.sum(F.col("m2a") + F.col("n") * (F.col("ma") - F.col("pool_ma")) ** 2).alias("sxx"),
        F.sum(F.col("m2b") + F.col("n") * (F.col("mb") - F.col("pool_mb")) ** 2).alias("syy"),
        F.sum(F.col("c") + F.col("n") * (F.col("ma") - F.col("pool_ma")) * (F.col("mb") - F.col("pool_mb"))).alias("sxy"))
    names = F.array(*[F.lit(c) for c in columns])
    r = F.when((F.col("pairs") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0), pearson_r(F.col("sxy"), F.col("sxx"), F.col("syy")))
    upper = merged.select(F.element_at(names, F.col("a") + 1).alias("a"), F.element_at(names, F.col("b") + 1).alias("b"),
                          F.col("pairs").alias("n"), r.alias("r"))
    both = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b", "n", "r"))).otherwise(
        F.array(F.struct("a", "b", "n", "r"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n", "r")))
    result = upper.select(F.inline(both))
    # Pairs with no complete row at all still get a row (n = 0, r NULL).
    grid = spark.createDataFrame([(a, b) for a in columns for b in columns], "a string, b string")
    return grid.join(result, ["a", "b"], "left").select("a", "b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r")


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, count, mean, stddev, min, max) per column; stddev is the sample deviation."""
    long = _unpivot(df, [], columns, name="column")
    x = F.col("x")
    return long.groupBy("column").agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min"), F.max(x).alias("max"),
    )


def missing_profile(df: DataFrame, key: str = "name") -> DataFrame:
    """(column, n, incomplete): non-NULL count per column, flagged when below the key's count."""
    counts = df.agg(*[F.count(q(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    key_idx = df.columns.index(key)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("n")) for i, c in enumerate(df.columns)])
    return counts.select(F.col(f"c{key_idx}").alias("_k"), F.inline(rows)).select(
        "column", "n", (F.col("n") < F.col("_k")).alias("incomplete"))
