"""A training order that mixes sources by weights which change over the run."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import SPACES, hash_bucket, running_total
from panelkit.session import cut_lineage

MOST_REPEATS = 3
STEPS = 200


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float = MOST_REPEATS) -> np.ndarray:
    """Share ``total`` by weight; a source stops at ``most`` times its size and the rest is shared again."""
    caps, out, open_ = most * sizes.astype(float), np.zeros(len(sizes)), np.ones(len(sizes), bool)
    left = float(total)
    while open_.any():
        share = left * weights / weights[open_].sum()
        over = open_ & (share > caps)
        if not over.any():
            out[open_] = share[open_]
            break
        out[over] = caps[over]
        left -= caps[over].sum()
        open_ &= ~over
    return out


def demand_curves(wanted: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    """Tokens each source has delivered at each of STEPS + 1 points of the run, from 0 to its target.

    A source's weight runs linearly from 1 - slope to 1 + slope. At every point the weights
    share one unit of training tokens, so curves are integrated and scaled to end at the target.
    """
    time = (np.arange(STEPS) + 0.5) / STEPS
    rate = wanted[:, None] * (1 + slopes[:, None] * (2 * time - 1))
    curve = np.concatenate([np.zeros((len(wanted), 1)), np.cumsum(rate / np.maximum(rate.sum(0), 1e-300), axis=1)], axis=1)
    return curve * (wanted / np.maximum(curve[:, -1], 1e-300))[:, None]


def mix(documents: DataFrame, weights=(5, 2, 1), slopes=(0.5, 0.0, -0.5), text: str = "text", source: str = "source",
        row_id: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Choose how often each document is trained on, and when.

    The sources, by code point with null last, take ``weights`` and ``slopes`` in turn. Together
    they deliver as many words as the corpus has. Returns two tables: the documents with
    ``size`` (words; null text: 0), ``source_size``, ``target`` and ``copies``; and the schedule,
    one row for each copy, with its ``position`` from 0 to 1. The documents of a source line up
    by a hash of their ids; a copy is taken if its middle comes before the target, and its position is
    where the source's cumulative demand reaches that start. Only ids and counts are shuffled, and only one total for each source comes to
    the driver. An empty table gives two empty tables.
    """
    spark = documents.sparkSession
    rows = cut_lineage(documents.select(
        F.col(row_id).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(SPACES)), F.lit(0)).cast("long").alias("size")))
    found = rows.groupBy("source").agg(F.sum("size"), F.count(F.lit(1))).collect()
    found.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sizes = np.array([r[1] for r in found], dtype=np.int64)
    each = lambda values: np.array([values[i % len(values)] for i in range(len(found))], dtype=float)
    wanted = targets(sizes, each(weights), float(sizes.sum()))
    curves = demand_curves(wanted, each(slopes))
    plan = spark.createDataFrame([(r[0], int(s), float(t)) for r, s, t in zip(found, sizes, wanted)],
                                 "of string, source_size long, target double")
    lined = running_total(rows, "source", hash_bucket(["doc_id"], sum(r[2] for r in found)),
                          [F.xxhash64("doc_id"), F.col("doc_id")], F.col("size"), "start")
    start = F.col("start")
    copies = sum(F.when(start + F.col("size") / 2 + e * F.col("source_size") < F.col("target"), 1).otherwise(0) for e in range(MOST_REPEATS))
    chosen = cut_lineage(lined.join(plan, F.col("source").eqNullSafe(F.col("of")))
                         .withColumn("copies", copies).drop("of"))
    curve_of = {r[0]: c for r, c in zip(found, curves)}

    def place(batches):
        for rows in batches:
            position = np.empty(len(rows))
            for name, part in rows.groupby("source", dropna=False).indices.items():
                curve = curve_of[name if isinstance(name, str) else None]
                position[part] = np.interp(rows["at"].to_numpy()[part], curve, np.linspace(0, 1, STEPS + 1))
            yield rows[["doc_id", "source", "copy"]].assign(position=position)

    schedule = (chosen.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
                .select("doc_id", "source", "copy", (start + F.col("copy") * F.col("source_size")).cast("double").alias("at"))
                .mapInPandas(place, "doc_id long, source string, copy int, position double"))
    return chosen.drop("start"), schedule


def in_training_order(documents: DataFrame, schedule: DataFrame, row_id: str = "doc_id") -> DataFrame:
    """One row of ``documents`` for each copy in ``schedule``, with its ``position``, sorted by it."""
    places = schedule.select(F.col("doc_id").alias(row_id), "position")
    return documents.join(places, row_id).orderBy("position", row_id).select(*documents.columns, "position")
