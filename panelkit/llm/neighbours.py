"""Approximate nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import sample_rows

SAMPLE = 8_000
TURNS = 30
REACH = 0.98
PARTS = 4
PART_BITS = 16
BLOCK = 16_384
QUERY_BLOCK = 16_384
_ONES = np.bitwise_count(np.arange(1 << PART_BITS, dtype=np.uint32))
_NEAR = np.argsort(_ONES, kind="stable")  # all differences of a part, fewest bits first
_WITHIN = np.searchsorted(_ONES[_NEAR], np.arange(PART_BITS + 2), side="left")


def learn_rotation(unit: np.ndarray, seed: int = 0) -> np.ndarray:
    """Rotate the principal directions so that signs lose least (iterative quantisation)."""
    bits = min(PARTS * PART_BITS, unit.shape[1])
    axes = np.linalg.eigh(unit.T @ unit)[1][:, ::-1][:, :bits]
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    flat = unit @ axes
    for _ in range(TURNS):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return axes @ turn


def encode(unit: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Binary codes as PARTS numbers of PART_BITS bits each."""
    bits = np.zeros((len(unit), PARTS * PART_BITS), bool)
    bits[:, :rotation.shape[1]] = unit @ rotation > 0
    return np.packbits(bits, axis=1).view(">u2").astype(np.int64)


def learn_radius(unit: np.ndarray, codes: np.ndarray, k: int) -> int:
    """The number of bits within which REACH of the sample's true neighbours lie."""
    asked = np.arange(0, len(unit), max(1, len(unit) // 500))
    close = unit[asked] @ unit.T
    close[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-close, axis=1)[:, :min(k, len(unit) - 1)]
    apart = _ONES[codes[asked][:, None] ^ codes[best]].sum(axis=2)
    return int(np.quantile(apart, REACH, method="higher")) if apart.size else 0


class CodeIndex:
    """One table for each part of the codes: the rows in the order of that part, and where each value starts."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(codes[:, p], kind="stable") for p in range(PARTS)]
        self.starts = [np.searchsorted(codes[r, p], np.arange((1 << PART_BITS) + 1)) for p, r in enumerate(self.rows)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in at most ``radius`` bits.

        If every part differed in more bits than its share, the whole would exceed the radius; so
        only values within the shares are looked up.
        """
        share, rest = divmod(radius, PARTS)
        hit = np.zeros(len(self.codes), bool)
        for p in range(PARTS):
            most = share if p <= rest else share - 1
            values = _NEAR[:_WITHIN[min(most, PART_BITS) + 1]] ^ code[p]
            low, n = self.starts[p][values], self.starts[p][values + 1] - self.starts[p][values]
            low, n = low[n > 0], n[n > 0]
            hit[self.rows[p][np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]] = True
        found = np.flatnonzero(hit)
        return found[_ONES[self.codes[found] ^ code].sum(axis=1) <= radius]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) nearest by cosine to each of ``queries``, found by code.

    Vectors of each length are searched by themselves. Rotation and radius are learned from SAMPLE rows; every row is indexed. Blocks of queries
    meet blocks of rows; in each block the radius grows until ``k`` rows are found or none
    is left, and candidates are ranked by the cosine of the original vectors. A query never
    finds its own id. Null and zero vectors and those with null or non-finite components take no part. Returns query_id, rank, vec_id, score, ties by vec_id.
    """
    spark = vectors.sparkSession
    whole = lambda rows: rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
    rows, asked = whole(vectors), whole(queries)
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy("length").collect()
    out = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double") if not lengths else None
    for r in lengths:
        alike = F.size("embedding") == r["length"]
        found = _nearest_alike(rows.where(alike), asked.where(alike), r["count"], k)
        out = out.union(found) if out else found
    return out


def _nearest_alike(rows: DataFrame, asked: DataFrame, n_rows: int, k: int) -> DataFrame:
    """``nearest`` for vectors of one length, none of them null or zero."""
    sample = np.array([r[0] for r in sample_rows(rows, SAMPLE, "vec_id").select("embedding").collect()])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    rotation = learn_rotation(sample)
    radius = learn_radius(sample, encode(sample, rotation), k)
    n_blocks, n_asked = n_rows // BLOCK + 1, asked.count() // QUERY_BLOCK + 1

    def search(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(other):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        ids, x, y = own["vec_id"].to_numpy(), np.stack(own["embedding"]), np.stack(other["embedding"])
        x_size, y_size = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
        index, out = CodeIndex(encode(x / x_size[:, None], rotation)), []
        for query, vector, size, code in zip(other["vec_id"], y, y_size, encode(y / y_size[:, None], rotation)):
            reach = radius
            while True:
                found = index.within(code, reach)
                found = found[ids[found] != query]
                if len(found) >= k or reach >= PARTS * PART_BITS:
                    break
                reach += PARTS
            score = (x[found] * vector).sum(axis=1) / (x_size[found] * size)  # row by row, so that equal vectors get equal scores
            best = np.lexsort((ids[found], -score))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found][best], "score": score[best]}))
        return pd.concat(out)

    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = (rows.select("*", block(n_blocks).alias("block"), every(n_asked).alias("asked")).groupBy("block", "asked")
             .cogroup(asked.select("*", block(n_asked).alias("asked"), every(n_blocks).alias("block")).groupBy("block", "asked"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score"))), 1, k)
    return (pairs.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "found"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", "found.score"))
