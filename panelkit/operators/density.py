"""Two-dimensional Gaussian kernel density on a fixed grid.

Bandwidth follows Scott's rule: kernel covariance H = sample covariance * n^(-1/3).
The grid spans three kernel deviations past the data on each axis. Moments come
from one aggregate. Rows are first gathered into small cells, so a row costs the same
whatever the grid; each partition then adds the kernels of its cells to a partial grid
(NumPy, in Arrow batches), and the partial grids are summed per grid point.

A cell stands for its rows at their mean. In units of the kernel's deviation, a cell of side s
keeps its rows within s * sqrt(2) of their mean, and at distance z that changes their summed kernels by at most
cosh(sqrt(2) * s * z) - 1: with CELL, below 1% out to z = 7, where a kernel has sunk to 2e-11 of its peak.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import ship_package

GRID_SCHEMA = "ix int, iy int, part double"
CELL = 0.014  # side of a cell in kernel deviations


def kde_grid(df: DataFrame, x: str, y: str, gridsize: int = 200, cut: float = 3.0) -> DataFrame:
    """(ix, iy, gx, gy, density); empty when fewer than 3 complete rows or H is singular."""
    spark = df.sparkSession
    ship_package(spark)
    pts = df.select(F.col(f"`{x}`").cast("double").alias("x"), F.col(f"`{y}`").cast("double").alias("y")).dropna()
    m = pts.agg(F.count(F.lit(1)).alias("n"), F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"),
                F.covar_samp("x", "y").alias("cxy"), F.min("x").alias("x0"), F.max("x").alias("x1"),
                F.min("y").alias("y0"), F.max("y").alias("y1")).first()
    empty = spark.createDataFrame([], "ix int, iy int, gx double, gy double, density double")
    n = m["n"]
    if n < 3:
        return empty
    h = np.array([[m["vx"], m["cxy"]], [m["cxy"], m["vy"]]]) * n ** (-1.0 / 3.0)
    det = float(np.linalg.det(h))
    constant = m["x0"] == m["x1"] or m["y0"] == m["y1"]
    if constant or not np.isfinite(det) or det <= 1e-12 * h[0, 0] * h[1, 1]:
        return empty
    sx, sy = np.sqrt(h[0, 0]), np.sqrt(h[1, 1])
    gx = np.linspace(m["x0"] - cut * sx, m["x1"] + cut * sx, gridsize)
    gy = np.linspace(m["y0"] - cut * sy, m["y1"] + cut * sy, gridsize)
    inv = np.linalg.inv(h)
    norm = 1.0 / (2.0 * np.pi * np.sqrt(det) * n)
    # Along these two directions the kernel is round, with deviation 1.
    across = (F.col("x") - m["x0"]) / float(sx)
    along = ((F.col("y") - m["y0"]) - (F.col("x") - m["x0"]) * float(h[0, 1] / h[0, 0])) / float(np.sqrt(det / h[0, 0]))
    cells = (pts.groupBy(F.floor(across / CELL).alias("i"), F.floor(along / CELL).alias("j"))
             .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count(F.lit(1)).alias("n")).select("x", "y", "n"))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((gridsize, gridsize))
        seen = False
        for batch in batches:
            if batch.empty:
                continue
            seen = True
            px, py, rows = (batch[c].to_numpy(float) for c in ("x", "y", "n"))
            for s in range(0, len(px), 64):
                dx = gx[None, :, None] - px[s:s + 64, None, None]
                dy = gy[None, None, :] - py[s:s + 64, None, None]
                q = inv[0, 0] * dx * dx + 2.0 * inv[0, 1] * dx * dy + inv[1, 1] * dy * dy
                acc += np.tensordot(rows[s:s + 64], np.exp(-0.5 * q), 1)
        if seen:
            ix, iy = np.meshgrid(np.arange(gridsize), np.arange(gridsize), indexing="ij")
            yield pd.DataFrame({"ix": ix.ravel().astype("int32"), "iy": iy.ravel().astype("int32"),
                                "part": (acc * norm).ravel()})

    summed = cells.mapInPandas(partial, GRID_SCHEMA).groupBy("ix", "iy").agg(F.sum("part").alias("density"))
    lo_x, step_x = float(gx[0]), float(gx[1] - gx[0])
    lo_y, step_y = float(gy[0]), float(gy[1] - gy[0])
    return summed.select("ix", "iy", (F.lit(lo_x) + F.col("ix") * F.lit(step_x)).alias("gx"),
                         (F.lit(lo_y) + F.col("iy") * F.lit(step_y)).alias("gy"), "density")
