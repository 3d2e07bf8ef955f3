"""Exact global ranking without funnelling all rows through one task.

A window ``row_number() OVER (ORDER BY ...)`` without a partition runs in a single
task. Instead rows are range-partitioned by the order keys (a distributed sort),
numbered within each range partition, and shifted by the row counts of all earlier
partitions. Only one count per partition reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ROWS_PER_RANGE = 1_000_000


def global_row_number(df: DataFrame, order: Sequence[Column | tuple[Column, bool]], out: str = "rank",
                      rows: int | None = None) -> DataFrame:
    """Add a 0-based position ``out`` following ``order`` (which should be a total order).

    ``order`` holds columns (ascending) or (column, ascending) pairs; NULLs sort first.
    The number of ranges follows the row count (about a million rows per range).
    """
    total = df.count() if rows is None else rows
    n_parts = max(1, math.ceil(total / ROWS_PER_RANGE))
    pairs = [o if isinstance(o, tuple) else (o, True) for o in order]
    sort_cols = [F.col(f"_o{i}").asc_nulls_first() if asc else F.col(f"_o{i}").desc_nulls_last()
                 for i, (_, asc) in enumerate(pairs)]
    staged = df.select("*", *[e.alias(f"_o{i}") for i, (e, _) in enumerate(pairs)])
    ranged = staged.repartitionByRange(n_parts, *sort_cols).withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy("_part").orderBy(*sort_cols)
    numbered = ranged.withColumn("_local", F.row_number().over(within) - 1)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, subset=["_off"])
    # One row per partition: a size bound fixed by the partition count.
    result = numbered.join(F.broadcast(offsets), "_part").withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
    return result.drop("_part", "_local", "_off", *[f"_o{i}" for i in range(len(order))])
