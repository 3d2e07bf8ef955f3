"""Integer codes for entity names and other strings, ranked without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.rank import global_row_number


def encode_frequency(df: DataFrame, col: str) -> DataFrame:
    """(col, rows, code): code 0 for the most frequent value, ties in code point order."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    ranked = global_row_number(counts, [(F.col("rows"), False), F.col(col)], out="code")
    return ranked.select(col, "rows", F.col("code").cast("int").alias("code"))


def encode_first_seen(df: DataFrame, col: str, order_by: list[str]) -> DataFrame:
    """(col, code): codes in order of first appearance when rows are sorted by ``order_by``."""
    first = df.groupBy(col).agg(F.min(F.struct(*[F.col(f"`{c}`") for c in order_by])).alias("_first"))
    ranked = global_row_number(first, [F.col("_first"), F.col(col)], out="code")
    return ranked.select(col, F.col("code").cast("int").alias("code"))


def sorted_codes(df: DataFrame, col: str) -> DataFrame:
    """(value, code): 0-based rank of each distinct non-NULL value in code point order."""
    values = df.select(F.col(f"`{col}`").alias("value")).where(F.col("value").isNotNull()).distinct()
    return global_row_number(values, [F.col("value")], out="code").select(
        "value", F.col("code").cast("int").alias("code"))


def encode_sorted(df: DataFrame, columns: list[str], suffix: str = "_code") -> DataFrame:
    """Add ``<col><suffix>`` per column: rank of its sorted distinct values, -1 for NULL."""
    out = df
    for c in columns:
        codes = sorted_codes(df, c).withColumnRenamed("value", f"_v_{c}").withColumnRenamed("code", f"{c}{suffix}")
        out = out.join(codes, out[f"`{c}`"].eqNullSafe(codes[f"_v_{c}"]), "left").drop(f"_v_{c}")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(-1)))
    return out
