"""Orderings and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_panel(df: DataFrame, keys: Sequence[str] = ("Entity", "Year")) -> DataFrame:
    """Sort by entity, then year (a distributed range sort)."""
    return df.orderBy(*[F.col(f"`{k}`") for k in keys])


def sort_by_measure(df: DataFrame, col: str, descending: bool = False) -> DataFrame:
    """Ascending with NULL first, or descending with NULL last."""
    c = F.col(f"`{col}`")
    return df.orderBy(c.desc_nulls_last() if descending else c.asc_nulls_first())


def preview(df: DataFrame, n: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows, after an optional sort (Spark plans this as a top-k, not a full sort)."""
    return (df.orderBy(*[F.col(f"`{c}`") for c in order]) if order else df).limit(n)
