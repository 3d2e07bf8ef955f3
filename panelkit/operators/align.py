"""Alignment joins of indicator sources on entity and year.

All joins are plain equi-joins, so NULL keys never match. Joins in a fold share the
same key columns, so Spark hash-partitions the spine once and reuses that
partitioning for every following join; adaptive execution turns joins against
small sides into broadcast joins from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_left(spine: DataFrame, others: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left-join each of ``others`` to the spine on ``keys`` in order (one row per match)."""
    out = spine
    for other in others:
        out = out.join(other, on=list(keys), how="left")
    return out


def align_inner(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner-join tables on ``keys`` in order; rows with NULL keys drop out."""
    out = tables[0]
    for other in tables[1:]:
        out = out.join(other, on=list(keys), how="inner")
    return out


def merge_dimensions(a: DataFrame, b: DataFrame, a_key: str, b_key: str, out_key: str = "name") -> DataFrame:
    """Full outer join on a_key == b_key; ``out_key`` is b's key when present, else a's.

    Keeps keys found on either side; the two key columns are dropped.
    """
    joined = a.join(b, a[a_key] == b[b_key], "full_outer")
    rest = [a[f"`{c}`"] for c in a.columns if c != a_key] + [b[f"`{c}`"] for c in b.columns if c != b_key]
    return joined.select(F.coalesce(b[b_key], a[a_key]).alias(out_key), *rest)


def attach(panel: DataFrame, dim: DataFrame, keys: Sequence[str], required: bool = True) -> DataFrame:
    """Repeat static attributes of ``dim`` over the panel rows; inner when required, else left."""
    return panel.join(dim, on=list(keys), how="inner" if required else "left")
