"""Cleaning: one projection that trims strings, nulls empty strings and NaN doubles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from panelkit.functions.numeric import nan_to_null
from panelkit.functions.text import repair_latin1, snake_header, strip_text


def clean_table(df: DataFrame) -> DataFrame:
    """Trim every string (spaces, tabs, CR, LF), empty -> NULL, NaN -> NULL.

    Rows are neither added, dropped nor merged; cleaning twice equals cleaning once.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            c = strip_text(c)
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Only NaN -> NULL in floating columns; strings untouched."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def repair_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Repair Latin-1 mojibake in the given string columns; other columns unchanged."""
    targets = set(columns)
    return df.select(*[
        (repair_latin1(F.col(f"`{c}`")) if c in targets else F.col(f"`{c}`")).alias(c) for c in df.columns
    ])


def rename_columns(df: DataFrame, mapping: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Rename by mapping; absent names are ignored unless ``strict``."""
    missing = [old for old in mapping if old not in df.columns]
    if strict and missing:
        raise ValueError(f"columns not found: {missing}")
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case headers with spaces as underscores; refuses two headers that collide."""
    new = [snake_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"header collision after renaming: {seen[n]!r} and {old!r} both become {n!r}")
        seen[n] = old
    return df.toDF(*new)


def require_columns(df: DataFrame, required: Iterable[str], table: str = "table") -> DataFrame:
    """Fail when a present required column holds NULL; absent required columns are ignored.

    The check is one aggregate over the table; the error names the table and column.
    """
    present = [c for c in required if c in df.columns]
    if not present:
        return df
    row = df.agg(*[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(c) for c in present]).first()
    bad = [c for c in present if row[c]]
    if bad:
        raise ValueError(f"{table}: required column {bad[0]!r} holds {row[bad[0]]} NULL value(s)")
    return df
