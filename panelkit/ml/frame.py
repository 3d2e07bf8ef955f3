"""Model frames: label plus an ordered feature vector per panel row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.encode import encode_first_seen, encode_frequency
from panelkit.operators.split import attach_side, split_exact, split_random


def assemble(df: DataFrame, keys: Sequence[str], label: str, feature_cols: Sequence[str]) -> DataFrame:
    """(keys..., label, features array<double>) in the given feature order."""
    return df.select(*[F.col(f"`{k}`") for k in keys], F.col(f"`{label}`").cast("double").alias("label"),
                     F.array(*[F.col(f"`{c}`").cast("double") for c in feature_cols]).alias("features"))


def with_entity_code(panel: DataFrame, entity: str = "Entity", how: str = "first_seen",
                     order_by: Sequence[str] = ("Entity", "Year"), out: str = "entity_code") -> DataFrame:
    """Attach an integer entity code (first appearance or falling frequency)."""
    if how == "first_seen":
        codes = encode_first_seen(panel, entity, list(order_by))
    elif how == "frequency":
        codes = encode_frequency(panel, entity).drop("rows")
    else:
        raise ValueError(how)
    return panel.join(codes.withColumnRenamed("code", out), entity, "inner")


def vectorized(frame: DataFrame, col: str = "features", out: str = "vec") -> DataFrame:
    """Add an MLlib vector column built from an array<double> column."""
    return frame.withColumn(out, array_to_vector(F.col(col)))


def split_frame(frame: DataFrame, keys: Sequence[str], how: str = "exact", test_fraction: float = 0.2,
                seed: int = 42) -> DataFrame:
    """Attach ``side`` (train/test) by unit; every row of a unit is on the same side."""
    sides = (split_exact if how == "exact" else split_random)(frame, keys, test_fraction, seed)
    return attach_side(frame, sides, keys)
