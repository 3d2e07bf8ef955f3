"""Feature preparation jobs: entity codes, unit splits and scaling of the panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators.encode import encode_first_seen, encode_frequency, encode_sorted
from panelkit.operators.scale import scale_long
from panelkit.operators.split import split_exact, split_random
from panelkit.plans.etl import TARGET, Inputs, build_health_econ_year
from panelkit.plans.panel import _panel

UNIT = ["name", "year"]


def encode_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    return encode_frequency(_panel(spark, root), "Entity")


def encode_first_seen_job(spark: SparkSession, root: str) -> DataFrame:
    return encode_first_seen(_panel(spark, root), "Entity", ["Entity", "Year"])


def encode_sorted_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    health = build_health_econ_year(i.indicators(), i.cleaned("disease_deaths"))
    return encode_sorted(health, ["name", "country_code"]).select("year", "name_code", "country_code_code")


def split_random_job(spark: SparkSession, root: str) -> DataFrame:
    return split_random(Inputs(spark, root).ml_features(), UNIT, 0.2, 42)


def split_exact_job(spark: SparkSession, root: str) -> DataFrame:
    return split_exact(Inputs(spark, root).ml_features(), UNIT, 0.2, 42)


def _scaled(spark: SparkSession, root: str, how: str) -> DataFrame:
    panel = Inputs(spark, root).ml_features()
    features = [c for c in panel.columns if c not in ("name", "year", TARGET)]
    return scale_long(panel, UNIT, features, how)


def scale_standard_job(spark: SparkSession, root: str) -> DataFrame:
    return _scaled(spark, root, "standard")


def scale_minmax_job(spark: SparkSession, root: str) -> DataFrame:
    return _scaled(spark, root, "minmax")
