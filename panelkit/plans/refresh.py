"""Keeping a stored feature panel up to date with newer downloads, with a log of every value that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.stats import numeric_columns
from panelkit.plans.etl import Inputs, build_climate_year, build_health_econ_year, build_ml_features, build_tourism_year
from panelkit.session import run_path
from panelkit.sources.catalog import compare_tables, publish_folders, warehouse_scan
from panelkit.sources.landing import write_table

KEYS = ["name", "year"]
RELATIVE = 1e-9  # numbers that are closer than this don't differ


def features_of(inputs: Inputs, indicators: DataFrame) -> DataFrame:
    """The feature panel over another download of the indicator files; all other tables are those of ``inputs``."""
    return build_ml_features(build_climate_year(indicators, inputs.cleaned("monthly_temperature")),
                             build_health_econ_year(indicators, inputs.cleaned("disease_deaths")),
                             build_tourism_year(indicators), inputs.cultural())


def changed_values(old: DataFrame, new: DataFrame) -> DataFrame:
    """(name, year, column, old_value, new_value) for every measure that differs between two panels.

    If a name and year have several rows, the largest value counts. A value is NULL on the side that lacks it.
    Both panels are aggregated before they meet, in one shuffle.
    """
    columns = numeric_columns(new, exclude=KEYS)
    side = lambda df, is_new: df.select(*KEYS, F.lit(is_new).alias("_new"), *[F.col(c).cast("double").alias(c) for c in columns])
    both = side(old, False).unionByName(side(new, True)).groupBy(*KEYS).agg(*[
        F.max(F.when(F.col("_new") == is_new, F.col(c))).alias(f"{c}_{is_new}") for c in columns for is_new in (False, True)])
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}_False").alias("old_value"), F.col(f"{c}_True").alias("new_value"))
                       for c in columns])
    was, now = F.col("old_value"), F.col("new_value")
    close = F.abs(was - now) <= RELATIVE * F.greatest(F.abs(was), F.abs(now))
    return both.select(*KEYS, F.inline(values)).where(~F.coalesce((was == now) | close, was.isNull() & now.isNull()))


def refresh_panel(spark: SparkSession, panel: DataFrame, table: str = "feature_store", database: str = "panel") -> DataFrame:
    """Bring the catalog table up to date with ``panel`` and return the log of changed values.

    The log is written before the table is switched to its new rows, so a failure in between leaves the
    old panel, and the next refresh logs the same changes. A panel with the stored rows changes nothing.
    A table that does not exist yet counts as empty.
    """
    path = run_path(spark, "refreshed", table)
    new = write_table(panel, path)
    exists = spark.catalog.tableExists(f"`{database}`.`{table}`")
    old = warehouse_scan(spark, table, database) if exists else new.where("false")
    log = write_table(changed_values(old, new), run_path(spark, "refreshed", f"{table}_changes"))
    if exists:
        found = compare_tables(new, old).first()
        if not found["n_lost"] and not found["n_added"]:
            return log
    publish_folders(spark, {table: (path, new)}, database)
    return log
