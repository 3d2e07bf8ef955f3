"""Declared schemas of the landed input tables, and how to read them.

Every input is read with its declared schema so no job pays for, or depends on,
schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "indicator_rows": _schema(
        ("dataset", StringType()), ("measure", StringType()), ("Entity", StringType()),
        ("Code", StringType()), ("Year", IntegerType()), ("value", DoubleType()),
    ),
    "monthly_temperature": _schema(
        ("Entity", StringType()), ("Code", StringType()), ("year", IntegerType()), ("Day", DateType()),
        ("temperature_2m", DoubleType()), ("temperature_2m_annual", DoubleType()),
    ),
    "disease_deaths": _schema(
        ("measure_name", StringType()), ("location_id", LongType()), ("location_name", StringType()),
        ("sex_name", StringType()), ("age_name", StringType()), ("cause_name", StringType()),
        ("metric_name", StringType()), ("year", IntegerType()), ("val", DoubleType()),
        ("upper", DoubleType()), ("lower", DoubleType()),
    ),
    "heritage_sites": _schema(("Country", StringType()), ("total_sites", IntegerType())),
    "population": _schema(("Location", StringType()), ("Population", LongType())),
    "stability": _schema(("Country", StringType()), ("score_2024", DoubleType())),
    "ranking_pages": _schema(
        ("page_id", LongType()), ("url", StringType()), ("fetched_at", TimestampType()), ("html", StringType()),
    ),
    "forecast_payloads": _schema(
        ("payload_id", LongType()), ("station_id", LongType()), ("fetched_at", TimestampType()),
        ("landed_at", TimestampType()), ("body", StringType()),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
