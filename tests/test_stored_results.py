"""Source files, published sets of tables, copies in other formats and versions of stored results, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from panelkit.sources.landing import infer_types, unique_headers, write_csv, write_table


def test_headers():
    assert unique_headers(["a", "b", "a", "a", None]) == ["a", "b", "a.1", "a.2", "_c4"]


def test_types(spark):
    text = spark.createDataFrame([(" 1", "1", "01", None, "x", "."), ("-2", "1e3", "2", None, "1", "5"), ("", None, "3", None, "2", "6")],
                                 "a string, b string, c string, d string, e string, f string")
    assert [t for _, t in infer_types(text).dtypes] == ["bigint", "double", "string", "string", "string", "string"]
    assert [tuple(r)[:2] for r in infer_types(text).collect()] == [(1, 1.0), (-2, 1000.0), (None, None)]


def _folder(spark, rows, schema, path):
    return str(path), write_table(spark.createDataFrame(rows, schema), str(path))
