import math

from pyspark.sql import functions as F

from panelkit.functions.numeric import floored_ape, ratio, signed_ape
from panelkit.functions.text import apply_aliases, repair_latin1, strip_text, thousands


def test_strip_text_trims_whitespace_set_and_nulls_empty(spark):
    df = spark.createDataFrame([("  a\t",), ("\tb \r\n",), ("",), ("  ",), (None,), ("a  b",)], "s string")
    got = [r[0] for r in df.select(strip_text(F.col("s"))).collect()]
    assert got == ["a", "b", None, None, None, "a  b"]


def test_repair_latin1_only_fixes_mojibake(spark):
    rows = [("COâ\u0082\u0082",), ("CO₂",), ("Côte",), ("plain",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(repair_latin1(F.col("s"))).collect()]
    assert got == ["CO₂", "CO₂", "Côte", "plain", None]


def test_aliases_and_thousands(spark):
    df = spark.createDataFrame([("United States of America", 1234.5), ("Viet Nam", 1235.5), ("France", 0.4)],
                               "n string, x double")
    got = df.select(apply_aliases(F.col("n")), thousands(F.col("x"))).collect()
    assert [tuple(r) for r in got] == [("United States", "1,234"), ("Vietnam", "1,236"), ("France", "0")]


def test_ratio_and_percentage_errors_never_raise(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (6.0, 3.0)], "a double, b double")
    assert [r[0] for r in df.select(ratio(F.col("a"), F.col("b"))).collect()] == [None, None, 2.0]
    pairs = spark.createDataFrame([(0.0, 1.0), (-2.0, -1.0), (4.0, 2.0)], "y double, p double")
    signed = pairs.agg(F.avg(signed_ape(F.col("y"), F.col("p")))).first()[0]
    floored = pairs.agg(F.avg(floored_ape(F.col("y"), F.col("p")))).first()[0]
    assert signed == 0.0
    assert math.isfinite(floored) and floored > 1e14
