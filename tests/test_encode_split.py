import math

from pyspark.sql import functions as F

from panelkit.operators.encode import encode_first_seen, encode_frequency, encode_sorted
from panelkit.operators.split import assign_folds, split_exact, split_random


def test_frequency_codes(spark):
    df = spark.createDataFrame([(v,) for v in "cbzza"], "Entity string")
    got = {r["Entity"]: r["code"] for r in encode_frequency(df, "Entity").collect()}
    assert got == {"z": 0, "a": 1, "b": 2, "c": 3}


def test_first_seen_and_sorted_codes(spark):
    df = spark.createDataFrame([("b", 2), ("a", 5), ("b", 1), ("é", 1), ("Z", 3)], "Entity string, Year int")
    got = {r["Entity"]: r["code"] for r in encode_first_seen(df, "Entity", ["Entity", "Year"]).collect()}
    assert got == {"Z": 0, "a": 1, "b": 2, "é": 3}
    s = spark.createDataFrame([("b",), (None,), ("a",)], "name string")
    coded = encode_sorted(s, ["name"]).collect()
    assert sorted((r["name"], r["name_code"]) for r in coded if r["name"]) == [("a", 0), ("b", 1)]
    assert [r["name_code"] for r in coded if r["name"] is None] == [-1]


def _sides(df):
    return {(r["name"], r["year"]): r["side"] for r in df.collect()}


def test_exact_split_count_and_partition_independence(spark):
    units = spark.createDataFrame([(f"e{i % 4}", 2000 + i) for i in range(11)], "name string, year int")
    a = _sides(split_exact(units, ["name", "year"], 0.2, 42))
    b = _sides(split_exact(units.repartition(5).union(units.limit(3)), ["name", "year"], 0.2, 42))
    assert sum(v == "test" for v in a.values()) == 3
    assert a == b


def test_random_split_stable_and_near_fraction(spark):
    units = spark.range(2000).select(F.concat(F.lit("e"), (F.col("id") % 50).cast("string")).alias("name"),
                                     (F.col("id") + 1900).cast("int").alias("year"))
    a = _sides(split_random(units, ["name", "year"]))
    b = _sides(split_random(units.repartition(7), ["name", "year"]))
    assert a == b
    u = len(a)
    tests = sum(v == "test" for v in a.values())
    assert abs(tests - 0.2 * u) <= 3 * math.sqrt(0.16 * u) + 1


def test_folds_cover_once_with_balanced_sizes(spark):
    units = spark.createDataFrame([(f"e{i}", i) for i in range(23)], "name string, year int")
    folds = assign_folds(units, ["name", "year"], 5).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in folds)
    assert sum(sizes) == 23 and sizes[-1] - sizes[0] <= 1 and len(sizes) == 5
