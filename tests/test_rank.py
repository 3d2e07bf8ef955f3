from pyspark.sql import functions as F

from panelkit.operators import rank


def test_row_numbers_over_several_ranges(spark, monkeypatch):
    """More ranges than shuffle partitions, with nulls and a column that sorts downwards."""
    monkeypatch.setattr(rank, "ROWS_PER_RANGE", 40)
    rows = [(None if i % 50 == 0 else i * 7919 % 101, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(6)
    got = rank.global_row_number(df, [F.col("a"), (F.col("b"), False)], out="at").orderBy("at").collect()
    assert [r["at"] for r in got] == list(range(1000))
    assert [(r["a"], r["b"]) for r in got] == sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, -r[1]))
