"""The hash tree against a plain one, on records made up for the tests."""

import pytest
from pyspark.sql import functions as F

from panelkit.llm.manifest import fold, leaf_hash, manifest
from tests.llm import plain


def _leaf(*values):
    return plain.sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.fixture(scope="module")
def records():
    """One source holds most rows; sizes of the others pass through every way a last run can end."""
    rows, at = [], 0
    for source, n in {None: 4, "": 1, "a": 2, "b": 3, "é": 10, "hot": 100, "z": 28}.items():
        for i in range(n):
            rows.append((at, source, None if i % 7 == 3 else "en", i, [None, "", "É\n", f"text {i}\n"][i % 4]))
            at += 1
    return rows + [(5, "a", "en", 1, "again"), (5, "a", "en", 1, "again")]


@pytest.mark.parametrize("height", [1, 2, 8])
def test_equals_a_plain_tree(spark, records, height):
    df = spark.createDataFrame(records, "doc_id long, source string, lang string, n_chars int, text string").repartition(7)
    got = manifest(df.withColumn("leaf", F.lit(1)).withColumn("tree", F.lit("x")), height=height).withColumn(
        "folded", fold(F.col("leaf"), F.col("before"), F.col("after"))).collect()

    sources = sorted({r[1] for r in records}, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = []
    for s in sources:
        leaves = sorted((r[0], _leaf(*r)) for r in records if r[1] == s)
        subtrees.append((leaves, *plain.hash_tree([x for _, x in leaves])))
    root, upper = plain.hash_tree([t[1] for t in subtrees])
    want = sorted((doc, leaf, subroot, root, [*way, *up]) for (leaves, subroot, ways), up in zip(subtrees, upper)
                  for (doc, leaf), way in zip(leaves, ways))
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, list(zip(r.before, r.after))) for r in got) == want
    assert {r.folded for r in got} == {root}


def test_one_and_no_record(spark):
    one = spark.createDataFrame([(1, None, None, None, None)], "doc_id long, source string, lang string, n_chars int, text string")
    row = manifest(one).first()
    assert row.leaf == row.subroot == row.root == _leaf(1, None, None, None, None) and row.before == row.after == []
    assert manifest(one.where("false")).count() == 0


def test_changed_record_fails(spark):
    rows = spark.createDataFrame([(i, "s", "en", 1, f"a\n{i}") for i in range(5)],
                                 "doc_id long, source string, lang string, n_chars int, text string")
    changed = leaf_hash(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], F.translate("text", "\n", ""))
    got = manifest(rows, changed=changed).select("root", fold(F.col("changed"), F.col("before"), F.col("after")).alias("folded"))
    assert got.where("root = folded").count() == 0
