"""The two panels and what is derived from them, against SQL and pandas over the same tables."""

import numpy as np
import pandas as pd
import pytest

from panelkit.plans import etl, modeling, panel
from panelkit.plans.etl import TARGET
from tests.compare import data_root, sql_file


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_root(request.param)


@pytest.fixture(scope="module")
def views(spark, root, tmp_path_factory):
    """Common table expressions for the tables that the SQL files build on."""
    path = str(tmp_path_factory.mktemp("views") / "infrastructure")
    etl.infrastructure_job(spark, root).write.parquet(path)
    names = ["climate_year", "health_econ_year", "tourism_year", "cultural"]
    return f"WITH infrastructure AS (SELECT * FROM read_parquet('{path}/*.parquet')), " + ", ".join(f"{n} AS ({sql_file(n)})" for n in names)


@pytest.fixture(scope="module")
def strict(spark, root):
    return panel.strict_panel_job(spark, root).toPandas()


def test_entity_reports(spark, root, strict):
    groups = strict.groupby("Entity")
    assert {tuple(r) for r in panel.distinct_entities_job(spark, root).collect()} == {
        (e, g["Year"].nunique(), len(g)) for e, g in groups}
    means = groups[TARGET].mean()
    got = panel.top_destinations_job(spark, root).collect()
    assert [r.Entity for r in got] == sorted(means.index, key=lambda e: (-means[e], e))
    assert all(r.mean_arrivals == pytest.approx(means[r.Entity]) and r.mean_text == f"{round(r.mean_arrivals):,}" for r in got)
    entity = strict["Entity"].iloc[0]
    series = strict[strict["Entity"] == entity][["Year", TARGET, "intl_tourist_spending"]].drop_duplicates().sort_values("Year")
    assert [tuple(r) for r in panel.entity_series_job(spark, root, entity).collect()] == [tuple(r) for r in series.itertuples(index=False)]
    assert panel.entity_series_job(spark, root, "no such entity").count() == 0


def test_cohort_correlations(spark, root, strict):
    cohort = sorted(strict["Entity"].unique())[:2]
    got = {(r.entity, r.feature): (r.n, r.r) for r in panel.corr_by_entity_job(spark, root, cohort).collect()}
    assert {e for e, _ in got} == set(cohort) and len(got) == 2 * len(panel.ECONOMIC_FEATURES)
    for (entity, feature), (n, r) in got.items():
        own = strict[strict["Entity"] == entity]
        assert n == len(own)
        if own[feature].nunique() == 1 or own[TARGET].nunique() == 1:
            assert r is None
        else:
            assert r == pytest.approx(np.corrcoef(own[feature], own[TARGET])[0, 1], abs=1e-9)


def test_model_frame(spark, root, strict):
    codes = {e: i for i, e in enumerate(strict["Entity"].drop_duplicates())}
    numeric = [c for c in strict.columns if c not in ("Entity", "Code", "Year", TARGET)]
    want = [(r["Entity"], r["Year"], r[TARGET], (float(codes[r["Entity"]]), float(r["Year"]), *(float(r[c]) for c in numeric)))
            for r in strict.to_dict("records")]
    got = [(r.Entity, r.Year, r.label, tuple(r.features)) for r in modeling.assemble_features_job(spark, root).collect()]
    assert sorted(got) == sorted(want) and len(got[0][3]) == 23


def test_folds_and_sweeps_cover_their_rows(spark):
    """On a made-up frame: every training row is scored once across folds, and each setting is reported under each split."""
    from panelkit.ml.forest import random_forest, sweep
    from panelkit.operators.split import assign_folds

    rng = np.random.default_rng(0)
    rows = pd.DataFrame({"Entity": [f"e{i % 9}" for i in range(180)], "Year": [2000 + i // 18 for i in range(180)]})
    rows["label"] = rng.normal(size=9)[rows.index % 9] * 10 + rows["Year"] - 2000
    frame = spark.createDataFrame([(r.Entity, r.Year, float(r.label), [float(i % 9), float(r.Year)]) for i, r in enumerate(rows.itertuples())],
                                  "Entity string, Year int, label double, features array<double>")
    folds = {(r.Entity, r.Year): r.fold for r in assign_folds(frame, ["Entity", "Year"], 5).collect()}
    sizes = np.bincount(list(folds.values()), minlength=6)[1:]
    assert len(folds) == 90 and sizes.max() - sizes.min() <= 1
    split = modeling._split(frame)
    found = sweep(lambda depth: random_forest(trees=10, depth=depth, subset="all"), [{"depth": 1}, {"depth": 8}], {"exact": split})
    assert [(r["split"], r["depth"]) for r in found] == [("exact", 1), ("exact", 8)]
    assert found[1]["r2"] > 0.7 > found[0]["r2"] and found[0]["n"] == split.where("side = 'test'").count() == 36
