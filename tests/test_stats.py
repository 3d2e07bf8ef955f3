import numpy as np
from pyspark.sql import functions as F
import pandas as pd
import pytest

from panelkit.operators.scale import scale_long
from panelkit.operators.stats import corr_matrix, corr_with_target, describe_columns, missing_profile
from panelkit.plans import panel
from tests.compare import data_root


def _r(df, feature="x"):
    return {r["feature"]: (r["n"], r["r"]) for r in df.collect()}[feature]


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 7.0), (None, 50.0)], "x double, y double")
    n, r = _r(corr_with_target(df, "y", ["x"]))
    assert n == 3 and r == pytest.approx(0.993399, abs=1e-6)


def test_constant_or_single_row_gives_null(spark):
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0), (1.0, 7.0)], "x double, y double")
    assert _r(corr_with_target(const, "y", ["x"])) == (3, None)
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert _r(corr_with_target(one, "y", ["x"])) == (1, None)


def test_matrix_is_symmetric_with_unit_diagonal(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.normal(size=(40, 3)), columns=["a", "b", "c"])
    pdf.loc[::7, "b"] = None
    rows = corr_matrix(spark.createDataFrame(pdf), ["a", "b", "c"]).collect()
    got = {(r["a"], r["b"]): r["r"] for r in rows}
    assert len(got) == 9
    expected = pdf.corr()
    for (a, b), r in got.items():
        assert r == pytest.approx(got[(b, a)])
        assert r == pytest.approx(expected.loc[a, b], abs=1e-9)


def test_grouped_correlation_matches_pandas_on_panel(spark):
    data = panel._panel(spark, data_root("sf0.01"))
    feats = ["ny_gdp_pcap_pp_kd", "inflation_rate", "Population"]
    got = corr_with_target(data, panel.TARGET, feats, ["Year"]).collect()
    pdf = data.select("Year", panel.TARGET, *feats).toPandas()
    for r in got:
        group = pdf[pdf["Year"] == r["Year"]][[panel.TARGET, r["feature"]]].dropna()
        expected = group.corr().iloc[0, 1] if len(group) > 1 else float("nan")
        if r["r"] is None:
            assert np.isnan(expected) or group[r["feature"]].nunique() == 1
        else:
            assert r["r"] == pytest.approx(expected, abs=1e-9)


def test_describe_and_profile(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("b", 3.0, None), (None, None, 5.0)], "name string, x double, z double")
    d = {r["column"]: r for r in describe_columns(df, ["x", "z"]).collect()}
    assert d["x"]["count"] == 2 and d["x"]["mean"] == 2.0 and d["x"]["stddev"] == pytest.approx(np.sqrt(2))
    assert d["z"]["stddev"] is None and d["z"]["min"] == 5.0
    prof = {r["column"]: (r["n"], r["incomplete"]) for r in missing_profile(df, "name").collect()}
    assert prof == {"name": (2, False), "x": (2, False), "z": (1, True)}


def test_scalers(spark):
    df = spark.createDataFrame([("a", 1, 1.0, 5.0), ("b", 2, 3.0, 5.0), ("c", 3, None, 5.0)],
                               "name string, year int, x double, k double")
    std = {(r["name"], r["feature"]): r["value"] for r in scale_long(df, ["name", "year"], ["x", "k"]).collect()}
    assert std[("a", "x")] == -1.0 and std[("b", "x")] == 1.0 and std[("c", "x")] is None
    assert std[("a", "k")] == 0.0
    mm = {(r["name"], r["feature"]): r["value"] for r in scale_long(df, ["name", "year"], ["x", "k"], "minmax").collect()}
    assert mm[("a", "x")] == 0.0 and mm[("b", "x")] == 1.0 and mm[("b", "k")] == 0.0


def test_density_grid_matches_direct_sum(spark):
    from panelkit.operators.density import kde_grid

    rng = np.random.default_rng(2)
    pts = np.column_stack([rng.integers(0, 5, 30).astype(float), rng.normal(100, 20, 30)])
    pts[:, 1] += 10 * pts[:, 0]
    df = spark.createDataFrame(pd.DataFrame({"x": pts[:, 0], "y": pts[:, 1]})).repartition(3)
    grid = {(r["ix"], r["iy"]): r for r in kde_grid(df, "x", "y", gridsize=20).collect()}
    assert len(grid) == 400
    h = np.cov(pts.T) * 30 ** (-1 / 3)
    inv, det = np.linalg.inv(h), np.linalg.det(h)
    for key in [(0, 0), (10, 7), (19, 19), (5, 12)]:
        r = grid[key]
        d = np.array([r["gx"], r["gy"]]) - pts
        expected = np.mean(np.exp(-0.5 * np.einsum("ij,jk,ik->i", d, inv, d)) / (2 * np.pi * np.sqrt(det)))
        assert r["density"] == pytest.approx(expected, rel=1e-9, abs=1e-300)
    assert kde_grid(df.limit(2), "x", "y").count() == 0


def test_matrix_constant_and_empty_columns(spark):
    pdf = pd.DataFrame({"a": [0.1, 0.1, 0.1, 0.1, 0.1, 0.1], "b": [1.0, 2.0, None, 4.0, 8.0, 3.0],
                        "c": [None] * 6, "d": [2.0, 4.0, 7.0, None, 1.0, 5.0]})
    df = spark.createDataFrame(pdf, "a double, b double, c double, d double").repartition(3)
    got = {(r["a"], r["b"]): (r["n"], r["r"]) for r in corr_matrix(df, ["a", "b", "c", "d"]).collect()}
    assert len(got) == 16
    assert got[("a", "b")] == (5, None) and got[("a", "a")] == (6, None)
    assert got[("c", "d")] == (0, None)
    expected = pdf[["b", "d"]].dropna().corr().iloc[0, 1]
    assert got[("b", "d")][0] == 4 and got[("b", "d")][1] == pytest.approx(expected, abs=1e-12)


def test_panel_matrix_matches_pandas(spark):
    data = panel._panel(spark, data_root("sf0.01"))
    cols = panel.HEATMAP_COLUMNS
    got = {(r["a"], r["b"]): r["r"] for r in panel.corr_matrix(data, cols).collect()}
    expected = data.select(*[F.col(f"`{c}`") for c in cols]).toPandas().astype(float).corr()
    for (a, b), r in got.items():
        e = expected.loc[a, b]
        if r is None:
            assert np.isnan(e)
        else:
            assert r == pytest.approx(e, abs=1e-9)


def test_density_of_crowded_cells_is_within_its_error_bound(spark):
    from panelkit.operators.density import kde_grid

    rng = np.random.default_rng(8)
    x = rng.normal(size=20_000).round(1)
    y = 1e6 * (x + rng.normal(size=20_000) * 0.3)
    x[0], y[0] = 9.0, -4e6
    got = kde_grid(spark.createDataFrame(pd.DataFrame({"x": x, "y": y})), "x", "y", gridsize=12).toPandas()
    h = np.cov(x, y) * len(x) ** (-1 / 3)
    d = np.stack([got["gx"].to_numpy()[:, None] - x, got["gy"].to_numpy()[:, None] - y])
    exact = np.exp(-0.5 * np.einsum("ign,ij,jgn->gn", d, np.linalg.inv(h), d)).mean(1) / (2 * np.pi * np.sqrt(np.linalg.det(h)))
    off = np.abs(got["density"] - exact)
    assert len(got) == 144 and (off <= np.maximum(0.01 * exact, 1e-6 * exact.max())).all()
