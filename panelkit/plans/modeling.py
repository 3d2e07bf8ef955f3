"""Model jobs over the notebook panel.

The model frame is (Entity, Year, label, features) with the entity coded as a
number. Splits are by (Entity, Year) unit with seeded hashes, so every job sees the
same sides whatever the partitioning. Rows stay on executors: forests and boosting
run on MLlib; the linear, neighbour, kernel and network models aggregate
per-partition statistics or parameters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.ml.deep_forest import DeepForest
from panelkit.ml.forest import fit_and_score, gradient_boosting, random_forest, sweep
from panelkit.ml.frame import assemble, split_frame, vectorized, with_entity_code
from panelkit.ml.knn import knn_regression
from panelkit.ml.linear import fit_least_squares_array, predict_linear
from panelkit.ml.metrics import mape_band, regression_metrics
from panelkit.ml.mlp import DenseRegressor
from panelkit.ml.selection import forward_selection
from panelkit.ml.svr import RFFSVR
from panelkit.operators.split import assign_folds
from panelkit.plans.etl import TARGET, Inputs, build_tourism_year
from panelkit.plans.panel import PANEL_COLUMNS, _panel
from panelkit.session import cut_lineage, run_path
from panelkit.sources.html import SCORE_HEADERS
from panelkit.sources.landing import write_table

KEYS = ["Entity", "Year"]
PANEL_FEATURES = [c for c in PANEL_COLUMNS if c not in ("Entity", "Year", "Code", TARGET)]
FRAME_FEATURES = ["entity_code", "Year"] + PANEL_FEATURES
# The notebook's preset ten features.
PRESET_FEATURES = ["entity_code", "Year", "Population", "political_stability"] + SCORE_HEADERS


# ---------------------------------------------------------------- frames

def model_frame(spark: SparkSession, root: str, coding: str = "first_seen", features=None) -> DataFrame:
    panel = with_entity_code(_panel(spark, root), how=coding)
    frame = assemble(panel, KEYS, TARGET, features or FRAME_FEATURES)
    return write_table(frame, run_path(spark, f"model_frame_{coding}"))


def assemble_features_job(spark: SparkSession, root: str) -> DataFrame:
    """(Entity, Year, label, features): entity code, Year, then every other numeric panel column."""
    return model_frame(spark, root)


def _split(frame: DataFrame, how: str = "exact") -> DataFrame:
    return split_frame(frame, KEYS, how=how)


# ---------------------------------------------------------------- single models

def linear_regression_job(spark: SparkSession, root: str) -> DataFrame:
    frame = model_frame(spark, root)
    intercept, coef = fit_least_squares_array(frame, len(FRAME_FEATURES))
    rows = [(name, float(c)) for name, c in zip(FRAME_FEATURES, coef)] + [("intercept", float(intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def knn_regression_job(spark: SparkSession, root: str) -> DataFrame:
    return knn_regression(model_frame(spark, root), k=5)


def random_forest_job(spark: SparkSession, root: str) -> DataFrame:
    """Forest of 100 trees on the logarithm of arrivals, which did better than arrivals themselves in cross-validation on training rows."""
    return fit_and_score(random_forest(trees=100, depth=15, bins=75), _split(model_frame(spark, root)), log_label=True)


def gradient_boosting_job(spark: SparkSession, root: str) -> DataFrame:
    """Squared-loss boosting from the training mean: 100 stages of depth 3, learning rate 0.1."""
    return fit_and_score(gradient_boosting(stages=100, depth=3, learning_rate=0.1), _split(model_frame(spark, root)),
                         start_at_mean=True)


def _test_predictions(model, split: DataFrame) -> DataFrame:
    scored = model.predict(split.where(F.col("side") == "test"))
    return scored.select("Entity", "Year", F.col("label").alias("actual"), F.col("prediction").alias("predicted"))


def svr_job(spark: SparkSession, root: str) -> DataFrame:
    """Kernel SVR (C 1, epsilon 0.1, gamma 1/(d Var X)) on random Fourier features; test predictions."""
    split = _split(model_frame(spark, root)).persist()
    model = RFFSVR().fit(split.where(F.col("side") == "train"), len(FRAME_FEATURES))
    return _test_predictions(model, split)


def _network(spark: SparkSession, root: str, epochs: int = 50):
    split = _split(model_frame(spark, root)).persist()
    model = DenseRegressor(epochs=epochs).fit(split.where(F.col("side") == "train"), len(FRAME_FEATURES))
    return model, split


def mlp_regression_job(spark: SparkSession, root: str) -> DataFrame:
    model, split = _network(spark, root)
    return _test_predictions(model, split)


def loss_history_job(spark: SparkSession, root: str) -> DataFrame:
    model, _ = _network(spark, root)
    return spark.createDataFrame([(int(e), float(a), float(b)) for e, a, b in model.history],
                                 "epoch int, loss double, val_loss double")


# ---------------------------------------------------------------- selection and sweeps

def cross_validate_job(spark: SparkSession, root: str, folds: int = 5, trees: int = 100) -> DataFrame:
    """Five-fold R^2 of the forest (unlimited depth, all features per split) over the train units."""
    split = _split(model_frame(spark, root))
    train = split.where(F.col("side") == "train").drop("side")
    folded = vectorized(train.join(assign_folds(train, KEYS, folds), KEYS)).persist()
    rows = []
    for k in range(1, folds + 1):
        model = DeepForest(trees=trees, subset="all").fit(folded.where(F.col("fold") != k))
        m = regression_metrics(model.transform(folded.where(F.col("fold") == k))).first()
        rows.append((k, int(m["n"]), m["r2"]))
    folded.unpersist()
    return spark.createDataFrame(rows, "fold int, n_rows long, r2 double")


def forward_selection_job(spark: SparkSession, root: str, n_features: int = 10, folds: int = 5) -> DataFrame:
    """Ten features chosen one by one by the cross-validated R^2 of a 100-tree forest on the train rows, then a refit.

    The refit is fitted on the chosen features of all train rows and scored on the test rows.
    """
    split = cut_lineage(_split(model_frame(spark, root)))
    train = split.where(F.col("side") == "train").drop("side")
    chosen = forward_selection(train.join(assign_folds(train, KEYS, folds), KEYS), n_features)
    features = F.array(*[F.col("features")[f] for f in sorted(f for f, _ in chosen)])
    refit = fit_and_score(DeepForest(trees=100, subset="all"), split.withColumn("features", features))
    test_r2 = regression_metrics(refit, "actual", "predicted").first()["r2"]
    return spark.createDataFrame([(step, FRAME_FEATURES[f], r2, test_r2) for step, (f, r2) in enumerate(chosen, 1)],
                                 "step int, feature string, cv_r2 double, refit_test_r2 double")


def _sweep_job(spark: SparkSession, root: str, settings) -> DataFrame:
    frame = model_frame(spark, root)
    frames = {"random": _split(frame, "random"), "exact": _split(frame, "exact")}
    results = sweep(lambda max_bins, max_depth: DeepForest(trees=100, depth=max_depth, bins=max_bins),
                    settings, frames)
    rows = [(r["split"], r["max_bins"], r["max_depth"], r["mae"], r["mse"], r["r2"], r["mape"], r["relative_mae"])
            for r in results]
    return spark.createDataFrame(rows, "split string, max_bins int, max_depth int, mae double, mse double, "
                                       "r2 double, mape double, relative_mae double")


def param_sweep_bins_job(spark: SparkSession, root: str) -> DataFrame:
    return _sweep_job(spark, root, [{"max_bins": b, "max_depth": 30} for b in range(60, 126, 5)])


def param_sweep_depth_job(spark: SparkSession, root: str) -> DataFrame:
    return _sweep_job(spark, root, [{"max_bins": 75, "max_depth": d} for d in range(10, 31, 2)])


def compare_models_job(spark: SparkSession, root: str) -> DataFrame:
    """R^2, relative MAE and floored MAPE for eight model variants on one exact split."""
    from panelkit.ml.linear import centred_moments

    split = cut_lineage(_split(model_frame(spark, root)))
    d = len(FRAME_FEATURES)
    train = split.where(F.col("side") == "train")
    flat_train = train.select(*[F.col("features")[i].alias(f"f{i}") for i in range(d)])
    n, mean, m2 = centred_moments(flat_train, [f"f{i}" for i in range(d)])
    std = np.sqrt(np.diag(m2) / max(n, 1))
    mean_l, std_l = F.array(*[F.lit(float(x)) for x in mean]), F.array(*[F.lit(float(s) if s > 0 else 1.0) for s in std])
    scaled = split.withColumn("features", F.zip_with(F.col("features"), F.arrays_zip(mean_l, std_l),
                                                     lambda x, ms: (x - ms.getField("0")) / ms.getField("1")))
    results = []

    def record(name, is_scaled, scored):
        m = regression_metrics(scored, "actual", "predicted").first()
        results.append((name, is_scaled, m["r2"], m["relative_mae"], m["mape_abs"]))

    for is_scaled, data in ((False, split), (True, scaled)):
        tr, te = data.where(F.col("side") == "train"), data.where(F.col("side") == "test")
        intercept, coef = fit_least_squares_array(tr, d)
        record("linear_regression", is_scaled,
               predict_linear(te, intercept, coef).select(F.col("label").alias("actual"), F.col("prediction").alias("predicted")))
        record("knn_regression", is_scaled, knn_regression(tr, k=5, test=te))
        svr = RFFSVR().fit(tr, d)
        record("svr", is_scaled, _test_predictions(svr, data))
    record("random_forest", False, fit_and_score(random_forest(trees=100, depth=15, bins=75), split, log_label=True))
    record("gradient_boosting", False, fit_and_score(gradient_boosting(), split, start_at_mean=True))
    return spark.createDataFrame(results, "model string, scaled boolean, r2 double, relative_mae double, mape_abs double")


def _notebook_metrics(scored: DataFrame) -> DataFrame:
    m = regression_metrics(scored, "actual", "predicted")
    return m.select(F.col("n").alias("n_test"), "mae", "mse", "r2", "mape", "relative_mae")


def forest_notebook_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-coded entity, random 80/20 split, 100 trees of depth 15 with 75 bins; test metrics."""
    frame = model_frame(spark, root, coding="frequency", features=["entity_code"] + PANEL_FEATURES)
    return _notebook_metrics(fit_and_score(random_forest(trees=100, depth=15, bins=75), _split(frame, "random")))


def preset_feature_forest_job(spark: SparkSession, root: str) -> DataFrame:
    frame = model_frame(spark, root, coding="frequency", features=PRESET_FEATURES)
    return _notebook_metrics(fit_and_score(random_forest(trees=100, depth=15, bins=75), _split(frame, "exact")))


# ---------------------------------------------------------------- naive forecast metrics

def naive_pairs(tourism: DataFrame) -> DataFrame:
    """(name, year, actual, predicted): last year's arrivals as the forecast of this year's."""
    obs = tourism.where(F.col(TARGET).isNotNull()).select("name", "year", F.col(TARGET).alias("actual"))
    prev = obs.select("name", (F.col("year") + 1).alias("year"), F.col("actual").alias("predicted"))
    return obs.join(prev, ["name", "year"], "inner")


def regression_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    pairs = naive_pairs(build_tourism_year(Inputs(spark, root).indicators()))
    m = regression_metrics(pairs, "actual", "predicted")
    return m.select("n", "mae", "mse", "r2", "mape", "mape_abs", "relative_mae")


def mape_band_job(spark: SparkSession, root: str) -> DataFrame:
    pairs = naive_pairs(build_tourism_year(Inputs(spark, root).indicators()))
    per = regression_metrics(pairs, "actual", "predicted", ["name"])
    return per.select("name", "n", F.col("mape_abs").alias("mape"), mape_band(F.col("mape_abs")).alias("band"))
