"""Tree ensembles on MLlib, fitted on a cached, vectorised frame."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.ml.frame import vectorized
from panelkit.ml.metrics import regression_metrics
from panelkit.session import ensure_checkpoint_dir

# MLlib's squared-error boosting fits trees to 2 * residual, so a learning rate r
# corresponds to stepSize r / 2.
SPARK_MAX_DEPTH = 30
ROWS_PER_PARTITION = 100_000


def random_forest(trees: int = 100, depth: int | None = 15, bins: int = 32, seed: int = 42,
                  subset: str = "auto") -> RandomForestRegressor:
    """Random forest; ``depth=None`` means as deep as MLlib allows (30).

    Each row's place in every tree is kept from one pass to the next, so deep trees are not walked again from the root
    for each group of nodes. The checkpoint folder keeps the lineage of these places short.
    """
    ensure_checkpoint_dir(SparkSession.active())
    return RandomForestRegressor(featuresCol="vec", labelCol="label", predictionCol="prediction",
                                 numTrees=trees, maxDepth=SPARK_MAX_DEPTH if depth is None else depth,
                                 maxBins=bins, seed=seed, impurity="variance", featureSubsetStrategy=subset,
                                 cacheNodeIds=True)


def gradient_boosting(stages: int = 100, depth: int = 3, learning_rate: float = 0.1, seed: int = 42,
                      bins: int = 75, subset: str = "sqrt") -> GBTRegressor:
    """Boosted trees. Trees that see a few features at each split did best in cross-validation on training rows."""
    return GBTRegressor(featuresCol="vec", labelCol="label", predictionCol="prediction", lossType="squared",
                        maxIter=stages, maxDepth=depth, stepSize=learning_rate / 2.0, seed=seed, maxBins=bins,
                        featureSubsetStrategy=subset)


def fit_and_score(estimator, frame: DataFrame, keys: Sequence[str] = ("Entity", "Year"),
                  start_at_mean: bool = False, log_label: bool = False) -> DataFrame:
    """Fit on side = train, return (keys..., actual, predicted) for side = test.

    ``start_at_mean`` boosts from the training-label mean (the usual initial model of
    gradient boosting): trees are fitted to labels minus that mean, which is added back.
    ``log_label`` fits to log(1 + label), for labels from 0 whose sizes differ by orders of magnitude.
    Rows are dealt to partitions by their keys and sorted there, so reruns draw the same samples.
    """
    ranges = frame.count() // ROWS_PER_PARTITION + 1
    data = vectorized(frame.repartition(ranges, *keys).sortWithinPartitions(*keys, "label", "features")).persist()
    train = data.where(F.col("side") == "train")
    label = F.log1p("label") if log_label else F.col("label")
    offset = float((train.agg(F.avg(label)).first()[0] if start_at_mean else 0.0) or 0.0)
    model = estimator.fit(train.withColumn("label", label - F.lit(offset)))
    predicted = F.col("prediction") + F.lit(offset)
    scored = model.transform(vectorized(frame.where(F.col("side") == "test")))
    data.unpersist()
    return scored.select(*[F.col(k) for k in keys], F.col("label").alias("actual"),
                         (F.expm1(predicted) if log_label else predicted).alias("predicted"))


def sweep(make_estimator, settings: Sequence[dict], frames: dict[str, DataFrame], parallelism: int = 4) -> DataFrame:
    """Fit one model per (split, setting) concurrently and return metrics per fit.

    ``frames`` maps a split name to a frame with a ``side`` column. Each result row
    holds split, the setting's parameters and the test metrics.
    """
    cached = {name: vectorized(f).persist() for name, f in frames.items()}
    jobs = [(name, s) for name in cached for s in settings]

    def run(job):
        name, setting = job
        data = cached[name]
        model = make_estimator(**setting).fit(data.where(F.col("side") == "train"))
        scored = model.transform(data.where(F.col("side") == "test"))
        row = regression_metrics(scored).first().asDict()
        return {"split": name, **setting, **row}

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, jobs))
    for f in cached.values():
        f.unpersist()
    return results
