"""Regression quality metrics in one aggregate, and the MAPE grading bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.numeric import floored_ape, signed_ape

METRIC_COLUMNS = ["n", "mae", "mse", "r2", "mape", "mape_abs", "relative_mae"]


def metric_exprs(label: str = "label", prediction: str = "prediction") -> list[Column]:
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    sse = F.sum((y - p) * (y - p))
    sst = F.var_pop(y) * F.count(y)
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.avg((y - p) * (y - p)).alias("mse"),
        F.when(F.min(y) == F.max(y), F.lit(None).cast("double")).otherwise(F.lit(1.0) - F.try_divide(sse, sst)).alias("r2"),
        F.avg(signed_ape(y, p)).alias("mape"),
        F.avg(floored_ape(y, p)).alias("mape_abs"),
        F.try_divide(F.avg(F.abs(y - p)), F.avg(y)).alias("relative_mae"),
    ]


def regression_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction",
                       group_cols: Sequence[str] = ()) -> DataFrame:
    """n, mae, mse, r2, mape (signed divisor), mape_abs (floored divisor), relative_mae.

    r2 and relative_mae are NULL when undefined (constant label, zero mean label).
    """
    exprs = metric_exprs(label, prediction)
    if group_cols:
        return predictions.groupBy(*group_cols).agg(*exprs)
    return predictions.agg(*exprs)


def mape_band(mape: Column) -> Column:
    """below 0.10 very good; 0.10-0.20 good; above 0.20 up to 0.50 acceptable; above 0.50 failed."""
    return (F.when(mape < 0.10, "very good").when(mape <= 0.20, "good")
            .when(mape <= 0.50, "acceptable").otherwise("failed"))
