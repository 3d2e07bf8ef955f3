import numpy as np
import pandas as pd
import pytest
from panelkit.ml.metrics import regression_metrics


def test_metrics_definitions(spark):
    df = spark.createDataFrame([(0.0, 1.0), (-2.0, -1.0), (4.0, 2.0)], "label double, prediction double")
    m = regression_metrics(df).first()
    assert m["n"] == 3 and m["mae"] == pytest.approx(4 / 3) and m["mse"] == pytest.approx(2.0)
    assert m["mape"] == 0.0 and np.isfinite(m["mape_abs"])
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "label double, prediction double")
    assert regression_metrics(const).first()["r2"] is None
