"""Constants spread over partitions, columns of very different size, and separate test rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelkit.ml.metrics import regression_metrics
from panelkit.operators.density import kde_grid
from panelkit.operators.scale import scale_long
from panelkit.operators.stats import corr_with_target


@pytest.fixture(scope="module")
def constant(spark):
    return spark.range(0, 700, 1, 7).select("id", F.lit(1234567.891).alias("c"), F.rand(1).alias("x"))


def test_constant_column_has_no_correlation(constant):
    rows = {r.feature: r for r in corr_with_target(constant, "x", ["c", "x"]).collect()}
    assert rows["c"].r is None and rows["c"].n == 700
    assert rows["x"].r == pytest.approx(1)


def test_constant_column_scales_to_zero(constant):
    assert {r.value for r in scale_long(constant, ["id"], ["c"]).collect()} == {0.0}


def test_constant_label_has_no_r2(constant):
    assert regression_metrics(constant, "c", "x").first().r2 is None


def test_constant_axis_has_no_density(constant):
    assert kde_grid(constant, "c", "x", gridsize=10).isEmpty()
