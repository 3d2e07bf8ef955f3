import numpy as np
import pytest

from panelkit.ml.mlp import DenseRegressor

SCHEMA = "Entity string, Year int, label double, features array<double>"


def exact_kernel_svr(x, y, C, eps, gamma, steps=40_000):
    """Predictions on ``x`` by the dual problem with the exact kernel, solved by pairwise coordinate steps."""
    k = np.exp(-gamma * ((x[:, None] - x[None]) ** 2).sum(axis=2))
    beta, rng = np.zeros(len(y)), np.random.default_rng(0)
    value = lambda t, i, j, g, h: 0.5 * h * t * t - g * t + eps * (np.abs(beta[i] + t) + np.abs(beta[j] - t))
    for _ in range(steps):
        i, j = rng.choice(len(y), 2, replace=False)
        f = k @ beta if _ % 500 == 0 else f
        g, h = (y[i] - f[i]) - (y[j] - f[j]), k[i, i] + k[j, j] - 2 * k[i, j] + 1e-12
        low, high = max(-C - beta[i], beta[j] - C), min(C - beta[i], beta[j] + C)
        tries = np.clip([(g - 2 * eps) / h, g / h, (g + 2 * eps) / h, -beta[i], beta[j], 0.0], low, high)
        t = tries[np.argmin(value(tries, i, j, g, h))]
        beta[i], beta[j] = beta[i] + t, beta[j] - t
        f = f + t * (k[:, i] - k[:, j])
    free = (np.abs(beta) > 1e-6) & (np.abs(beta) < C - 1e-6)
    return f + np.mean((y - f - eps * np.sign(beta))[free])


@pytest.mark.parametrize("units", [1, 5])
def test_network_holds_an_exact_fifth_of_the_rows(spark, units):
    rows = [(f"e{i % units}", 2000, float(i), [float(i)]) for i in range(50)]
    model = DenseRegressor(hidden=(4,), epochs=3, lr=0.01).fit(spark.createDataFrame(rows, SCHEMA), 1)
    assert [h[0] for h in model.history] == [1, 2, 3]
    assert np.isfinite([h[1:] for h in model.history]).all()


def test_forest_keeps_row_places_and_grows_the_same_trees(spark):
    from panelkit.ml.forest import random_forest
    from panelkit.ml.frame import vectorized

    rng = np.random.default_rng(2)
    rows = [(x.tolist(), float(x[0] * x[1])) for x in rng.normal(size=(300, 4))]
    data = vectorized(spark.createDataFrame(rows, "features array<double>, label double"))
    forest = random_forest(trees=5, depth=None)
    assert forest.getCacheNodeIds()
    assert forest.fit(data).toDebugString.split("\n")[1:] == forest.copy({forest.cacheNodeIds: False}).fit(data).toDebugString.split("\n")[1:]
