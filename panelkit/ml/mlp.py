"""Dense ReLU network regressor trained data-parallel (federated averaging,
McMahan et al., 2017): each epoch every partition runs mini-batch Adam over its
own rows from the broadcast weights, and the driver averages weights and Adam
moments by row count. Inputs are standardised and the label is scaled with
training statistics; losses are reported as mean squared error in label units.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.hashing import unit_hash
from panelkit.ml.linear import centred_moments
from panelkit.ml.parallel import matrix, prepare, run_round
from panelkit.operators.rank import global_row_number
from panelkit.session import cut_lineage, ship_package


CHUNK = 10_000  # rows that losses are computed for at once


def _shapes(d: int, hidden: tuple[int, ...]) -> list[tuple[int, int]]:
    sizes = [d, *hidden, 1]
    return [(sizes[i], sizes[i + 1]) for i in range(len(sizes) - 1)]


def _unpack(p: np.ndarray, shapes):
    out, k = [], 0
    for a, b in shapes:
        w = p[k:k + a * b].reshape(a, b); k += a * b
        c = p[k:k + b]; k += b
        out.append((w, c))
    return out


def _forward(layers, x):
    acts = [x]
    h = x
    for i, (w, c) in enumerate(layers):
        h = h @ w + c
        if i < len(layers) - 1:
            h = np.maximum(h, 0.0)
        acts.append(h)
    return acts


def _grads(layers, acts, err, out):
    """Write the gradients of mean squared error to ``out``, formed like ``layers``; err = prediction - target, shape (m, 1)."""
    g = 2.0 * err / len(err)
    for i in range(len(layers) - 1, -1, -1):
        np.matmul(acts[i].T, g, out=out[i][0])
        g.sum(axis=0, out=out[i][1])
        if i:
            g = (g @ layers[i][0].T) * (acts[i] > 0)


def _train(x, y, shapes, w, m, v, t, lr, batch):
    """Mini-batch Adam over the rows in their order. Changes weights and moments in place and returns the step number."""
    b1, b2, eps = 0.9, 0.999, 1e-7
    g, step, root = np.empty_like(w), np.empty_like(w), np.empty_like(w)
    layers, slopes = _unpack(w, shapes), _unpack(g, shapes)
    for s in range(0, len(x), batch):
        acts = _forward(layers, x[s:s + batch])
        _grads(layers, acts, acts[-1] - y[s:s + batch], slopes)
        t += 1
        np.multiply(g, 1 - b1, out=step)
        m *= b1
        m += step
        np.multiply(g, 1 - b2, out=step)
        step *= g
        v *= b2
        v += step
        np.divide(v, 1 - b2 ** t, out=root)
        np.sqrt(root, out=root)
        root += eps
        np.divide(m, 1 - b1 ** t, out=step)
        step *= lr
        step /= root
        w -= step
    return t


class DenseRegressor:
    def __init__(self, hidden=(128, 64, 32), lr: float = 0.2, epochs: int = 50, batch: int = 10,
                 validation: float = 0.2, seed: int = 42, partitions: int = 8, scale_label: bool = True):
        self.hidden, self.lr, self.epochs, self.batch = tuple(hidden), lr, epochs, batch
        self.validation, self.seed, self.partitions, self.scale_label = validation, seed, partitions, scale_label

    def fit(self, frame: DataFrame, d: int, keys=("Entity", "Year")) -> "DenseRegressor":
        """Train on ``frame`` (its validation share held out); fills ``history`` per epoch."""
        key_cols = [F.col(k) for k in keys]
        n_rows = frame.count()
        ranked = global_row_number(frame.withColumn("_draw", unit_hash(self.seed + 1, *key_cols)),
                                   [F.col("_draw"), *key_cols, F.col("features"), F.col("label")], out="_rank", rows=n_rows)
        tagged = cut_lineage(ranked.withColumn("_order", unit_hash(self.seed, *key_cols)).withColumn(
            "_val", F.col("_rank") < round(self.validation * n_rows)).drop("_draw", "_rank"))
        train_only = tagged.where(~F.col("_val"))
        flat = train_only.select(*[F.col("features")[i].alias(f"f{i}") for i in range(d)], F.col("label"))
        n, mean, m2 = centred_moments(flat, [f"f{i}" for i in range(d)] + ["label"])
        std = np.sqrt(np.diag(m2) / max(n, 1))
        self.x_mean, self.x_std = mean[:d], np.where(std[:d] > 0, std[:d], 1.0)
        self.y_mean, self.y_std = (mean[d], std[d] if std[d] > 0 else 1.0) if self.scale_label else (0.0, 1.0)
        shapes = _shapes(d, self.hidden)
        rng = np.random.default_rng(self.seed)
        parts = []
        for a, b in shapes:
            limit = np.sqrt(6.0 / (a + b))
            parts += [rng.uniform(-limit, limit, size=(a, b)).ravel(), np.zeros(b)]
        w0 = np.concatenate(parts)
        size = w0.size
        state = np.concatenate([w0, np.zeros(size), np.zeros(size), [0.0]])  # weights, m, v, step
        xm, xs, ym, ys = self.x_mean, self.x_std, self.y_mean, self.y_std
        lr, batch = self.lr, self.batch

        def pack(batches):
            for rows in batches:
                if len(rows):
                    y = (rows["label"].to_numpy(dtype=float) - ym) / ys
                    yield pd.DataFrame({"x": [((matrix(rows) - xm) / xs).tobytes()], "y": [y.tobytes()], "val": [rows["_val"].to_numpy(dtype=bool).tobytes()]})

        data = prepare(tagged, n_rows, self.partitions, pack, "x binary, y binary, val binary")

        def local(rows, st, train=True):
            w, m, v, t = st[:size], st[size:2 * size], st[2 * size:3 * size], st[-1]
            x, y, val = (np.frombuffer(b"".join(rows[c]), kind) for c, kind in (("x", float), ("y", float), ("val", bool)))
            x, y = x.reshape(len(y), -1), y[:, None]
            stats, layers = np.zeros(4), _unpack(w, shapes)
            with np.errstate(all="ignore"):
                for s in range(0, len(x), CHUNK):
                    off = ((_forward(layers, x[s:s + CHUNK])[-1] - y[s:s + CHUNK])[:, 0] * ys) ** 2
                    held = val[s:s + CHUNK]
                    stats += [off[~held].sum(), (~held).sum(), off[held].sum(), held.sum()]
                if train:
                    t = _train(x[~val], y[~val], shapes, w, m, v, t, lr, batch)
            return int((~val).sum()) or 1, np.concatenate([w, m, v, [t]]), stats

        def evaluate(rows, st):
            _, _, stats = local(rows, st, train=False)
            return 1, st, stats

        def loss(stats):
            tr = stats[0] / stats[1] if stats[1] else float("nan")
            va = stats[2] / stats[3] if stats[3] else float("nan")
            return [x if np.isfinite(x) else float("inf") for x in (tr, va)]

        history = []
        for epoch in range(1, self.epochs + 1):
            _, state, stats = run_round(data, local, state)
            if epoch > 1:
                history.append((epoch - 1, *loss(stats)))
        _, _, stats = run_round(data, evaluate, state)
        history.append((self.epochs, *loss(stats)))
        data.unpersist()
        self.weights_ = state[:size]
        self.shapes_ = shapes
        self.history = history
        return self

    def predict(self, frame: DataFrame, out: str = "prediction") -> DataFrame:
        ship_package(frame.sparkSession)
        from pyspark.sql.functions import pandas_udf

        layers = _unpack(self.weights_, self.shapes_)
        xm, xs, ym, ys = self.x_mean, self.x_std, self.y_mean, self.y_std

        @pandas_udf("double")
        def score(features: pd.Series) -> pd.Series:
            if not len(features):
                return pd.Series([], dtype=float)
            x = (np.vstack([np.asarray(v, dtype=float) for v in features]) - xm) / xs
            with np.errstate(all="ignore"):
                pred = _forward(layers, x)[-1][:, 0] * ys + ym
            return pd.Series(pred)

        return frame.withColumn(out, score(F.col("features")))
