"""Toxic documents, found by averaged subword embeddings and a softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import sample_rows

GRAMS = (3, 4, 5)
BUCKETS = 1 << 18
WIDTH = 64
DIMENSIONS = 8
EPOCHS = 24
RESELECT = 6
RATE = 0.5
MOST_ROWS = 6_000
MOST_BYTES = 20_000
CHUNK_BYTES = 2_000_000
_LETTER = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def subwords(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, valid) of the n-gram of each length that starts at each byte of lower-cased text.

    Everything that is no letter or digit counts as a space. An n-gram may start or end with a
    space, which marks the edge of a word, but has none inside.
    """
    data = np.frombuffer(joined, np.uint8)
    letter = _LETTER[data]
    data = np.where(letter, data, 32).astype(np.uint32)
    gaps = np.concatenate([[0], np.cumsum(~letter, dtype=np.int32)])
    buckets, valid = np.zeros((len(GRAMS), len(data)), np.int32), np.zeros((len(GRAMS), len(data)), bool)
    for row, n in enumerate(GRAMS):
        size = len(data) - n + 1
        if size <= 0:
            continue
        code = np.full(size, n, np.uint32)
        for i in range(n):
            code = (code ^ data[i:i + size]) * np.uint32(0x01000193)
        code ^= code >> np.uint32(15)
        buckets[row, :size] = code & np.uint32(BUCKETS - 1)
        valid[row, :size] = gaps[n - 1:n - 1 + size] == gaps[1:1 + size]
    return buckets, valid


@dataclass
class ToxicityModel:
    """``weights``: what a subword adds to the log odds of toxic text; ``bias``: those of an empty text."""

    weights: np.ndarray
    bias: float

    def best_passages(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Mean weight and start of the most toxic passage of WIDTH bytes in each text."""
        joined = b"  ".join(texts) + b"  "
        ends = np.cumsum([len(t) + 2 for t in texts]) - 2
        starts = np.concatenate([[0], ends[:-1] + 2])
        buckets, valid = subwords(joined)
        total = np.concatenate([[0], np.cumsum((self.weights[buckets] * valid).sum(axis=0, dtype=np.float64))])
        count = np.concatenate([[0], np.cumsum(valid.sum(axis=0))])
        where = np.arange(len(joined))
        stop = np.repeat(ends, np.diff(np.concatenate([starts, [len(joined)]])))
        until = np.minimum(where + WIDTH, np.maximum(stop, where))
        mean = (total[until] - total[:-1]) / np.maximum(count[until] - count[:-1], 1)
        mean[(where > np.maximum(stop - WIDTH, np.repeat(starts, np.diff(np.concatenate([starts, [len(joined)]])))))] = -np.inf
        best = np.maximum.reduceat(mean, starts)
        place = np.minimum.reduceat(np.where(mean == np.repeat(best, np.diff(np.concatenate([starts, [len(joined)]]))), where, len(joined)), starts)
        return best, place - starts

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is toxic: that of its most toxic passage."""
        return 1 / (1 + np.exp(-np.clip(self.best_passages(texts)[0] + self.bias, -500, 500)))


def fit(texts: list[bytes], toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train embeddings and softmax together on the most telling passage of each text.

    The first passages are those richest in subwords that more toxic than clean texts have;
    later ones are chosen by the model itself.
    """
    toxic = np.asarray(toxic).astype(int)
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 10.0 if toxic.any() else -10.0)
    seen = np.zeros((2, BUCKETS))
    for text, label in zip(texts, toxic):
        buckets, valid = subwords(text + b"  ")
        seen[label, np.unique(buckets[valid])] += 1
    n = np.bincount(toxic, minlength=2)
    model = ToxicityModel((np.log((seen[1] + 1) / (n[1] + 2)) - np.log((seen[0] + 1) / (n[0] + 2))).astype(np.float32), 0.0)
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    soft, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    sums = [np.full(x.shape, 1e-6) for x in (embed, soft, bias)]
    for epoch in range(EPOCHS):
        if epoch % RESELECT == 0:
            bags = []
            for i in range(0, len(texts), 200):
                for text, at in zip(texts[i:i + 200], model.best_passages(texts[i:i + 200])[1]):
                    buckets, valid = subwords(text[at:at + WIDTH] + b"  ")
                    bags.append(buckets[valid])
        order = rng.permutation(len(texts))
        for i in range(0, len(order), 64):
            batch = order[i:i + 64]
            size = np.array([len(bags[k]) for k in batch])
            ids, row = np.concatenate([bags[k] for k in batch]), np.repeat(np.arange(len(batch)), size)
            mean = np.stack([np.bincount(row, embed[ids, d], len(batch)) for d in range(DIMENSIONS)], axis=1) / np.maximum(size, 1)[:, None]
            out = mean @ soft + bias
            out = np.exp(out - out.max(axis=1, keepdims=True))
            error = (out / out.sum(axis=1, keepdims=True) - np.eye(2)[toxic[batch]]) / len(batch)
            used, place = np.unique(ids, return_inverse=True)
            each = (error @ soft.T / np.maximum(size, 1)[:, None])[row]
            steps = [np.stack([np.bincount(place, each[:, d], len(used)) for d in range(DIMENSIONS)], axis=1), mean.T @ error, error.sum(axis=0)]
            for values, total, step, at in zip((embed, soft, bias), sums, steps, (used, slice(None), slice(None))):
                total[at] += step ** 2
                values[at] -= RATE * step / np.sqrt(total[at])
        model = ToxicityModel((embed @ (soft[:, 1] - soft[:, 0])).astype(np.float32), float(bias[1] - bias[0]))
    return model


def train_toxicity(documents: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", row_id: str = "doc_id") -> ToxicityModel:
    """Fit on the texts of at most MOST_ROWS labelled documents, chosen by a hash of the id; texts over MOST_BYTES are not learned from.

    Labels are chosen before texts are looked up, so only chosen texts leave the documents. Null labels
    and texts are left out. If only one label occurs, every text gets it.
    """
    chosen = sample_rows(labels.where(F.col(toxic).isNotNull()).select(row_id, F.col(toxic).cast("int").alias("_toxic")), MOST_ROWS, row_id, "_toxic")
    rows = (documents.where(F.octet_length(text) <= MOST_BYTES).join(F.broadcast(chosen), row_id)  # at most MOST_ROWS labels
            .select(F.xxhash64(row_id).alias("_hash"), F.col(text).cast("binary").alias("_text"), "_toxic")
            .orderBy("_hash", "_text", "_toxic").limit(MOST_ROWS).collect())
    return fit([bytes(r[1]).lower() for r in rows], np.array([r[2] for r in rows], int))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add ``out``, from 0 to 1: the chance that a passage of the text is toxic.

    Null texts count as empty and get the score of a text without subwords. The whole text is
    read. All other columns are kept; a column already named ``out`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores, chunk, size = [], [], 0
        for value in texts:
            chunk.append(bytes(value).lower() if value is not None else b"")
            size += len(chunk[-1])
            if size > CHUNK_BYTES:
                scores.extend(shared.value.score(chunk))
                chunk, size = [], 0
        if chunk:
            scores.extend(shared.value.score(chunk))
        return pd.Series(scores, dtype="float64")

    return documents.withColumn(out, score(F.col(text).cast("binary")))
