"""Scores of texts by a probabilistic suffix tree of words, and by single words for comparison."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import stored
from panelkit.session import cut_lineage

LONGEST = 8  # words of a context
LEAST_COUNT = 16  # a context seen less often is no state
DIVERGENCE = 20.0
PRIOR = 8.0
FREQUENT = 1e-6  # of all words: more frequent ones are broadcast, at most a million
CHUNK_BYTES = 8_000_000
CHUNK_WORDS = 1_000_000
SIEVE_BITS, SIEVE_PARTS = 27, 8  # powers of two
END = b""


def tokens(text: bytes | None) -> list[bytes]:
    """Words of the lower-cased text, then one end."""
    return [*(text.lower().split() if text else []), END]


def _key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


class _Keys(dict):
    def __missing__(self, word):
        if len(self) > 1_000_000:
            self.clear()
        self[word] = key = _key(word)
        return key


def _as_keys(batches):
    """The keys of an end, which opens every text, and of its tokens."""
    keys = _Keys()
    for batch in batches:
        yield batch.drop(columns="text").assign(
            words=[np.fromiter(map(keys.__getitem__, [END, *tokens(text)]), np.uint64).tobytes() for text in batch["text"]])


def _joined(batches):
    """Some texts at a time: their rows, all their keys, and for each key its text and its place there."""
    for batch in batches:
        sizes = batch["words"].str.len().to_numpy(np.int64) // 8
        part = np.cumsum(sizes) // CHUNK_WORDS
        for _, rows in batch.groupby(part):
            n = rows["words"].str.len().to_numpy(np.int64) // 8
            of = np.repeat(np.arange(len(n)), n)
            yield rows, np.frombuffer(b"".join(rows["words"]), np.uint64), of, np.arange(len(of)) - (np.cumsum(n) - n)[of]


def _longer(runs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of the runs that end at each word, from those of the runs, one word shorter, that end before it."""
    out = np.zeros_like(words)
    mixed = (runs[:-1] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)) ^ words[1:]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    out[1:] = mixed ^ mixed >> np.uint64(32)
    return out


def _in_sieve(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - SIEVE_BITS)
    return (sieve[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def make_sieve(keys: DataFrame) -> np.ndarray | None:
    """Bits that are set for every one of ``keys`` (key), and for some others; None without keys.

    Its size is fixed. It only spares rows that a later join would drop.
    """
    width = SIEVE_BITS - SIEVE_PARTS

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << width, np.uint8)
        bits[rows["place"].to_numpy() & (1 << width) - 1] = 1
        return pd.DataFrame({"part": [rows["place"].iloc[0] >> width], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    parts = (keys.select(F.shiftrightunsigned("key", 64 - SIEVE_BITS).alias("place")).distinct()
             .groupBy(F.shiftright("place", width)).applyInPandas(fill, "part long, bits binary").collect())
    sieve = np.zeros((1 << SIEVE_PARTS, 1 << width - 3), np.uint8)
    for r in parts:
        sieve[r.part] = np.frombuffer(r.bits, np.uint8)
    return sieve.ravel() if parts else None


def _count_words(batches):
    for _, words, _, place in _joined(batches):
        keys, n = np.unique(words[place > 0], return_counts=True)
        yield pd.DataFrame({"key": keys.view(np.int64), "n": n})


def grow_tree(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Grow the tree from ``texts`` (words) and the counts and chances of single ``words`` (key, n, chance).

    A context of up to LONGEST words is a state if it occurs LEAST_COUNT times and its next words
    differ from what the states inside it expect by at least DIVERGENCE nats over all its occurrences. Its
    distribution is smoothed with theirs. Returns key and value: the log10 probability of a text is
    that of its single words plus the values of all runs of words in it. A run has a value as a
    state, for falling back from it, and as a state with its next word, for what that gains.
    """
    sc, known, values = texts.sparkSession.sparkContext, words, []
    for length in range(1, LONGEST + 1):
        found = make_sieve(known.where(F.col("n") >= LEAST_COUNT).select("key"))
        if found is None:
            break
        sieve = sc.broadcast(found)

        def runs(batches, length=length, sieve=sieve):
            for _, words, _, place in _joined(batches):
                shorter = words
                for _ in range(length - 1):
                    shorter = _longer(shorter, words)
                at = np.flatnonzero(place >= length)
                at = at[_in_sieve(sieve.value, shorter[at - 1])]
                keys, first, n = np.unique(_longer(shorter, words)[at], return_index=True, return_counts=True)
                yield pd.DataFrame({"context": shorter[at - 1][first].view(np.int64), "shorter": shorter[at][first].view(np.int64),
                                    "key": keys.view(np.int64), "n": n})

        seen = (texts.mapInPandas(runs, "context long, shorter long, key long, n long")
                .groupBy("context", "shorter", "key").agg(F.sum("n").alias("n")))
        seen = stored(seen.join(known.select(F.col("key").alias("shorter"), "chance"), "shorter").drop("shorter"))
        n, every, chance = F.col("n"), F.col("every"), F.col("chance")
        contexts = (seen.groupBy("context").agg(F.sum("n").alias("every"), F.sum(n * F.log(n / chance)).alias("nats"))
                    .where(every >= LEAST_COUNT).select("context", "every", (F.col("nats") - every * F.log(every) >= DIVERGENCE).alias("state")))
        contexts = stored(contexts)
        fall = F.log10(PRIOR / (every + PRIOR))
        own = (n + PRIOR * chance) / (every + PRIOR)
        known = stored(seen.join(contexts, "context").select(
            "key", "n", F.when(F.col("state"), own).otherwise(chance).alias("chance"),
            F.when(F.col("state"), F.log10(own / chance) - fall).alias("value")))
        values += [contexts.where("state").select(F.col("context").alias("key"), fall.alias("value")),
                   known.where("value is not null").select("key", "value")]
    out = words.where("false").select("key", F.col("chance").alias("value"))
    for more in values:
        out = out.union(more)
    return stored(out.groupBy("key").agg(F.sum("value").alias("value")))


def _valued_runs(documents: DataFrame, tree: DataFrame) -> DataFrame:
    """doc_id and gain: the sum of the tree's values over all runs of words in each document that has any."""
    found = make_sieve(tree)
    if found is None:
        return documents.select("doc_id", F.lit(0.0).alias("gain")).where("false")
    sieve = documents.sparkSession.sparkContext.broadcast(found)

    def runs(batches):
        for rows, words, of, place in _joined(_as_keys(batches)):
            ids, keys = rows["doc_id"].to_numpy(), words
            last = np.append(place[1:] == 0, True)
            for length in range(1, LONGEST + 2):
                at = np.flatnonzero(place >= length - 1 if length > 1 else ~last)
                at = at[_in_sieve(sieve.value, keys[at])]
                yield pd.DataFrame({"doc_id": ids[of[at]], "key": keys[at].view(np.int64)})
                keys = _longer(keys, words)

    return (documents.mapInPandas(runs, "doc_id long, key long").join(tree, "key")
            .groupBy("doc_id").agg(F.sum("value").alias("gain")))


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score documents (doc_id, text) by what the texts of ``training`` (text) are like.

    Tokens are words and one end for each text. Returns doc_id, n_tokens, n_known (tokens that the
    training texts have), train_tokens, base_score (log10 probability by single tokens, with half
    a count added to each) and score (log10 probability by the suffix tree, whose root has the chances of single tokens).
    Counts cover all training texts. Frequent words are broadcast; other words are joined with their
    counts, and runs of words with the tree, which is a table and grows with the texts. Null texts
    count as empty. Other columns are ignored.
    """
    sc = documents.sparkSession.sparkContext
    as_bytes = F.col("text").cast("binary").alias("text")
    texts = stored(training.select(as_bytes).mapInPandas(_as_keys, "words binary"))
    words = cut_lineage(texts.mapInPandas(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    n_all, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    below = n_all + 0.5 * (n_distinct + 1)
    tree = grow_tree(texts, words.withColumn("chance", (F.col("n") + 0.5) / below))
    head = words.where(F.col("n") >= FREQUENT * n_all).toPandas().sort_values("key")
    common = sc.broadcast(dict(zip(head["key"].to_numpy().view(np.uint64).tolist(), head["n"].tolist())))

    def score(batches):
        known, cache = common.value, {}

        def count_of(word):
            if len(cache) > 1_000_000:
                cache.clear()
            key = _key(word)
            value = cache[word] = (known.get(key, 0), key)
            return value

        def rows(ids, found):
            return pd.DataFrame({"doc_id": ids} | dict(zip(("n_tokens", "n_common", "common_score", "rare"), zip(*found))))

        ids, found, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = tokens(text)
                counted = [cache.get(w) or count_of(w) for w in own]
                n = np.array([c for c, _ in counted], float)
                ids.append(doc_id)
                found.append((len(own), int((n > 0).sum()), float(np.log10((n[n > 0] + 0.5) / below).sum()), [k - (k >> 63 << 64) for c, k in counted if not c]))
                size += len(text or b"")
                if size > CHUNK_BYTES:
                    yield rows(ids, found)
                    ids, found, size = [], [], 0
        if ids:
            yield rows(ids, found)

    scored = cut_lineage(documents.select("doc_id", as_bytes).mapInPandas(
        score, "doc_id long, n_tokens long, n_common long, common_score double, rare array<long>"))
    rare = (scored.select("doc_id", F.explode("rare").alias("key")).join(words, "key")
            .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10((F.col("n") + 0.5) / F.lit(0.5))).alias("more")))
    base = F.col("common_score") + F.size("rare") * F.log10(F.lit(0.5 / below)) + F.coalesce("more", F.lit(0.0))
    gains = _valued_runs(documents.select("doc_id", as_bytes), tree)
    return scored.join(rare, "doc_id", "left").join(gains, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + F.coalesce("gain", F.lit(0.0))).alias("score"))
