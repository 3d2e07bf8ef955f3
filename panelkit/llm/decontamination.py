"""Documents that repeat passages of a benchmark, found by a prefix-filtered join on word shingles."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import cut_lineage

WINDOW = 13
SHINGLE = 3
BLOCK_BYTES = 32_000_000
CHUNK_WORDS = 500_000
_word = re.compile(rb"[0-9a-z\x80-\xff]+")  # of lower-cased UTF-8; all non-ASCII characters belong to words
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes | None) -> list[bytes]:
    return _word.findall(text.lower()) if text else []


def shingle_keys(ids: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit key for every run of ``width`` word numbers; 0 where a word is unknown (-1)."""
    n = len(ids) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    key, known = np.full(n, width, np.uint64), np.ones(n, bool)
    for i in range(width):
        part = ids[i:i + n]
        known &= part >= 0
        key = (key ^ part.astype(np.uint64)) * _MIX
        key ^= key >> np.uint64(31)
    return np.where(known, key, np.uint64(0))


class Block:
    """Benchmark items that are joined at once: word numbers, and the windows' shingles."""

    def __init__(self, items: list[tuple[object, bytes]]):
        self.vocabulary: dict[bytes, int] = {}
        self.items = []
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words(text)]
            if ids:
                self.items.append((item_id, np.array(ids)))
        self.shortest = min((min(WINDOW, len(ids)) for _, ids in self.items), default=0)
        self.widths = sorted({min(SHINGLE, len(ids)) for _, ids in self.items})
        self.keys = np.unique(np.concatenate([np.zeros(0, np.uint64)] + [
            shingle_keys(ids, min(SHINGLE, len(ids))) for _, ids in self.items]))
        self.postings: dict[int, list[tuple[int, int]]] = {}

    def choose_prefixes(self, counts: dict[int, int]) -> None:
        """Keep, of each window, its rarest shingle: a document with the window must have it.

        Windows with a shingle that no document has are left out.
        """
        chosen = defaultdict(set)
        for n, (_, ids) in enumerate(self.items):
            width, size = min(SHINGLE, len(ids)), min(WINDOW, len(ids))
            keys = shingle_keys(ids, width).tolist()
            rank = [(counts.get(k, 0), i) for i, k in enumerate(keys)]
            for start in range(len(ids) - size + 1):
                count, i = min(rank[start:start + size - width + 1])
                if count:
                    chosen[keys[i]].add((n, i))
        self.postings = {k: sorted(v) for k, v in chosen.items()}
        self.keys = np.array(sorted(self.postings), np.uint64)

    def find(self, ids: np.ndarray):
        """(width, places, keys) of all of the block's shingles in a run of word numbers."""
        for width in self.widths:
            keys = shingle_keys(ids, width)
            at = np.flatnonzero(keys)
            if len(at) and len(self.keys):
                near = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
                at = at[self.keys[near] == keys[at]]
                yield width, at, keys[at]

    def candidates(self, ids: np.ndarray) -> np.ndarray:
        """Places of the words in runs of the block's shingles that are long enough for a window."""
        inside = np.zeros(len(ids), bool)
        for width, at, _ in self.find(ids):
            for i in range(width):
                inside[at + i] = True
        places = np.flatnonzero(inside)
        if not len(places):
            return places
        lengths = np.diff(np.concatenate([[0], np.flatnonzero(np.diff(places) != 1) + 1, [len(places)]]))
        return places[np.repeat(lengths >= self.shortest, lengths)]

    def matches(self, ids: np.ndarray, at: int, key: int):
        """(item, start, end) where item windows stand whole around a shingle."""
        for n, i in self.postings[key]:
            item = self.items[n][1]
            size, shift = min(WINDOW, len(item)), at - i
            first, last = max(0, i - size + 1, -shift), min(len(item), i + size, len(ids) - shift)
            if last - first < size:
                continue
            same = item[first:last] == ids[first + shift:last + shift]
            left, right = i - first, i - first
            while left > 0 and same[left - 1]:
                left -= 1
            while right < len(same) and same[right]:
                right += 1
            if right - left >= size:
                yield n, first + left + shift, first + right + shift


def _chunks(batches, vocabulary):
    """Documents of a few hundred thousand words at a time: ids, word numbers, and where each document ends."""
    for rows in batches:
        doc_ids, numbers, ends = [], [], []
        for doc_id, text in zip(rows["doc_id"], rows["text"]):
            numbers.extend([vocabulary.get(w, -1) for w in words(text)])
            numbers.append(-1)
            doc_ids.append(doc_id)
            ends.append(len(numbers))
            if len(numbers) > CHUNK_WORDS:
                yield doc_ids, np.array(numbers), np.array(ends)
                doc_ids, numbers, ends = [], [], []
        if doc_ids:
            yield doc_ids, np.array(numbers), np.array(ends)


def _joined(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidate words of many documents as one run, -1 wherever words do not adjoin: numbers, places, row numbers."""
    owner = np.repeat(np.arange(len(rows)), rows["places"].str.len().to_numpy(np.int64))
    if not len(owner):
        return owner, owner, owner
    places, numbers = (np.concatenate(rows[c].to_list()).astype(np.int64) for c in ("places", "numbers"))
    breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(owner) != 0)) + 1
    return tuple(np.insert(values, breaks, -1) for values in (numbers, places, owner))


def _blocks(benchmark: DataFrame):
    items, size = [], 0
    for row in benchmark.toLocalIterator():
        if row.text is not None:
            items.append((row.item_id, bytes(row.text)))
            size += len(row.text)
        if size > BLOCK_BYTES:
            yield Block(items)
            items, size = [], 0
    yield Block(items)


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Compare documents (doc_id, text) with a benchmark (item_id, text).

    A window is WINDOW consecutive words of an item, or a whole shorter item. Returns doc_id,
    n_words, n_hit (words inside an occurrence of a window) and items (ids of the items with
    occurring windows). The benchmark is broadcast in blocks of BLOCK_BYTES, so it may have any
    size. For each block, one pass over the texts keeps the runs of words that could hold a window.
    Over these, shingles are counted, each window's rarest one is joined, and all words of the
    window are compared. Null and empty texts have no words; items without words match nothing; rows
    with the same doc_id are judged as one document. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = []
    for block in _blocks(benchmark.select("item_id", F.col("text").cast("binary").alias("text"))):
        shared = spark.sparkContext.broadcast(block)

        def narrow(batches, shared=shared):
            own = shared.value
            for doc_ids, ids, ends in _chunks(batches, own.vocabulary):
                starts, places = np.concatenate([[0], ends[:-1]]), own.candidates(ids)
                cuts = np.searchsorted(places, ends[:-1])
                yield pd.DataFrame({
                    "doc_id": doc_ids, "n_words": ends - starts - 1,
                    "places": [p - start for p, start in zip(np.split(places, cuts), starts)],
                    "numbers": np.split(ids[places], cuts)})

        narrowed = cut_lineage(rows.mapInPandas(narrow, "doc_id long, n_words long, places array<int>, numbers array<int>"))

        def count(batches, shared=shared):
            own = shared.value
            total = np.zeros(len(own.keys), np.int64)
            for batch in batches:
                for _, _, keys in own.find(_joined(batch)[0]):
                    total += np.bincount(np.searchsorted(own.keys, keys), minlength=len(total))
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"key": own.keys[seen].view(np.int64), "n": total[seen]})

        counts = narrowed.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
        block.choose_prefixes(dict(zip(counts["key"].to_numpy().view(np.uint64).tolist(), counts["n"])))
        ready = spark.sparkContext.broadcast(block)

        def match(batches, shared=ready):
            own = shared.value
            for batch in batches:
                ids, places, owner = _joined(batch)
                spans, items = defaultdict(set), defaultdict(set)
                for _, at, keys in own.find(ids):
                    for place, key in zip(at.tolist(), keys.tolist()):
                        for n, a, b in own.matches(ids, place, key):
                            spans[owner[place]].add((int(places[a]), int(places[b - 1]) + 1))
                            items[owner[place]].add(own.items[n][0])
                yield batch[["doc_id", "n_words"]].assign(
                    spans=[[{"start": a, "end": b} for a, b in sorted(spans.get(d, ()))] for d in range(len(batch))],
                    items=[list(items.get(d, ())) for d in range(len(batch))])

        kind = benchmark.schema["item_id"].dataType.simpleString()
        found.append(narrowed.mapInPandas(match, f"doc_id long, n_words long, spans array<struct<start:int,end:int>>, items array<{kind}>"))
    union = found[0]
    for more in found[1:]:
        union = union.unionAll(more)
    merged = union.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")), lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["end"]))).alias("n"),
        F.greatest(s["end"], x["end"]).alias("end")))
    return merged.select("doc_id", "n_words", covered["n"].alias("n_hit"), "items")


def is_contaminated(n_words, n_hit):
    """A document is contaminated if at least one word in twenty repeats the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
