"""Byte strings that repeat across documents, found by sorting suffixes bucket by bucket."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import cut_lineage

LENGTH = 50
GRAM = 16
SPAN = LENGTH - GRAM + 1
PERIOD, COVER = 7, (0, 1, 3)  # any two places have a common step to places that are 0, 1 or 3 modulo 7
TAIL = LENGTH - PERIOD + 1
CHUNK_BYTES = 2_000_000
BUCKET = 20_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_at(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one number, first byte highest."""
    out = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        out = out[:-step] << np.uint64(8 * step) | out[step:]
    return out


def runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, start, count) of runs of neighbouring LENGTH-byte strings whose smallest GRAM-byte hash is the same.

    Equal strings have equal keys, so the keys deal suffixes into buckets that need no others.
    """
    first = words_at(data)
    n = len(data) - GRAM + 1
    low = (first[:n] * _MIX) ^ first[8:8 + n]
    low = (low ^ low >> np.uint64(29)) * _MIX
    low ^= low >> np.uint64(32)
    reach = 1
    while reach < SPAN:
        step = min(reach, SPAN - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    return low[starts], starts, np.diff(np.concatenate([starts, [len(low)]]))


def _ranks(keys: list[np.ndarray]) -> np.ndarray:
    """Equal rows get equal numbers, in sorted order (first key first)."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def smallest_owner(data: np.ndarray, places: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each suffix of ``data`` at ``places``: the smallest owner of a suffix with the same first LENGTH bytes.

    The places in the difference cover are ranked first, by their next TAIL bytes. Suffixes are
    then sorted by their first and last 8 bytes; what lies between is settled by the rank
    of a cover place up to PERIOD - 1 bytes on, which any two equal suffixes share.
    """
    word = words_at(data)
    inside = np.zeros(len(data) + PERIOD, bool)
    for step in range(PERIOD):
        inside[places + step] = True
    sample = np.flatnonzero(inside[:len(data) - TAIL + 1] & np.isin(np.arange(len(data) - TAIL + 1) % PERIOD, COVER))
    rank = np.zeros(len(data), np.int64)
    rank[sample] = _ranks([word[sample + i] for i in (*range(0, TAIL - 8, 8), TAIL - 8)])
    tied, smallest = _ranks([word[places], word[places + LENGTH - 8]]), owner.copy()
    for step in range(PERIOD):
        row = np.flatnonzero(np.isin((places + step) % PERIOD, COVER))
        if len(row):
            group = _ranks([tied[row], rank[places[row] + step]])
            low = np.full(group.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(low, group, owner[row])
            smallest[row] = np.minimum(smallest[row], low[group])
    return smallest


def _chunks(batches):
    """Documents of about CHUNK_BYTES at a time."""
    for rows in batches:
        size = np.cumsum([len(t) for t in rows["text"]])
        for _, part in rows.groupby(size // CHUNK_BYTES):
            yield part


def _codes(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket (high half) and short key (low half) of run keys. Two keys with one code only cost a comparison."""
    return ((keys >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)).view(np.int64)


def _keys(batches, buckets):
    """The short keys of each text, one row for each bucket and chunk: ``n`` keys for each of ``texts``.

    At most two texts of a chunk send a key to its bucket. The other texts with the key are known
    to share it, and their codes are dealt evenly.
    """
    turn = 0
    for rows in _chunks(batches):
        found = [np.unique(_codes(runs(np.frombuffer(t, np.uint8))[0], buckets)) for t in rows["text"]]
        out = pd.DataFrame({"code": np.concatenate(found), "text": np.repeat(rows["digest"].to_numpy(), [len(x) for x in found])})
        out = out.drop_duplicates()
        known = out.groupby("code").cumcount() > 1
        out["bucket"] = np.where(known, -1, out["code"].to_numpy() >> 32)
        packed = []
        for bucket, part in out.sort_values(["bucket", "text", "code"]).groupby("bucket"):
            texts, n = np.unique(part["text"].to_numpy(), return_counts=True)
            codes = part["code"].to_numpy()
            turn += 1
            packed.append((bucket if bucket >= 0 else (int(texts[0]) + turn) % buckets, bucket < 0, texts, n,
                           (codes if bucket < 0 else codes.astype(np.uint32)).tobytes()))
        yield pd.DataFrame(packed, columns=["bucket", "known", "texts", "n", "keys"])


def _shared(batches):
    """Each text with each of the codes that it shares with other texts."""
    texts, codes = {True: [], False: []}, {True: [np.zeros(0, np.int64)], False: [np.zeros(0, np.int64)]}
    for rows in batches:
        for bucket, known, ids, n, keys in rows.itertuples(index=False):
            codes[known].append(np.frombuffer(keys, np.int64) if known else np.frombuffer(keys, np.uint32).astype(np.int64) + (int(bucket) << 32))
            texts[known].append(np.repeat(ids, n))
    text, code = np.concatenate([codes[False][0], *texts[False]]), np.concatenate(codes[False])
    order = np.lexsort((text, code))
    text, code = text[order], code[order]
    starts = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])[:len(code)])
    size = np.diff(np.concatenate([starts, [len(code)]]))
    several = np.repeat(text[starts] != text[starts + size - 1], size)
    yield pd.DataFrame({"digest": np.concatenate([text[several], *texts[True]]), "key": np.concatenate([code[several], *codes[True]])})


def _cut(batches, buckets):
    """The bytes of each run that may repeat. Of equal runs in a chunk, only that of the smallest
    document is sent; the others are already known to repeat it."""
    for rows in _chunks(batches):
        out = []
        for doc_id, text, own in zip(rows["doc_id"], rows["text"], rows["keys"]):
            key, start, count = runs(np.frombuffer(text, np.uint8))
            wanted = np.isin(_codes(key, buckets), own)
            out.extend((k, doc_id, a, n, text[a:a + n + LENGTH - 1]) for k, a, n in zip(
                key[wanted].view(np.int64).tolist(), start[wanted].tolist(), count[wanted].tolist()))
        out = pd.DataFrame(out, columns=["bucket", "doc_id", "start", "count", "run"]).sort_values(["doc_id", "start"])
        known = out.groupby("run")["doc_id"].transform("first") < out["doc_id"]
        out.loc[known, "bucket"] = out.loc[known, "doc_id"]
        out.loc[known, "run"] = None
        yield out


def _sorted(batches):
    """Sort the suffixes of a partition, a bucket at a time, and return the spans that repeat a smaller document."""
    rows = [b for b in batches if len(b)]
    if not rows:
        return
    rows = pd.concat(rows)
    known = rows["run"].isna()
    yield pd.DataFrame({"doc_id": rows["doc_id"], "start": rows["start"], "end": rows["start"] + rows["count"] + LENGTH - 1})[known]
    rows = rows[~known]
    for _, bucket in rows.groupby(rows["bucket"].to_numpy() % (len(rows) // BUCKET + 1)):
        yield _sort_bucket(bucket)


def _sort_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of runs that repeat a smaller document; equal strings are in one bucket."""
    count = rows["count"].to_numpy()
    size = count + LENGTH - 1
    shift = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    owner = np.repeat(rows["doc_id"].to_numpy(), count)
    places = np.repeat(np.cumsum(size) - size, count) + shift
    hit = smallest_owner(np.frombuffer(b"".join(rows["run"]), np.uint8), places, owner) < owner
    opens = np.flatnonzero(hit & np.concatenate([[True], ~hit[:-1] | (shift[1:] == 0)]))
    closes = np.flatnonzero(hit & np.concatenate([~hit[1:] | (shift[1:] == 0), [True]]))
    start = np.repeat(rows["start"].to_numpy(), count) + shift
    return pd.DataFrame({"doc_id": owner[opens], "start": start[opens], "end": start[closes] + LENGTH})


def _remove(batches):
    for rows in batches:
        out = []
        for doc_id, text, first, spans in zip(rows["doc_id"], rows["text"], rows["first"], rows["spans"]):
            if first < doc_id and len(text) >= LENGTH:
                spans = [(0, len(text))]
            else:
                spans = sorted((s["start"], s["end"]) for s in spans) if spans is not None else []
            kept, at, n = [], 0, 0
            for i, (start, end) in enumerate(spans):
                if i == 0 or start > at:
                    kept.append(text[at:start])
                    n += 1
                at = max(at, end)
            kept = b"".join([*kept, text[at:]])
            out.append((doc_id, kept, len(text), len(text) - len(kept), n))
        yield pd.DataFrame(out, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Cut from documents (doc_id, text) what repeats a document with a smaller id.

    A byte goes if it is in a string of LENGTH bytes that also starts in a document with a
    smaller doc_id. Returns doc_id, kept (binary: the bytes that stay), n_bytes, n_removed and
    n_spans. Equal texts are compared once, and all but the first go whole. A first shuffle of
    hashes finds the runs of strings that several texts may share; only these are dealt into
    buckets, where their suffixes are sorted. Null texts are empty; short texts stay; rows with
    equal ids do not remove each other; other columns are ignored.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    named = cut_lineage(texts.select("doc_id", F.md5("text").alias("md5"), F.xxhash64("text").alias("digest")))
    first = named.groupBy("md5").agg(F.min("doc_id").alias("first"), F.first("digest").alias("digest"))
    shared = (texts.where(F.octet_length("text") >= LENGTH).select(F.xxhash64("text").alias("digest"), "text")
              .mapInPandas(lambda x: _keys(x, partitions), "bucket int, known boolean, texts array<long>, n array<int>, keys binary")
              .repartitionById(partitions, F.col("bucket"))
              .mapInPandas(_shared, "digest long, key long"))
    shared = cut_lineage(shared.groupBy("digest").agg(F.collect_list("key").alias("keys")).join(first, "digest").select("first", "keys"))
    spans = (texts.join(shared, F.col("doc_id") == F.col("first")).select("doc_id", "text", "keys")
             .mapInPandas(lambda x: _cut(x, partitions), "bucket long, doc_id long, start int, count int, run binary").repartition(partitions, "bucket")
             .mapInPandas(_sorted, "doc_id long, start int, end int"))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    marks = named.join(first.select("md5", "first"), "md5").select("doc_id", "first").join(spans, "doc_id", "left")
    return texts.join(marks, "doc_id").mapInPandas(_remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
