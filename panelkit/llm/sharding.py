"""Shards of near-equal bytes by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import ROWS_PER_BUCKET, hash_bucket, running_total
from panelkit.session import cut_lineage

GROUPS_PER_TASK = 50_000
ROW_BYTES = 8


def difference(parts: np.ndarray) -> np.ndarray:
    """Merge partial partitions by differencing.

    ``parts`` has one row for each partial partition, with the sizes of its k bins. The two
    with the largest spread are merged, the largest bin of one with the smallest of the other,
    until one is left. Returns the final bin of every bin of every row.
    """
    n, k = parts.shape
    sums = [*parts.astype(np.int64)]
    heap = [(-int(s.max() - s.min()), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    merged = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        places = np.empty(k, np.int64)
        places[np.argsort(-sums[b], kind="stable")] = np.argsort(sums[a], kind="stable")
        total = sums[a].copy()
        total[places] += sums[b]
        sums[a], sums[b] = total, None
        merged.append((a, b, places))
        heapq.heappush(heap, (-int(total.max() - total.min()), a))
    final = np.tile(np.arange(k), (n, 1))
    for a, b, places in reversed(merged):
        final[b] = final[a][places]
    return final


def _bins(groups: pd.DataFrame, shards: int) -> pd.DataFrame:
    groups = groups.sort_values(["size", "key"], ascending=[False, True])
    parts = np.zeros((len(groups), shards), np.int64)
    parts[:, 0] = groups["size"]
    return pd.DataFrame({"key": groups["key"], "task": groups["task"], "size": groups["size"],
                         "bin": difference(parts)[:, 0]})


def shard(documents: DataFrame, shards: int, text: str = "text", row_id: str = "doc_id", order: str | None = None) -> DataFrame:
    """Put documents into ``shards`` parts of near-equal bytes; equal texts stay together.

    Adds ``size`` (UTF-8 bytes plus 8 for the row; null texts count 0 bytes), ``shard`` and
    ``slot``, the document's place in its shard from 0: by the column ``order``, which runs from 0
    to 1, or else by a hash of the id. Only ids, sizes, text hashes and the order are shuffled. Each task differences its own groups into one partial partition, and only these
    partial sums, one row for each task, are differenced on the driver. A group larger than a
    fair shard gets the emptiest place and the others even out around it. An empty table gives
    no rows. The columns must not include those added; others do not matter.
    """
    rows = cut_lineage(documents.select(
        F.col(row_id).alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"), (F.col(order) if order else F.lit(0.0)).alias("_order")))
    groups = rows.groupBy("key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    n_groups, n_rows = groups.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    tasks = n_groups // GROUPS_PER_TASK + 1
    binned = cut_lineage(groups.select("key", "size", F.pmod(F.hash("key"), F.lit(tasks)).alias("task"))
                         .groupBy("task").applyInPandas(lambda g: _bins(g, shards), "key long, task int, size long, bin int"))
    sums = binned.groupBy("task", "bin").agg(F.sum("size").alias("size")).toPandas()
    partial = sums.pivot_table(index="task", columns="bin", values="size", fill_value=0)
    partial = partial.reindex(columns=range(shards), fill_value=0)
    final = difference(partial.to_numpy()) if len(partial) else np.empty((0, shards), int)
    places = documents.sparkSession.createDataFrame(
        [(int(t), b, int(final[i, b])) for i, t in enumerate(partial.index) for b in range(shards)], "task int, bin int, shard int")
    placed = rows.join(binned.join(places, ["task", "bin"]).select("key", "shard"), "key").drop("key")
    bucket = F.floor(F.col("_order") * F.lit(n_rows // ROWS_PER_BUCKET + 1)) if order else hash_bucket(["doc_id"], n_rows)
    return running_total(placed, "shard", bucket, [F.col("_order"), F.xxhash64("doc_id"), F.col("doc_id")], F.lit(1), "slot").drop("_order")
