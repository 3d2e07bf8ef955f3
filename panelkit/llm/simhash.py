"""Near-duplicates by SimHash fingerprints, compared in a self-join of their binary trie."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.session import cut_lineage

SHINGLE = 3
MOST_BITS = 2
SEED = 42
PER_SUBTREE = 5_000
COMPARED_AT_ONCE = 16


def fingerprint(text: bytes | None, width: int = SHINGLE) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word shingles; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    line, width = b" ".join(words), min(width, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - width + 1].tolist()
    stops = (ends[width - 1:] - 1).tolist()
    counts = np.zeros(64, np.int64)
    for i in range(0, len(starts), 100_000):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[i:i + 100_000], stops[i:i + 100_000])], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def trie_pairs(a: np.ndarray, b: np.ndarray, depth: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of the fingerprints of two subtrees that differ in at most ``most`` bits.

    ``a`` and ``b`` are sorted and distinct; their first ``depth`` bits are the nodes' paths.
    Pairs of nodes go down together, with the bits in which their paths differ; a pair over
    the limit is dropped with all below it. Small pairs of nodes are compared leaf by leaf. If ``a`` is
    ``b``, each pair is found once.
    """
    same = a is b
    wrong = int(np.bitwise_count((a[0] ^ b[0]) >> np.uint64(64 - depth))) if depth else 0
    node = np.array([[0, len(a), 0, len(b), wrong]])
    found = []
    for bit in range(63 - depth, -2, -1):
        node = node[(node[:, 1] > node[:, 0]) & (node[:, 3] > node[:, 2]) & (node[:, 4] <= most)]
        if same:
            node = node[node[:, 0] <= node[:, 2]]
        small = (node[:, 1] - node[:, 0]) * (node[:, 3] - node[:, 2]) <= (COMPARED_AT_ONCE if bit >= 0 else np.inf)
        leaf, node = node[small], node[~small]
        wide = leaf[:, 3] - leaf[:, 2]
        n = (leaf[:, 1] - leaf[:, 0]) * wide
        which = np.repeat(np.arange(len(leaf)), n)
        step = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        i, j = leaf[which, 0] + step // wide[which], leaf[which, 2] + step % wide[which]
        near = np.bitwise_count(a[i] ^ b[j]) <= most
        if same:
            near &= i < j
        found.append((i[near], j[near]))
        if not len(node):
            break
        half = lambda x, low, high: np.clip(np.searchsorted(
            x, ((x[low] >> np.uint64(bit)) | np.uint64(1)) << np.uint64(bit)), low, high)
        (a0, a2, b0, b2, wrong), (a1, b1) = node.T, (half(a, node[:, 0], node[:, 1]), half(b, node[:, 2], node[:, 3]))
        node = np.concatenate([np.stack(x, axis=1) for x in (
            (a0, a1, b0, b1, wrong), (a1, a2, b1, b2, wrong), (a0, a1, b1, b2, wrong + 1), (a1, a2, b0, b1, wrong + 1))])
    return tuple(np.concatenate(x) for x in zip(*found))


def _forest(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest place each of ``n`` places is linked to, directly or not."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        for end in (i, j):
            np.minimum.at(new, root[end], low)
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_duplicates(documents: DataFrame, width: int = SHINGLE, most: int = MOST_BITS) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints differ in at most ``most`` bits.

    Returns doc_id, fingerprint (long, its 64 bits) and component_id, the smallest doc_id that
    links lead to. Equal fingerprints are joined as one. The trie is cut at a depth where a
    subtree holds about PER_SUBTREE fingerprints, and each pair of subtrees whose paths are near
    enough is one group of the join; it returns the links of a spanning forest, not all pairs. Null
    and empty texts have fingerprint 0 and so are linked to each other. An empty table gives no rows.
    """
    def prints(batches):
        for rows in batches:
            values = np.array([fingerprint(t, width) for t in rows["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "fingerprint": values.view(np.int64)})

    marked = cut_lineage(documents.select("doc_id", F.col("text").cast("binary").alias("text"))
                         .mapInPandas(prints, "doc_id long, fingerprint long"))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    depth = max(0, (distinct.count() // PER_SUBTREE).bit_length())
    path = F.shiftrightunsigned("fingerprint", 64 - depth) if depth else F.lit(0).cast("long")
    flips = [sum(1 << x for x in bits) for n in range(most + 1) for bits in combinations(range(depth), n)]

    def join(group: pd.DataFrame) -> pd.DataFrame:
        own = np.sort(group.loc[group["path"] == group["low"], "fingerprint"].to_numpy().view(np.uint64))
        other = own if group["low"].iat[0] == group["high"].iat[0] else np.sort(
            group.loc[group["path"] == group["high"], "fingerprint"].to_numpy().view(np.uint64))
        if not len(own) or not len(other):
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        i, j = trie_pairs(own, other, depth, most)
        places = own if other is own else np.concatenate([own, other])
        root = _forest(i, j if other is own else j + len(own), len(places))
        linked = np.flatnonzero(root != np.arange(len(places)))
        return pd.DataFrame({"a": places[linked].view(np.int64), "b": places[root[linked]].view(np.int64)})

    spread = distinct.select("fingerprint", path.alias("path"), F.explode(F.array(*[F.lit(x).cast("long") for x in flips])).alias("flip"))
    other = F.col("path").bitwiseXOR(F.col("flip"))
    links = (spread.select("fingerprint", "path", F.least("path", other).alias("low"), F.greatest("path", other).alias("high"))
             .groupBy("low", "high").applyInPandas(join, "a long, b long"))
    grouped = distinct.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
