"""A hash tree over a dataset: one root for all documents, and a witness that proves each of them."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import stored
from panelkit.operators.rank import global_row_number

RUN = 3  # neighbours that become one node
HEIGHT = 8  # levels that one task builds over a block of RUN ** HEIGHT nodes
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WITNESS = "before array<string>, after array<string>"


def leaf_hash(*fields: Column) -> Column:
    """Digest of a record: each value as its length in bytes, a colon and its text; nulls as a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, before: Column, after: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), leaf,
                       lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def append_all(digests: list[str], height: int, to_height: bool) -> tuple[str, list[list[str]], list[list[str]]]:
    """Append digests to an empty tree one by one; return its root, and per digest what stands before and after it at each level.

    A digest gets its witness piece by piece: what its run already holds when it is appended, and
    then each later sibling of its subtree as soon as that one is complete. ``to_height`` builds
    all levels up to ``height``, as in a block of a larger tree; else the tree ends at its first single node.
    """
    before, after = [[] for _ in digests], [[] for _ in digests]
    open_runs = [[] for _ in range(height + 1)]

    def append(level: int, digest: str, leaves: range) -> None:
        run = open_runs[level]
        if level < height:
            for _, earlier in run:
                for i in earlier:
                    after[i][level] += digest
            left = "".join(d for d, _ in run)
            for i in leaves:
                before[i].append(left)
                after[i].append("")
        run.append((digest, leaves))
        if len(run) == RUN and level < height:
            close(level)

    def close(level: int) -> None:
        run = open_runs[level]
        open_runs[level] = []
        append(level + 1, hashlib.sha256("".join(d for d, _ in run).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    for i, digest in enumerate(digests):
        append(0, digest, range(i, i + 1))
    for level in range(height):
        alone = len(open_runs[level]) == 1 and not any(open_runs[level + 1:])
        if alone and not to_height:
            for i in range(len(digests)):  # the root has no siblings
                before[i].pop()
                after[i].pop()
            return open_runs[level][0][0], before, after
        if open_runs[level]:
            close(level)
    return open_runs[height][0][0], before, after


def _block_builder(height: int):
    columns = ["tree", "block", "position", "size", "root", "before", "after"]

    def build(batches):
        rows = (row for b in batches for row in zip(b["tree"], b["block"], b["position"], b["digest"], b["size"]))
        out = []
        for (tree, block), run in groupby(rows, key=lambda r: r[:2]):
            run = list(run)
            root, before, after = append_all([r[3] for r in run], height, to_height=run[0][4] > RUN ** height)
            out += [(tree, block, r[2], r[4], root, b, a) for r, b, a in zip(run, before, after)]
            if len(out) >= RUN ** height:
                yield pd.DataFrame(out, columns=columns)
                out = []
        if out:
            yield pd.DataFrame(out, columns=columns)

    return build


def grow_trees(nodes: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Root and witness of every node: (tree, position, root, before, after).

    ``nodes`` has tree, position (from 0 without gaps in each tree), digest and size, the tree's
    number of nodes. Tasks build aligned blocks, of which they hold one at a time, so a tree may have any size.
    The roots of the blocks are then appended to a tree in the same way, and the witnesses of
    that tree continue those of the blocks.
    """
    block = RUN ** height
    blocks = nodes.withColumn("block", F.floor(F.col("position") / block))
    built = stored(blocks.select("tree", "block", "position", "digest", "size").repartition("tree", "block")
                   .sortWithinPartitions("tree", "block", "position")
                   .mapInPandas(_block_builder(height), f"tree long, block long, position long, size long, root string, {WITNESS}"))
    if not built.where(F.col("size") > block).limit(1).count():
        return built.select("tree", "position", "root", "before", "after")
    tops = built.groupBy("tree", F.col("block").alias("position")).agg(F.min("root").alias("digest"),
                                                                      F.ceil(F.min("size") / block).alias("size"))
    upper = grow_trees(tops, height).select("tree", F.col("position").alias("block"), F.col("root").alias("top"),
                                    F.col("before").alias("before_up"), F.col("after").alias("after_up"))
    return built.join(upper, ["tree", "block"]).select(
        "tree", "position", F.col("top").alias("root"), F.concat("before", "before_up").alias("before"),
        F.concat("after", "after_up").alias("after"))


def manifest(records: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "source", order: str = "doc_id",
             height: int = HEIGHT, **kept: Column) -> DataFrame:
    """Hash tree over all records: one subtree for each value of ``group``, and a tree over their roots.

    Leaves of a subtree ascend by ``order``; subtrees ascend by ``group``, null first. Returns one
    row per record: ``order``, the columns ``kept``, leaf, subroot, root, and the witness: what stands
    ``before`` and ``after`` the record's node at each level, which ``fold`` turns into the root.
    Repeated rows are leaves of their own. Long texts are hashed whole where they are read, and only
    digests are moved. An empty table gives no rows. Columns that are not named are ignored.
    """
    leaves = stored(records.select(F.col(group).alias("group"), F.col(order).alias("order"),
                                   leaf_hash(*[F.col(f) for f in fields]).alias("leaf"), *[c.alias(name) for name, c in kept.items()]))
    placed = stored(global_row_number(leaves, [F.col("group"), F.col("order"), F.col("leaf")], out="at"))
    trees = placed.groupBy("group").agg(F.min("at").alias("tree"), F.count("at").alias("size"))
    placed = placed.join(trees, placed["group"].eqNullSafe(trees["group"])).select(
        placed["*"], "tree", "size", (F.col("at") - F.col("tree")).alias("position"))
    grown = grow_trees(placed.select("tree", "position", F.col("leaf").alias("digest"), "size"), height)
    subroots = stored(grown.groupBy("tree").agg(F.min("root").alias("digest")))
    n_trees = subroots.count()
    numbered = global_row_number(subroots, [F.col("tree")], out="position", rows=n_trees)
    top = grow_trees(numbered.select(F.lit(0).cast("long").alias("tree"), "position", "digest", F.lit(n_trees).cast("long").alias("size")), height)
    tops = numbered.join(top.drop("tree"), "position").select(
        "tree", F.col("digest").alias("subroot"), F.col("root").alias("top"), F.col("before").alias("before_up"), F.col("after").alias("after_up"))
    return (placed.select("order", "leaf", *kept, "at").join(
                grown.select((F.col("tree") + F.col("position")).alias("at"), "tree", "before", "after"), "at")
            .join(tops, "tree")
            .select(F.col("order").alias(order), *kept, "leaf", "subroot", F.col("top").alias("root"),
                    F.concat("before", "before_up").alias("before"), F.concat("after", "after_up").alias("after")))
