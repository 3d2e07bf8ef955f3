"""Groups spelling variants: links every word to words one character away, through a pair of trie nodes."""

from __future__ import annotations

import re
from collections import Counter
from os.path import commonprefix

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
SHORTEST = 5
LEAST_COUNT = 3
COUNTED_AT_ONCE = 500_000  # distinct words that a task holds
WORDS_PER_RANGE = 200_000
NODES_PER_RANGE = 1 << 40
# How two words with the same pair of nodes are near: they share a bit of these.
WHOLE, SKIPPED, SKIPPED_FIRST = 1, 2, 3


def _count(batches):
    find, counts = re.compile(LETTERS).findall, Counter()
    for batch in batches:
        for text in batch["text"]:
            if text:
                counts.update(find(text.encode().lower().decode()))  # bytes lower-case A-Z only
            if len(counts) >= COUNTED_AT_ONCE:
                yield pd.DataFrame(counts.items(), columns=["word", "n"])
                counts = Counter()
    if counts:
        yield pd.DataFrame(counts.items(), columns=["word", "n"])


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each run of letters occurs in all texts, with A-Z lower-cased."""
    return (documents.select(F.col(text).alias("text")).mapInPandas(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _number(batches):
    part = TaskContext.get().partitionId()
    free, last, nodes = part * NODES_PER_RANGE, "", []
    for batch in batches:
        rows = []
        for word, path in zip(batch["word"], batch["path"]):
            kept = nodes[:len(commonprefix((last, path))) + 1]
            new = len(path) + 1 - len(kept)
            nodes, last = [*kept, *range(free, free + new)], path
            free += new
            rows.append((word, path, part, nodes))
        yield pd.DataFrame(rows, columns=["word", "path", "part", "nodes"])


def trie_nodes(words: DataFrame, path) -> DataFrame:
    """(word, nodes): the numbers of the trie nodes on the way along ``path``, an expression of the distinct words; the root comes first.

    Words are sorted by path into ranges, and a task gives new numbers where a word leaves the way
    of the one before it. Where ranges meet, the nodes that the last word of one shares with the
    first of the next keep their earlier number; only these two words of each range reach the
    driver. Numbers rise with the order of the paths.
    """
    spark, n_ranges = words.sparkSession, words.count() // WORDS_PER_RANGE + 1
    rows = stored(words.select("word", path.alias("path")).repartitionByRange(n_ranges, "path").sortWithinPartitions("path")
                  .mapInPandas(_number, "word string, path string, part int, nodes array<long>"))
    ends = rows.groupBy("part").agg(F.min("path").alias("first"), F.max(F.struct("path", "nodes")).alias("last")).orderBy("part").collect()
    shared, last, nodes = [], "", [0]
    for end in ends:
        start = end["part"] * NODES_PER_RANGE
        known = nodes[:len(commonprefix((last, end["first"]))) + 1]
        shared.append((end["part"], known))
        last = end["last"]["path"]
        nodes = [known[n - start] if n - start < len(known) else n for n in end["last"]["nodes"]]
    known = spark.createDataFrame(shared, "part int, known array<long>")
    at = lambda n: n - F.col("part") * F.lit(NODES_PER_RANGE)
    return rows.join(F.broadcast(known), "part").select("word", F.transform(
        "nodes", lambda n: F.when(at(n) < F.size("known"), F.get("known", at(n).cast("int"))).otherwise(n)).alias("nodes"))


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, best) for each of ``words`` (id, word, n, heads, tails) with words one insertion, deletion or replacement away.

    A word cut at a place is a pair of nodes: the head in the trie, the tail in the trie of reversed
    words. Two words that give the same pair when each skips one character differ by a replacement.
    If one gives it whole, the other has a character more; skipping either of two equal
    neighbours gives the same word, so only the first of them counts for that. At most one word for each letter,
    and one more, meet in a pair. ``best`` holds n and minus the id of the most frequent near word.
    """
    length = F.size("heads") - 1
    same = lambda i: (i > 0) & (F.substring("word", i, F.lit(1)) == F.substring("word", i + 1, F.lit(1)))
    pair = lambda i, tail, kind: F.struct(F.get("heads", i).alias("head"), F.get("tails", tail).alias("tail"), kind.alias("kind"))
    whole = F.transform(F.sequence(F.lit(0), length), lambda i: pair(i, length - i, F.lit(WHOLE)))
    skipped = F.transform(F.sequence(F.lit(0), length - 1),
                          lambda i: pair(i, length - i - 1, F.when(same(i), SKIPPED).otherwise(SKIPPED_FIRST)))
    pairs = words.select("id", "n", F.inline(F.concat(whole, skipped)))
    met = (pairs.repartition("head", "tail").groupBy("head", "tail")
           .agg(F.collect_list(F.struct("n", (-F.col("id")).alias("minus_id"), "kind")).alias("words")).where(F.size("words") > 1))
    near = lambda w: F.filter("words", lambda x: (x["minus_id"] != w["minus_id"]) & (x["kind"].bitwiseAND(w["kind"]) != 0))
    links = met.select(F.inline(F.transform("words", lambda w: F.struct((-w["minus_id"]).alias("id"), near(w).alias("near")))))
    return (links.where(F.size("near") > 0).groupBy("id")
            .agg(F.sum(F.size("near")).alias("n_near"), F.max(F.array_max("near")).alias("best")))


def follow(forms: DataFrame) -> DataFrame:
    """(id, root): the end of the chain of ``forms`` (id, form_id) that starts at each id. Each round doubles the steps taken."""
    reached = stored(forms.select("id", F.col("form_id").alias("root")))
    while True:
        further = reached.select(F.col("id").alias("root"), F.col("root").alias("further"))
        longer = stored(reached.join(further, "root", "left").select("id", F.coalesce("further", "root").alias("root"),
                                                                    F.col("further").isNotNull().alias("moved")))
        if not longer.where("moved").limit(1).count():
            return reached
        reached = longer.drop("moved")


def spelling_variants(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per frequent word with its usual form: (word, form, root, n, n_near, form_n).

    Words are runs of letters of at least SHORTEST characters that occur LEAST_COUNT times or more
    in all texts. A word's form is the most frequent word one character away (the first in
    code-point order, if several), provided that it is at least twice as frequent; else null. ``root`` is where
    following forms ends, the word itself without a form. Null and empty texts have no words, repeated
    rows count each time, an empty table gives no rows, and other columns are ignored.
    """
    counted = stored(count_words(documents, text).where((F.col("n") >= LEAST_COUNT) & (F.length("word") >= SHORTEST)))
    heads = trie_nodes(counted, F.col("word")).withColumnRenamed("nodes", "heads")
    tails = trie_nodes(counted, F.reverse("word")).withColumnRenamed("nodes", "tails")
    words = stored(counted.join(heads, "word").join(tails, "word").withColumn("id", F.element_at("heads", -1)))
    best = near_words(words).select("id", "n_near", (-F.col("best.minus_id")).alias("form_id"), F.col("best.n").alias("form_n"))
    has_form = F.col("form_n") >= 2 * F.col("n")
    linked = stored(words.select("id", "word", "n").join(best, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("form_id")).alias("form_id"), F.when(has_form, F.col("form_n")).alias("form_n")))
    roots = follow(linked.where("form_id is not null"))
    names = linked.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    return (linked.join(names, "form_id", "left").join(roots.withColumnRenamed("root", "root_id"), "id", "left")
            .join(names.toDF("root_id", "root"), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
