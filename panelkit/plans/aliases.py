"""Suggestions for the alias list: source spellings that the panel lacks, each with the panel name it most likely means."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.text import repair_latin1, strip_text
from panelkit.plans.etl import Inputs
from panelkit.session import cut_lineage, ship_package
from panelkit.sources.html import html_table

NAME_COLUMNS = {"monthly_temperature": "Entity", "disease_deaths": "location_name", "heritage_sites": "Country",
                "stability": "Country", "population": "Location"}
PROBES = 3


def fold_name(name: str) -> str:
    """The letters and decimal digits of a name in lower case, without accents."""
    plain = unicodedata.normalize("NFD", name).lower()
    return "".join(c for c in plain if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def _folded(names: DataFrame) -> DataFrame:
    """Add ``folded`` and ``pairs``, its distinct pairs of adjacent characters, to distinct names."""
    def fold(batches):
        for batch in batches:
            folded = [fold_name(n) for n in batch["repaired"]]
            yield pd.DataFrame({"name": batch["name"], "folded": folded, "pairs": [sorted({f[i:i + 2] for i in range(len(f) - 1)}) for f in folded]})

    return names.select("name", repair_latin1(F.col("name")).alias("repaired")).mapInPandas(fold, "name string, folded string, pairs array<string>")


def suggest_aliases(names: DataFrame, panel: DataFrame) -> DataFrame:
    """(source, name, candidate, score) for every name of ``names`` (source, name) that ``panel`` (name) lacks.

    The score is 1 for equal folded names, else the Dice share of common character pairs; ties go to the
    smallest panel name, and a name without any likeness has no candidate. The best candidate is exact without
    comparing all names: the rarest pairs of a name find a first candidate, and whatever scores as high must
    have one of so many of its rarest pairs that the rest can't make up for them.
    """
    panel, names = panel.where("name is not null").distinct(), names.where("name is not null").distinct()
    unknown = cut_lineage(names.join(panel, "name", "left_anti"))
    known = cut_lineage(_folded(panel).groupBy("folded").agg(F.min("name").alias("candidate"), F.first("pairs").alias("theirs")))
    spelt = cut_lineage(_folded(unknown.select("name").distinct()))
    wanted = spelt.select("folded", "pairs").dropDuplicates(["folded"])

    postings = known.select("candidate", "theirs", F.explode("theirs").alias("pair"))
    counts = postings.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    rarest = (wanted.select("folded", "pairs", F.explode("pairs").alias("pair")).join(counts, "pair").groupBy("folded")
              .agg(F.first("pairs").alias("pairs"), F.sort_array(F.collect_list(F.struct("n", "pair"))).alias("rarest")))
    rarest = cut_lineage(rarest)

    def scored(asked: DataFrame, n_pairs) -> DataFrame:
        found = (asked.select("folded", "pairs", F.explode(F.slice("rarest", F.lit(1), n_pairs)).alias("_r")).withColumn("pair", F.col("_r.pair"))
                 .join(postings, "pair").dropDuplicates(["folded", "candidate"]))
        common = F.size(F.array_intersect("pairs", "theirs"))
        return found.select("folded", "candidate", (2.0 * common / (F.size("pairs") + F.size("theirs"))).alias("score"))

    first = scored(rarest, F.lit(PROBES)).groupBy("folded").agg(F.max("score").alias("least"))
    least = F.col("least")
    common = F.ceil(least * F.size("pairs") / (2 - least) - 1e-9)  # pairs that an equally good candidate must share
    rest = scored(rarest.join(first, "folded"), F.greatest(F.size("rarest") - common + 1, F.lit(0)).cast("int"))
    equal = wanted.join(known, "folded").select("folded", "candidate", F.lit(1.0).alias("score"))
    best = rest.unionByName(equal).groupBy("folded").agg(F.min(F.struct((-F.col("score")).alias("below"), "candidate")).alias("best"))
    return (unknown.join(spelt.select("name", "folded"), "name").join(best, "folded", "left")
            .select("source", "name", F.col("best.candidate").alias("candidate"), F.coalesce(-F.col("best.below"), F.lit(0.0)).alias("score")))


def suggest_aliases_job(spark: SparkSession, root: str) -> DataFrame:
    """Suggestions for the names of every source, ranking pages included."""
    ship_package(spark)
    inputs = Inputs(spark, root)
    indicators = inputs.indicators()
    cells = html_table(inputs.raw("ranking_pages")).where("header = 'Country'")
    sources = [indicators.select(F.col("dataset").alias("source"), F.col("Entity").alias("name")),
               cells.select(F.lit("ranking_pages").alias("source"), F.col("cell").alias("name")),
               *[inputs.raw(t).select(F.lit(t).alias("source"), F.col(c).alias("name")) for t, c in NAME_COLUMNS.items()]]
    names = reduce(DataFrame.unionByName, [s.distinct() for s in sources]).select("source", strip_text(F.col("name")).alias("name"))
    panel = indicators.select("Entity").distinct().select(repair_latin1(strip_text(F.col("Entity"))).alias("name"))
    return suggest_aliases(names, panel)
