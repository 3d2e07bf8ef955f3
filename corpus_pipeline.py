"""From raw documents to training shards: five stages, each written before the next one reads it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.common import table
from panelkit.llm.decontamination import benchmark_overlap, is_contaminated
from panelkit.llm.mixing import in_training_order, mix
from panelkit.llm.sharding import shard
from panelkit.llm.simhash import near_duplicates
from panelkit.llm.toxicity import score_toxicity, train_toxicity
from panelkit.session import ensure_checkpoint_dir, ship_package

SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a toxic passage; the model learns from the labelled documents."""
    ship_package(spark)
    model = train_toxicity(docs, table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, out="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once if its row is repeated."""
    ship_package(spark)
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    ship_package(spark)
    found = benchmark_overlap(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(found.where(is_contaminated(F.col("n_words"), F.col("n_hit"))).select("doc_id"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in the order of training."""
    ship_package(spark)
    _, schedule = mix(docs)
    return in_training_order(docs, schedule)


def make_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard of every document of the mix, and its slot by training position; copies of a text share a shard."""
    ship_package(spark)
    return shard(docs, SHARDS, order="position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", make_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``sf_dir``; each result is a table in a new folder under the checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
