"""The corpus operators over whole tables, with one row of figures and digests for each input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.chat import chat_windows, read_windows
from panelkit.llm.common import table
from panelkit.llm.decontamination import benchmark_overlap, is_contaminated
from panelkit.llm.language_model import score_texts
from panelkit.llm.licenses import PHRASES, scan_licenses
from panelkit.llm.manifest import FIELDS, fold, leaf_hash, manifest
from panelkit.llm.mixing import mix
from panelkit.llm.neighbours import nearest
from panelkit.llm.sharding import shard
from panelkit.llm.simhash import near_duplicates
from panelkit.llm.suffixes import remove_repeats
from panelkit.llm.toxicity import score_toxicity, train_toxicity
from panelkit.llm.webpages import extract_text, train_extractor
from panelkit.session import ship_package

SHARDS = 24
FOLDS = 5


def _fold(row_id: str = "doc_id"):
    return F.crc32(F.col(row_id).cast("string")) % FOLDS


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    ship_package(spark)
    return shard(table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    ship_package(spark)
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations formatted as training windows and read back: counts and digests of turns and learned text."""
    return read_windows(chat_windows(conversations)).select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    places = F.flatten("places")
    return scan_licenses(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"), "base_labels", "labels", "score")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    ship_package(spark)
    found = benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, in the order in which training first meets them; unused ones come last."""
    ship_package(spark)
    chosen, schedule = mix(table(spark, folder, "documents"))
    taken = schedule.groupBy("doc_id").agg(F.count("position").alias("taken"), F.min("position").alias("first"))
    return chosen.join(taken, "doc_id", "left").orderBy(F.asc_nulls_last("first"), "doc_id").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("taken", F.lit(0))).alias("taken"))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the 50-byte strings of earlier ones."""
    ship_package(spark)
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the labels of one fold in five."""
    ship_package(spark)
    documents, held_out = table(spark, folder, "documents"), _fold() == 0
    model = train_toxicity(documents, table(spark, folder, "labels").where(~held_out))
    return score_toxicity(documents.select("doc_id", "text"), model, out="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    ship_package(spark)
    return near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document, learned without one fold in five."""
    ship_package(spark)
    documents, held_out = table(spark, folder, "documents"), _fold() == 1
    return score_texts(documents, documents.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the hash tree, tried on a copy: of every other document, the copy has lost its line breaks."""
    ship_package(spark)
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    joined_lines = leaf_hash(*[F.translate(f, "\n", "") if f == "text" else F.col(f) for f in FIELDS])
    proved = manifest(table(spark, folder, "documents"), copy=F.when(altered, joined_lines))
    siblings = F.array_join(F.zip_with("before", "after", lambda left, right: F.concat(left, right)), "")
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         fold(F.coalesce("copy", "leaf"), F.col("before"), F.col("after")).alias("folded_root")
                         ).withColumn("verified", F.col("folded_root") == F.col("root"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    ship_package(spark)
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages, train_extractor(pages), out="main_text").select(
        "page_id", "url", F.col("main_text").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
