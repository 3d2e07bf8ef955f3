"""Small pieces the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import ensure_checkpoint_dir

SPACES = r"[^\x20\x09-\x0D]+"  # a word: a run without space, tab, line feed, vertical tab, form feed, return
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # a word of lower-cased text: ASCII letters and digits, and all of non-ASCII
ROWS_PER_BUCKET = 20_000


def table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to a new folder under the checkpoint folder and read back, so that later steps don't repeat their work."""
    path = f"{ensure_checkpoint_dir(rows.sparkSession)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case text so that its ASCII words equal those of an A-Z-only lower-casing.

    ``lower`` also changes non-ASCII letters. Only the Kelvin sign becomes a plain ASCII
    letter by that, so it is replaced by another non-ASCII letter first.
    """
    return F.lower(F.replace(text, F.lit("\u212a"), F.lit("\u0138")))


def hash_bucket(columns: list[str], n_rows: int) -> Column:
    """The range of a hash of ``columns`` a row falls in; ranges hold about ROWS_PER_BUCKET rows."""
    share = F.xxhash64(*columns) / F.lit(2.0 ** 64) + F.lit(0.5)
    return F.floor(share * F.lit(n_rows // ROWS_PER_BUCKET + 1))


def running_total(rows: DataFrame, group: str, bucket: Column, order: list[Column], value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group.

    ``bucket`` must rise with ``order``. It spreads a group of any size over many tasks: each
    bucket is summed by itself and shifted by the sum of the buckets before it.
    """
    rows = rows.withColumn("_bucket", bucket.cast("long")).withColumn("_value", value.cast("long"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_of")).agg(F.sum("_value").alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum"))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & F.col("_bucket").eqNullSafe(F.col("_of")))
            .withColumn(out, F.col("_start") + F.col("_inside"))
            .drop("_bucket", "_value", "_inside", "_group", "_of", "_start"))


def sample_rows(rows: DataFrame, most: int, *columns: str) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of ``columns``; all of them if there are no more.

    A threshold on the hash leaves little more than the rows wanted before they are sorted, so tasks
    don't each send ``most`` rows, and the sample costs the driver the same at any size.
    """
    share = min(1.0, (most + 6 * most ** 0.5) / max(rows.count(), 1))
    order = F.xxhash64(*columns)
    return rows.where(order / F.lit(2.0 ** 64) + F.lit(0.5) <= share).orderBy(order, *columns).limit(most)
