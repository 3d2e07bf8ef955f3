"""Forecast snapshots: each poll flattened and stored under its local-minute stamp.

Storage is partitioned by local day, so its files follow the amount of data and not the
number of stations and minutes. For each (station, minute) only the poll with the latest
fetched_at (then the larger payload_id) counts, even when it yields no rows: such a poll is
stored as a marker row (pos = -1) so that it replaces an earlier poll. A micro-batch of the
stream is compared with the stored polls of its own days and adds only newer ones; readers take
the newest poll of each minute. So late polls never replace newer ones and replayed polls
change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.session import path_exists
from panelkit.sources.forecast import local_stamp, with_hourly_pairs
from panelkit.tables import SCHEMAS, read_table

STORED_SCHEMA = ("payload_id long, fetched_at timestamp, stamp string, pos int, time string, temp double, "
                 "station_id long, snapshot string, day string")
RESULT_COLUMNS = ["station_id", "stamp", "payload_id", "fetched_at", "time", "temp"]


def _day() -> Column:
    return F.substring("snapshot", 1, 8).alias("day")


def _stamped(payloads: DataFrame) -> DataFrame:
    tz = payloads.sparkSession.conf.get("spark.sql.session.timeZone")
    unique = payloads.dropDuplicates(["payload_id"])
    wall = F.from_utc_timestamp(F.col("fetched_at"), "America/Edmonton")
    return unique.select(
        "payload_id", "station_id", "fetched_at", "body",
        local_stamp(F.col("fetched_at"), tz).alias("stamp"),
        local_stamp(F.col("fetched_at"), tz, fmt="yyyyMMdd'T'HHmm").alias("snapshot"),
    )


def latest_per_minute(payloads: DataFrame) -> DataFrame:
    """The winning poll per (station, stamp): latest fetched_at, then larger payload_id."""
    stamped = _stamped(payloads)
    best = stamped.groupBy("station_id", "snapshot").agg(
        F.max(F.struct("fetched_at", "payload_id")).alias("_best"))
    return stamped.join(best.select("station_id", "snapshot", F.col("_best.payload_id").alias("payload_id")),
                        ["station_id", "snapshot", "payload_id"], "inner")


def flatten(winners: DataFrame) -> DataFrame:
    """Rows of the kept polls; a poll without rows becomes one marker row (pos -1)."""
    marker = F.array(F.struct(F.lit(None).cast("string").alias("time"), F.lit(None).cast("double").alias("temp")))
    paired = with_hourly_pairs(winners).withColumn("_n", F.size("pairs"))
    exploded = paired.select(
        "station_id", "snapshot", "stamp", "payload_id", "fetched_at", "_n",
        F.posexplode(F.when(F.col("_n") > 0, F.col("pairs")).otherwise(marker)).alias("pos", "pair"))
    return exploded.select(
        "payload_id", "fetched_at", "stamp",
        F.when(F.col("_n") > 0, F.col("pos")).otherwise(F.lit(-1)).cast("int").alias("pos"),
        F.col("pair.time").alias("time"), F.col("pair.temp").alias("temp"), "station_id", "snapshot", _day())


def _stored(spark: SparkSession, sink: str) -> DataFrame | None:
    if not path_exists(spark, sink):
        return None
    return spark.read.schema(STORED_SCHEMA).parquet(sink)


def _newest(stored: DataFrame) -> DataFrame:
    """The newest stored poll, as (fetched_at, payload_id), of every (station, minute)."""
    return stored.groupBy("station_id", "snapshot").agg(F.max(F.struct("fetched_at", "payload_id")).alias("_newest"))


def merge_snapshots(payloads: DataFrame, sink: str) -> None:
    """Store the winning poll of every (station, minute) unless it or a newer one is already stored."""
    spark = payloads.sparkSession
    winners = latest_per_minute(payloads)
    stored = _stored(spark, sink)
    if stored is not None:
        days = [r["day"] for r in winners.select(_day()).distinct().collect()]
        winners = (winners.join(_newest(stored.where(F.col("day").isin(days))), ["station_id", "snapshot"], "left")
                   .where(F.col("_newest").isNull() | (F.struct("fetched_at", "payload_id") > F.col("_newest")))
                   .drop("_newest"))
    _write(winners, sink, "append")


def _write(winners: DataFrame, sink: str, mode: str) -> None:
    """Store the rows of the kept polls.

    Polls are dealt in the order of their days before they are flattened: a task then writes few days, which keeps the files
    few, and all rows of a poll, so an interrupted write can be repeated.
    """
    dealt = winners.repartitionByRange("snapshot", "station_id")
    flatten(dealt).write.mode(mode).partitionBy("day").parquet(sink)


def read_snapshots(spark: SparkSession, sink: str) -> DataFrame:
    """Rows of the newest stored poll of every minute (markers of empty polls left out)."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(sink)
    return (stored.join(_newest(stored), ["station_id", "snapshot"])
            .where((F.struct("fetched_at", "payload_id") == F.col("_newest")) & (F.col("pos") >= 0)).select(*RESULT_COLUMNS))


def forecast_snapshot(spark: SparkSession, payloads: DataFrame, sink: str) -> DataFrame:
    """Batch: replace the store with the snapshots of the whole payload table.

    Returns the rows just written, read from the store.
    """
    _write(latest_per_minute(payloads), sink, "overwrite")
    return spark.read.schema(STORED_SCHEMA).parquet(sink).where(F.col("pos") >= 0).select(*RESULT_COLUMNS)


def snapshot_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                    trigger: dict | None = None, file_format: str = "parquet") -> StreamingQuery:
    """Stream landed payload files into the snapshot store.

    Progress is checkpointed, so a restart resumes after the last committed batch;
    each micro-batch is merged idempotently, so a replayed batch repeats nothing.
    Unparsable payloads yield marker rows only and never stop the stream.
    """
    source = spark.readStream.schema(SCHEMAS["forecast_payloads"]).format(file_format).load(landing)
    writer = (source.writeStream.foreachBatch(lambda batch, _id: merge_snapshots(batch, sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"processingTime": "5 minutes"}))
    return writer.start()


def forecast_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    from panelkit.session import run_path

    return forecast_snapshot(spark, read_table(spark, root, "forecast_payloads"), run_path(spark, "forecast_snapshot"))


def json_series_job(spark: SparkSession, root: str) -> DataFrame:
    from panelkit.sources.forecast import json_series

    return json_series(read_table(spark, root, "forecast_payloads"))
