"""Forecasts per station and hour: the current one, kept by a stream, and how far earlier ones were off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.sources.forecast import json_series
from panelkit.tables import SCHEMAS, read_table

STORED_SCHEMA = "station_id long, time string, fetched_at timestamp, payload_id long, pos int, temp double"
RECENCY = ["fetched_at", "payload_id", "pos"]


def newest(rows: DataFrame) -> DataFrame:
    """The row of the latest poll for each station and hour."""
    best = rows.groupBy("station_id", "time").agg(F.max(F.struct(*RECENCY, "temp")).alias("best"))
    return best.select("station_id", "time", "best.*")


def latest_forecast_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Stream landed payload files into the store of current forecasts.

    Each batch appends its newest forecast of every hour; readers take the newest of all
    batches. So late payloads replace nothing newer, and a replayed batch changes nothing.
    """
    source = spark.readStream.schema(SCHEMAS["forecast_payloads"]).parquet(landing)
    writer = (source.writeStream.foreachBatch(lambda batch, _id: newest(json_series(batch)).write.mode("append").parquet(sink))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "5 minutes"})).start()


def read_latest_forecasts(spark: SparkSession, sink: str) -> DataFrame:
    return newest(spark.read.schema(STORED_SCHEMA).parquet(sink)).select("station_id", "time", "temp", "payload_id", "fetched_at")


def forecast_drift(series: DataFrame) -> DataFrame:
    """Error of earlier forecasts against the last one of the same hour, by station and days ahead.

    Hours are UTC texts (yyyy-MM-ddTHH:mm); rows with another text or without a temperature don't count.
    """
    hour = F.when(F.col("time").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d$"),
                  F.try_to_timestamp(F.concat("time", F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mmX")))
    rows = series.withColumn("hour", hour).where("hour is not null and temp is not null")
    settled = F.max(F.struct(*RECENCY, "temp")).over(Window.partitionBy("station_id", "time"))
    earlier = rows.withColumn("settled", settled).where(F.struct(*RECENCY) < F.struct(*[F.col(f"settled.{c}") for c in RECENCY]))
    lead = F.floor((F.unix_micros("hour") - F.unix_micros("fetched_at")) / F.lit(86_400_000_000)).cast("int")
    error = F.col("temp") - F.col("settled.temp")
    bias = F.avg("error")
    return earlier.select("station_id", lead.alias("lead_day"), error.alias("error")).groupBy("station_id", "lead_day").agg(
        F.count("error").alias("n"), F.when(F.abs(bias) < 1e-9, 0.0).otherwise(bias).alias("bias"),
        F.avg(F.abs("error")).alias("mae"), F.max(F.abs("error")).alias("max_error"))


def forecast_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """How far each station's forecasts still move, by how many days ahead they were made."""
    return forecast_drift(json_series(read_table(spark, root, "forecast_payloads")))
