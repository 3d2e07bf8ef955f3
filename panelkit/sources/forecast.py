"""Forecast payloads: JSON bodies with parallel hourly arrays, flattened JVM-side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = "array<struct<hourly: struct<time: array<string>, temperature_2m: array<double>>>>"
LOCAL_ZONE = "America/Edmonton"
STAMP_FORMAT = "yyyy-MM-dd HH:mm"


def with_hourly_pairs(df: DataFrame, body: str = "body", out: str = "pairs") -> DataFrame:
    """Add ``out``: array<struct<time, temp>> pairing hourly.time[i] with hourly.temperature_2m[i].

    Stops at the shorter array; a missing array counts as empty; an unparsable body
    or one without an ``hourly`` object gives an empty array. The body is parsed once
    per row (in its own projection), never per array element. The parser stops after the first
    value, so the body is read as the one element of an array: text behind a whole object makes it invalid.
    """
    parsed = df.withColumn("_all", F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"}))
    parsed = parsed.withColumn("_parsed", F.when(F.size("_all") == 1, F.get("_all", F.lit(0)))).drop("_all")
    arrays = parsed.withColumn(
        "_times", F.coalesce(F.col("_parsed.hourly.time"), F.array().cast("array<string>"))
    ).withColumn(
        "_temps", F.coalesce(F.col("_parsed.hourly.temperature_2m"), F.array().cast("array<double>"))
    ).drop("_parsed")
    zipped = arrays.withColumn("_n", F.least(F.size("_times"), F.size("_temps"))).withColumn(
        out, F.slice(F.arrays_zip(F.col("_times").alias("time"), F.col("_temps").alias("temp")), 1, F.col("_n")))
    return zipped.drop("_times", "_temps", "_n")


def json_series(payloads: DataFrame) -> DataFrame:
    """(payload_id, station_id, fetched_at, pos, time, temp), one row per forecast hour.

    A payload_id listed twice counts once.
    """
    unique = with_hourly_pairs(payloads.dropDuplicates(["payload_id"]).select("payload_id", "station_id", "fetched_at", "body"))
    return unique.select(
        "payload_id", "station_id", "fetched_at",
        F.posexplode("pairs").alias("pos", "pair"),
    ).select("payload_id", "station_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
             F.col("pair.time").alias("time"), F.col("pair.temp").alias("temp"))


def local_stamp(ts: Column, session_zone: str, zone: str = LOCAL_ZONE, fmt: str = STAMP_FORMAT) -> Column:
    """Instant ``ts`` written as wall-clock time in ``zone``, whatever the session time zone."""
    wall = F.from_utc_timestamp(ts, zone)
    if session_zone not in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        wall = F.to_utc_timestamp(wall, session_zone)
    return F.date_format(wall, fmt)
