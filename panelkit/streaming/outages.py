"""Outages of the forecast poller: five-minute slots in which a station's poll delivered nothing.

The stream keeps one state per station: the unbroken runs of served slots. An outage is what lies between two
runs. A late payload joins runs or starts a new one inside an outage, and the batch stores the outages that this
changes, so its cost follows the payloads it brings and the runs of their stations, not the stored history.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from panelkit.sources.forecast import with_hourly_pairs
from panelkit.tables import SCHEMAS

SLOT_SECONDS = 300
CHANGE_SCHEMA = "station_id long, first_slot long, end_slot long"  # an end_slot of NULL withdraws the outage
STORED_SCHEMA = f"{CHANGE_SCHEMA}, batch long"


def served_slots(payloads: DataFrame) -> DataFrame:
    """(station_id, slot) of every payload that holds a forecast; slots are numbered from 1970 in UTC."""
    rows = with_hourly_pairs(payloads.select("station_id", "fetched_at", "body")).where(F.size("pairs") > 0)
    slot = F.floor(F.unix_seconds("fetched_at") / SLOT_SECONDS)
    return rows.select("station_id", slot.alias("slot")).where("station_id is not null and slot is not null")


def join_runs(runs: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Add slots to sorted, separate runs, given as rows (first slot, last slot)."""
    slots = np.unique(slots)
    every = np.concatenate([runs, np.stack([slots, slots], 1)])
    every = every[np.argsort(every[:, 0], kind="stable")]
    last = np.maximum.accumulate(every[:, 1])
    starts = np.flatnonzero(np.append(True, every[1:, 0] > last[:-1] + 1))
    return np.stack([every[starts, 0], last[np.append(starts[1:], len(every)) - 1]], 1)


def _gaps(runs: np.ndarray) -> dict[int, int]:
    return dict(zip((runs[:-1, 1] + 1).tolist(), runs[1:, 0].tolist()))


def _update(key, batches, state):
    """The outages of a station that its new slots add, change or withdraw."""
    before = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.empty((0, 2), np.int64)
    runs = before
    for batch in batches:
        runs = join_runs(runs, batch["slot"].to_numpy(np.int64))
    state.update((runs.tobytes(),))
    old, new = _gaps(before), _gaps(runs)
    changed = sorted(new.items() - old.items()) + [(first, None) for first in sorted(old.keys() - new.keys())]
    yield pd.DataFrame({"station_id": [key[0]] * len(changed), "first_slot": [c[0] for c in changed],
                        "end_slot": pd.array([c[1] for c in changed], "Int64")}).astype({"station_id": "int64", "first_slot": "int64"})


def outage_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream landed payload files into the store of outages.

    Each batch writes the outages it changes to a folder of its own, which a replay of the batch writes again.
    """
    source = spark.readStream.schema(SCHEMAS["forecast_payloads"]).parquet(landing)
    changes = served_slots(source).groupBy("station_id").applyInPandasWithState(
        _update, CHANGE_SCHEMA, "runs binary", "update", GroupStateTimeout.NoTimeout)
    writer = (changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda rows, batch: rows.write.mode("overwrite").parquet(f"{sink}/batch={batch}")))
    return writer.trigger(**(trigger or {"processingTime": "5 minutes"})).start()


def read_outages(spark: SparkSession, sink: str) -> DataFrame:
    """(station_id, silent_from, silent_until, missed): every outage as the latest batch that touched it left it."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(sink)
    latest = stored.groupBy("station_id", "first_slot").agg(F.max(F.struct("batch", "end_slot")).getField("end_slot").alias("end_slot"))
    instant = lambda slot: F.timestamp_seconds(F.col(slot) * SLOT_SECONDS)
    return latest.where("end_slot is not null").select(
        "station_id", instant("first_slot").alias("silent_from"), instant("end_slot").alias("silent_until"),
        (F.col("end_slot") - F.col("first_slot")).alias("missed"))
