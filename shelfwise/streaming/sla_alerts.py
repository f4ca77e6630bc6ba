"""Exception SLA alerts from the change log read as a stream.

Each micro-batch is folded into the mergeable exception-register state (see
the reconciliation operators), stored as one version per batch; the stream's
clock is the greatest ``updated_at`` seen. An exception alerts while its
current state is open or reopened and the clock has passed its opening day
plus the SLA; a later resolved update clears it. Every batch appends the
alerts raised and cleared since the previous version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.expr import ts_ntz
from shelfwise.operators.reconciliation import merge_register_state, register_state, register_view
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.streaming.common import MAX_FILES, batch_path, committed_batches, read_stream, start

SLA_DAYS = 7
ALERT_COLUMNS = ["exception_id", "sku", "warehouse", "exc_type", "opened_on", "breach_day", "value"]


def clock_at(seen, until: str | None):
    """The alert clock: the greatest event time seen, capped at ``until`` if that is given.
    Null, so without alerts, before the first event. Built from text so no time zone
    enters the round trip."""
    if seen is None:
        return F.lit(None).cast("timestamp_ntz")
    now = ts_ntz(seen.isoformat(sep=" "))
    return now if until is None else F.least(now, ts_ntz(until))


def alerts_at(state: DataFrame, clock, sla_days: int = SLA_DAYS) -> DataFrame:
    """Open exceptions whose SLA breach day has been reached by ``clock``."""
    reg = register_view(state).join(state.select("exception_id", F.col("_cur.value").alias("_cur_value")),
                                    "exception_id")
    breach = F.date_add(F.col("opened_on"), sla_days + 1)
    return (reg.where(F.col("state").isin("open", "reopened") & (breach.cast("timestamp_ntz") <= clock))
            .select("exception_id", "sku", "warehouse", "exc_type", "opened_on", breach.alias("breach_day"),
                    F.col("_cur_value").alias("value")))


def start_sla_alert_stream(spark: SparkSession, source: str, work: str, checkpoint: str,
                           until: str | None = None, max_files: int = MAX_FILES,
                           base_path: str | None = None, available_now: bool = True) -> StreamingQuery:
    """``work`` receives ``state/``, ``clock/`` and ``events/`` per batch."""
    updates = read_stream(spark, source, SCHEMAS["exception_updates"], max_files, base_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        done = [b for b in committed_batches(spark, f"{work}/state") if b < batch_id]
        incoming = register_state(batch)
        seen = batch.agg(F.max("updated_at").alias("t"))
        if done:
            prev_state = spark.read.parquet(batch_path(f"{work}/state", done[-1]))
            prev_clock = spark.read.parquet(batch_path(f"{work}/clock", done[-1]))
            state = merge_register_state(prev_state, incoming)
            clock = prev_clock.unionByName(seen).agg(F.max("t").alias("t"))
        else:
            prev_state, prev_clock = None, None
            state = incoming
            clock = seen
        state.write.mode("overwrite").parquet(batch_path(f"{work}/state", batch_id))
        clock.write.mode("overwrite").parquet(batch_path(f"{work}/clock", batch_id))
        state = spark.read.parquet(batch_path(f"{work}/state", batch_id))
        t = spark.read.parquet(batch_path(f"{work}/clock", batch_id)).collect()[0]["t"]
        current = alerts_at(state, clock_at(t, until))
        if prev_state is not None:
            before = alerts_at(prev_state, clock_at(prev_clock.collect()[0]["t"], until))
        else:
            before = current.limit(0)
        raised = current.join(before.select("exception_id"), "exception_id", "left_anti").withColumn(
            "event", F.lit("raised"))
        cleared = before.join(current.select("exception_id"), "exception_id", "left_anti").withColumn(
            "event", F.lit("cleared"))
        (raised.unionByName(cleared).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").parquet(batch_path(f"{work}/events", batch_id)))

    return start(updates, write_batch, checkpoint, available_now)


def current_alerts(spark: SparkSession, work: str, until: str | None = None) -> DataFrame:
    """The alert set after the last committed batch."""
    done = committed_batches(spark, f"{work}/state")
    if not done:
        return spark.createDataFrame([], ", ".join(
            ["exception_id bigint", "sku string", "warehouse string", "exc_type string", "opened_on date",
             "breach_day date", "value double"]))
    state = spark.read.parquet(batch_path(f"{work}/state", done[-1]))
    t = spark.read.parquet(batch_path(f"{work}/clock", done[-1])).collect()[0]["t"]
    return alerts_at(state, clock_at(t, until)).select(*ALERT_COLUMNS)

