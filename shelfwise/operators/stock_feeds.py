"""ERP, WMS and OMS stock feeds: map each system's codes to shared codes,
align positions at a cut-off and put the three systems side by side.

All three stages are single aggregates keyed by SKU and location, so the
feeds are shuffled once on that key; the code map is a small fixed table
and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import std_code, ts_ntz

SYSTEMS = ["ERP", "WMS", "OMS"]
DEFAULT_CUTOFF = "2025-12-31 23:59:59.999999"


def code_lookup(code_map: DataFrame, field: str, system: str | None = None) -> DataFrame:
    """(system, source_code) -> code for one field of the code map.

    The map holds a few dozen rows per field and is broadcast.
    """
    m = code_map.where(F.col("field") == F.lit(field))
    if system is not None:
        m = m.where(F.col("system") == F.lit(system))
    return F.broadcast(m.select("system", "source_code", "code").distinct())


def standardise_records(snapshots: DataFrame, code_map: DataFrame) -> DataFrame:
    """One row per record_id with shared warehouse and status codes.

    Unmatched codes stay null and the row is kept with ``mapped`` false, so
    it can be sent to review rather than silently dropped.
    """
    # Resent records are exact copies: a hash-aggregated distinct keeps one.
    recs = (snapshots.distinct()
            .withColumn("system", std_code("system"))
            .withColumn("sku", std_code("sku"))
            .withColumn("_wh", F.trim("warehouse"))
            .withColumn("_st", F.trim("status")))
    wh = code_lookup(code_map, "warehouse").withColumnsRenamed(
        {"system": "_ws", "source_code": "_wsrc", "code": "warehouse_code"})
    st = code_lookup(code_map, "status").withColumnsRenamed(
        {"system": "_ss", "source_code": "_ssrc", "code": "status_code"})
    j = (recs
         .join(wh, (F.col("system") == F.col("_ws")) & (F.col("_wh") == F.col("_wsrc")), "left")
         .join(st, (F.col("system") == F.col("_ss")) & (F.col("_st") == F.col("_ssrc")), "left"))
    mapped = (F.col("warehouse_code").isNotNull() & F.col("status_code").isNotNull()
              & F.col("system").isin(*SYSTEMS))
    return j.select("record_id", "system", "sku", "warehouse_code", "status_code", "ts",
                    "units", "received_at", mapped.alias("mapped"))


def unmapped_records(standardised: DataFrame) -> DataFrame:
    """Rows whose system, warehouse or status code has no mapping: the review output."""
    return standardised.where(~F.col("mapped"))


def align_cutoff(standardised: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                 before: bool = False) -> DataFrame:
    """Latest mapped record at (or, with ``before``, strictly before) the cut-off
    per system, SKU and warehouse; ties on time go to the greater record_id.

    An as-of selection written as one aggregate of ``max(struct(ts, id, ...))``.
    Arrival time is not used.
    """
    limit = ts_ntz(cutoff)
    cond = (F.col("ts") < limit) if before else (F.col("ts") <= limit)
    kept = standardised.where(F.col("mapped") & F.col("units").isNotNull() & cond)
    latest = kept.groupBy("system", "sku", "warehouse_code").agg(
        F.max(F.struct("ts", "record_id", "units", "status_code")).alias("v"))
    return latest.select("system", "sku", F.col("warehouse_code").alias("warehouse"),
                         F.col("v.record_id").alias("record_id"), F.col("v.ts").alias("ts"),
                         F.col("v.units").alias("units"), F.col("v.status_code").alias("status"))


def match_systems(aligned: DataFrame, products_current: DataFrame) -> DataFrame:
    """ERP, WMS and OMS quantities side by side per SKU and warehouse.

    Written as one conditional aggregate over the union of the three
    systems instead of two full outer joins: one shuffle on the pair key.
    A missing side counts as 0 and is flagged.
    """
    def pick(system, c):
        return F.max(F.when(F.col("system") == F.lit(system), F.col(c)))

    side = aligned.groupBy("sku", "warehouse").agg(
        pick("ERP", "units").alias("_erp"), pick("WMS", "units").alias("_wms"),
        pick("OMS", "units").alias("_oms"),
        F.max((F.col("system") == "ERP")).alias("has_erp"),
        F.max((F.col("system") == "WMS")).alias("has_wms"),
        F.max((F.col("system") == "OMS")).alias("has_oms"),
        pick("WMS", "status").alias("wms_status"), pick("ERP", "status").alias("erp_status"))
    costs = products_current.select("sku", F.col("unit_cost").alias("_cost"))
    j = side.join(costs, "sku", "left")
    return j.select(
        "sku", "warehouse",
        F.coalesce("_erp", F.lit(0)).cast("bigint").alias("erp"),
        F.coalesce("_wms", F.lit(0)).cast("bigint").alias("wms"),
        F.coalesce("_oms", F.lit(0)).cast("bigint").alias("oms"),
        "has_erp", "has_wms", "has_oms", "wms_status", "erp_status",
        F.coalesce("_cost", F.lit(0.0)).alias("unit_cost"))
