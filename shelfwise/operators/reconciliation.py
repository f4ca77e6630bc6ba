"""Three-system stock reconciliation: classify matched positions into
exceptions, keep the exception register current from its change log, and
report on any scope of the exception book.

The register is a mergeable state: each exception's fields are maxima of
(seq, value) structs plus the set of update numbers seen. Merging two states
is the same aggregate over their union, so applying the change log in any
order or batches gives the same register, and a streaming job can fold
micro-batches into it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expr import date_lit, lookup, micros_between, rnd, std_code, ts_ntz
from shelfwise.functions.policy import (AGE_BANDS, AUTO_RESOLVABLE, EXCEPTION_TYPES, TRAIL_TITLES,
                                        VALIDATION_STEP)
from shelfwise.operators.common import filter_optional, global_position, severity_label, sort_keys
from shelfwise.operators.stock_feeds import code_lookup

TYPE_NAMES = [t for t, _, _ in EXCEPTION_TYPES]
DEFAULT_CAUSE = {t: c for t, c, _ in EXCEPTION_TYPES}
DEFAULT_ACTION = {t: a for t, _, a in EXCEPTION_TYPES}


# ---------------------------------------------------------------- classification

def classify_exceptions(matched: DataFrame, tolerance: int = 0, min_allocated: int = 0) -> DataFrame:
    """Exception type, default root cause and action per matched position.

    First match: no variance with allocations pending -> Allocation pending;
    no variance -> not an exception (dropped); Sellable with no WMS stock ->
    Status mismatch; In transit -> Delayed movement; Blocked -> Integration
    defect; otherwise Count variance. The thresholds are parameters.
    """
    variance = F.col("erp") - F.col("wms")
    status = F.coalesce(F.col("wms_status"), F.col("erp_status"))
    balanced = F.abs(variance) <= tolerance
    exc = (F.when(balanced & (F.col("oms") > min_allocated), F.lit("Allocation pending"))
           .when(balanced, F.lit(None).cast("string"))
           .when((status == "Sellable") & (F.col("wms") == 0), F.lit("Status mismatch"))
           .when(status == "In transit", F.lit("Delayed movement"))
           .when(status == "Blocked", F.lit("Integration defect"))
           .otherwise(F.lit("Count variance")))
    out = matched.withColumn("variance", variance).withColumn("status", status).withColumn("exc_type", exc)
    out = out.where(F.col("exc_type").isNotNull())
    return (out.withColumn("root_cause", lookup("exc_type", DEFAULT_CAUSE))
            .withColumn("action", lookup("exc_type", DEFAULT_ACTION)))


def reconciliation_exceptions(matched: DataFrame) -> DataFrame:
    """Exceptions with availability, variance and value at stake."""
    c = classify_exceptions(matched)
    return c.select("sku", "warehouse", "erp", "wms", "oms",
                    F.greatest(F.lit(0).cast("bigint"), F.col("wms") - F.col("oms")).alias("available"),
                    "variance", (F.abs(F.col("variance")) * F.col("unit_cost")).alias("value"),
                    "status", "exc_type", "root_cause", "action")


# ---------------------------------------------------------------- register

def register_state(updates: DataFrame) -> DataFrame:
    """Fold change-log rows into per-exception mergeable state.

    Repeated deliveries of an update are exact copies and fold away: maxima
    ignore them and the update numbers are kept as a set.
    """
    def latest_non_null(c):
        return F.max(F.when(F.col(c).isNotNull(), F.struct("seq", c))).alias(f"_{c}")

    return updates.groupBy("exception_id").agg(
        F.max(F.struct("seq", "sku", "warehouse", "exc_type", "opened_on", "state", "closed_on",
                       "value", "updated_at")).alias("_cur"),
        latest_non_null("value"), latest_non_null("root_cause"), latest_non_null("action"),
        F.collect_set("seq").alias("_seqs"),
        F.collect_set(F.when(F.col("state") == "reopened", F.col("seq"))).alias("_reopen_seqs"))


def merge_register_state(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two register states (either may be from any subset of the log)."""
    both = current.unionByName(incoming)
    return both.groupBy("exception_id").agg(
        F.max("_cur").alias("_cur"), F.max("_value").alias("_value"),
        F.max("_root_cause").alias("_root_cause"), F.max("_action").alias("_action"),
        F.array_distinct(F.flatten(F.collect_list("_seqs"))).alias("_seqs"),
        F.array_distinct(F.flatten(F.collect_list("_reopen_seqs"))).alias("_reopen_seqs"))


def register_view(state: DataFrame) -> DataFrame:
    """The register table: one row per exception in its current state."""
    return state.select(
        "exception_id", F.col("_cur.sku").alias("sku"), F.col("_cur.warehouse").alias("warehouse"),
        F.col("_cur.exc_type").alias("exc_type"), F.col("_cur.opened_on").alias("opened_on"),
        F.col("_cur.state").alias("state"), F.col("_cur.closed_on").alias("closed_on"),
        F.coalesce(F.col("_cur.value"), F.col("_value.value")).alias("value"),
        F.col("_root_cause.root_cause").alias("root_cause"), F.col("_action.action").alias("action"),
        F.size("_seqs").cast("bigint").alias("updates"),
        F.size("_reopen_seqs").cast("bigint").alias("reopen_count"))


def exception_register(updates: DataFrame) -> DataFrame:
    return register_view(register_state(updates))


# ---------------------------------------------------------------- exception book

def exception_book(register: DataFrame, exceptions: DataFrame, as_of: str = "2026-01-01",
                   high_value: float = 300.0, medium_age: int = 3) -> DataFrame:
    """Current exceptions with age, priority, recurrence and matched quantities.

    Recurrence is counted with an aggregate joined back on SKU (not a
    window), so a hot SKU does not put its exceptions through a single task.
    """
    value = F.coalesce(F.col("value"), F.lit(0.0))
    age = F.datediff(date_lit(as_of), F.col("opened_on")).cast("int")
    prio = (F.when(value >= high_value, F.lit("High")).when(age >= medium_age, F.lit("Medium"))
            .otherwise(F.lit("Low")))
    occ = register.groupBy("sku").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    pos = exceptions.select("sku", "warehouse", F.col("erp").alias("_erp"), F.col("wms").alias("_wms"),
                            F.col("oms").alias("_oms"), F.col("status"))
    b = (register.withColumn("value", value).withColumn("age", age).withColumn("priority", prio)
         .withColumn("resolved", F.col("state") == "resolved")
         .join(occ, "sku", "left")
         .join(pos, ["sku", "warehouse"], "left"))
    b = b.select("exception_id", "sku", "warehouse", "exc_type", "status",
                 F.coalesce("_erp", F.lit(0)).cast("bigint").alias("erp"),
                 F.coalesce("_wms", F.lit(0)).cast("bigint").alias("wms"),
                 F.coalesce("_oms", F.lit(0)).cast("bigint").alias("oms"),
                 "value", "age", "resolved", "priority", "occurrences", "action", "root_cause")
    return b.withColumn("variance", F.col("erp") - F.col("wms"))


def ranked_book(book: DataFrame) -> DataFrame:
    """The book with each exception's rank within its priority: most recurrent SKU first, then
    value. The rank comes from a distributed global position, as there are only three priorities."""
    prio_ord = F.when(F.col("priority") == "High", 0).when(F.col("priority") == "Medium", 1).otherwise(2)
    ranked = global_position(book.withColumn("_p", prio_ord),
                             [F.col("_p"), F.col("occurrences").desc(), F.col("value").desc(),
                              F.col("exception_id").asc()], "_gpos")
    first = ranked.groupBy("_p").agg(F.min("_gpos").alias("_first"))
    ranked = ranked.join(F.broadcast(first), "_p").withColumn(
        "priority_rank", (F.col("_gpos") - F.col("_first") + 1).cast("bigint"))
    return ranked.drop("_p", "_gpos", "_first")


BOOK_COLUMNS = ["exception_id", "sku", "warehouse", "exc_type", "status", "erp", "wms", "oms", "variance",
                "value", "age", "resolved", "priority", "occurrences", "priority_rank", "action"]
SCOPE_COLUMNS = ["exception_id", "sku", "warehouse", "exc_type", "status", "variance", "value", "age",
                 "resolved", "priority", "action"]


def age_band_filter(band: str) -> Column:
    for name, lo, hi in AGE_BANDS:
        if name == band:
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("age") >= lo)
            if hi is not None:
                cond = cond & (F.col("age") <= hi)
            return cond
    raise ValueError(f"unknown age band {band!r}")


def exception_scope(book: DataFrame, warehouse: str | None = None, status: str | None = None,
                    exc_type: str | None = None, priority: str | None = None,
                    age_band: str | None = None) -> DataFrame:
    """Rows of the book passing every set filter (None = no filter)."""
    book = filter_optional(book, warehouse=warehouse, status=status, exc_type=exc_type, priority=priority)
    if age_band is not None:
        book = book.where(age_band_filter(age_band))
    return book


# ---------------------------------------------------------------- scope views

def _per_warehouse_and_all(scope: DataFrame, aggs: list[Column]) -> DataFrame:
    """Aggregates per warehouse plus an overall row (warehouse null) that
    exists even for an empty scope."""
    per = scope.groupBy("warehouse").agg(*aggs)
    total = scope.agg(*aggs).select(F.lit(None).cast("string").alias("warehouse"), "*")
    return per.unionByName(total)


def variance_totals(scope: DataFrame) -> DataFrame:
    z = F.lit(0).cast("bigint")
    aggs = [F.coalesce(F.sum("erp"), z).cast("bigint").alias("erp"),
            F.coalesce(F.sum("wms"), z).cast("bigint").alias("wms"),
            F.coalesce(F.sum("oms"), z).cast("bigint").alias("oms"),
            F.coalesce(F.sum("variance"), z).cast("bigint").alias("net"),
            F.coalesce(F.sum(F.abs("variance")), z).cast("bigint").alias("gross"),
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("exposure")]
    return _per_warehouse_and_all(scope, aggs)


def exception_kpis(scope: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    resolved = F.count(F.when(F.col("resolved"), 1))
    aggs = [n.cast("bigint").alias("n"),
            F.count(F.when(~F.col("resolved"), 1)).cast("bigint").alias("open"),
            F.count(F.when(F.col("priority") == "High", 1)).cast("bigint").alias("high"),
            F.count(F.when((F.col("age") > 7) & ~F.col("resolved"), 1)).cast("bigint").alias("past_sla"),
            F.coalesce(rnd(F.try_divide(resolved, n) * 100), F.lit(0)).cast("bigint").alias("resolution_rate")]
    return _per_warehouse_and_all(scope, aggs)


def reconciliation_impact(scope: DataFrame) -> DataFrame:
    return scope.agg(
        F.coalesce(F.sum(F.abs("variance")), F.lit(0)).cast("bigint").alias("gross"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("exposure"),
        F.count(F.when((F.col("age") > 7) & ~F.col("resolved"), 1)).cast("bigint").alias("past_sla"),
        F.count(F.when(F.col("exc_type").isin(*AUTO_RESOLVABLE), 1)).cast("bigint").alias("auto_resolvable"))


def _fixed_rows(scope: DataFrame, ord_name: str, label: str, values: list[str], conds: list[Column],
                value_name: str, measure: Column | None) -> DataFrame:
    """One row per entry of a fixed list with its count (or ``measure`` sum),
    zero when absent: a single global aggregate of conditional sums, so an
    empty scope still yields every row."""
    def agg(c):
        if measure is None:
            return F.count(F.when(c, 1)).cast("bigint")
        return F.coalesce(F.sum(F.when(c, measure)), F.lit(0.0))

    a = scope.agg(*[agg(c).alias(f"_v{i}") for i, c in enumerate(conds)])
    return a.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias(ord_name), F.lit(v).alias(label), F.col(f"_v{i}").alias(value_name))
        for i, v in enumerate(values)])))


def exceptions_by_type(scope: DataFrame) -> DataFrame:
    return _fixed_rows(scope, "type_ord", "exc_type", TYPE_NAMES,
                       [F.col("exc_type") == t for t in TYPE_NAMES], "exceptions", None)


def exposure_by_type(scope: DataFrame) -> DataFrame:
    return _fixed_rows(scope, "type_ord", "exc_type", TYPE_NAMES,
                       [F.col("exc_type") == t for t in TYPE_NAMES], "exposure", F.col("value"))


def exception_ageing(scope: DataFrame) -> DataFrame:
    names = [n for n, _, _ in AGE_BANDS]
    return _fixed_rows(scope, "band_ord", "band", names, [age_band_filter(n) for n in names],
                       "exceptions", None)


def system_balances(scope: DataFrame) -> DataFrame:
    a = scope.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("erp", "wms", "oms")])
    return a.select(F.inline(F.array(*[F.struct(F.lit(s).alias("system"), F.col(c).alias("units"))
                                       for s, c in (("ERP", "erp"), ("WMS", "wms"), ("OMS", "oms"))])))


def repeat_score(scope: DataFrame, n: int = 5) -> DataFrame:
    """Age-based score of the first n exceptions by id (a distributed top-n)."""
    first = scope.orderBy("exception_id").limit(n)
    w = Window.orderBy("exception_id")  # at most n rows
    return first.select(F.row_number().over(w).cast("int").alias("pos"), "exception_id",
                        F.regexp_replace("sku", "^[A-Z]+-", "").alias("label"),
                        F.greatest(F.lit(1).cast("bigint"), rnd(F.col("age") / 2)).cast("bigint").alias("score"))


def _top_struct() -> Column:
    return F.max(F.struct(F.col("value"), (-F.col("exception_id")).alias("_neg_id"),
                          F.col("exception_id"), F.col("sku"), F.col("exc_type")))


def top_exposure(scope: DataFrame) -> DataFrame:
    per = scope.groupBy("warehouse").agg(_top_struct().alias("t"))
    total = scope.agg(_top_struct().alias("t")).select(F.lit(None).cast("string").alias("warehouse"), "t")
    both = per.unionByName(total).where(F.col("t").isNotNull())
    return both.select("warehouse", F.col("t.exception_id").alias("exception_id"), F.col("t.sku").alias("sku"),
                       F.col("t.exc_type").alias("exc_type"), F.col("t.value").alias("value"))


def reconciliation_highlights(scope: DataFrame) -> DataFrame:
    a = scope.agg(
        F.count(F.when(F.col("exc_type") == "Delayed movement", 1)).cast("bigint").alias("delayed"),
        F.count(F.when(F.col("exc_type") == "Allocation pending", 1)).cast("bigint").alias("pending"),
        _top_struct().alias("t"),
        F.coalesce(F.sum(F.abs("variance")), F.lit(0)).cast("bigint").alias("gross"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("exposure"))
    return a.select("delayed", "pending", F.col("t.exception_id").alias("top_exception_id"),
                    F.col("t.sku").alias("top_sku"), F.col("t.value").alias("top_value"), "gross", "exposure")


def exception_queue(scope: DataFrame, action: str | None = None, sort: str = "sku",
                    ascending: bool = True) -> DataFrame:
    q = scope if action is None else scope.where(F.col("action") == F.lit(action))
    ranked = global_position(q, sort_keys(sort, ascending, ["exception_id"]))
    severity = severity_label("priority")
    return ranked.select("pos", "exception_id", "sku", "warehouse", "erp", "wms", "oms",
                         F.greatest(F.lit(0).cast("bigint"), F.col("wms") - F.col("oms")).alias("available"),
                         "variance", "value", "exc_type", "age", "priority", "action", severity.alias("severity"))


def investigation_trail(scope: DataFrame) -> DataFrame:
    cause = F.coalesce(F.col("root_cause"), lookup("exc_type", DEFAULT_CAUSE))
    evidence = F.format_string("ERP %d, WMS %d, allocated %d", F.col("erp"), F.col("wms"), F.col("oms"))
    details = [F.col("exc_type"), evidence, cause, F.lit(VALIDATION_STEP), F.coalesce(F.col("action"), F.lit(""))]
    return scope.select("exception_id", F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(t).alias("title"), d.alias("detail"))
        for i, (t, d) in enumerate(zip(TRAIL_TITLES, details))])))


# ---------------------------------------------------------------- history

def exception_history(updates: DataFrame, start: str = "2024-01-01", end: str = "2025-12-31") -> DataFrame:
    """Daily open and cumulative resolved counts, and exceptions opened that day.

    Each exception contributes a +1/-1 delta on the days its state class
    changes (the latest update number known by that day decides); the daily
    deltas are summed over all exceptions and accumulated along the calendar.
    """
    u = updates.select("exception_id", "seq", F.to_date("updated_at").alias("day"), "state")
    per_day = u.groupBy("exception_id", "day").agg(F.max(F.struct("seq", "state")).alias("_m"))
    w = Window.partitionBy("exception_id").orderBy("day")
    known = per_day.withColumn("_known", F.max("_m").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    st = F.col("_known.state")
    known = (known.withColumn("_open", F.when(st.isin("open", "reopened"), 1).otherwise(0))
             .withColumn("_res", F.when(st == "resolved", 1).otherwise(0)))
    known = (known.withColumn("_d_open", F.col("_open") - F.coalesce(F.lag("_open").over(w), F.lit(0)))
             .withColumn("_d_res", F.col("_res") - F.coalesce(F.lag("_res").over(w), F.lit(0))))
    start_d = date_lit(start)
    deltas = (known.where(F.col("day") <= date_lit(end))
              .withColumn("day", F.greatest(F.col("day"), start_d))
              .groupBy("day").agg(F.sum("_d_open").alias("_do"), F.sum("_d_res").alias("_dr")))
    reg = updates.groupBy("exception_id").agg(F.max(F.struct("seq", "opened_on")).alias("_c"))
    opened = reg.groupBy(F.col("_c.opened_on").alias("day")).agg(F.count(F.lit(1)).alias("_opened"))
    spark = updates.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(start_d, date_lit(end))).alias("day"))
    j = days.join(deltas, "day", "left").join(opened, "day", "left")
    # One row per calendar day: the running sum runs over a bounded table.
    cw = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return j.select("day", F.sum(F.coalesce("_do", F.lit(0))).over(cw).cast("bigint").alias("open"),
                    F.sum(F.coalesce("_dr", F.lit(0))).over(cw).cast("bigint").alias("resolved"),
                    F.coalesce("_opened", F.lit(0)).cast("bigint").alias("opened"))


def resolution_trend(history: DataFrame, scope: DataFrame, today: str = "2025-12-31", days: int = 6) -> DataFrame:
    t = date.fromisoformat(today)
    first = t - timedelta(days=days)
    past = (history.where((F.col("day") >= date_lit(first.isoformat())) & (F.col("day") < date_lit(today)))
            .select(F.datediff("day", date_lit(first.isoformat())).cast("int").alias("pos"), "day", "open", "resolved"))
    now = scope.agg(F.count(F.when(~F.col("resolved"), 1)).cast("bigint").alias("open"),
                    F.count(F.when(F.col("resolved"), 1)).cast("bigint").alias("resolved")).select(
        F.lit(days).cast("int").alias("pos"), date_lit(today).alias("day"), "open", "resolved")
    return past.unionByName(now)


# ---------------------------------------------------------------- movements

def standard_movements(movements: DataFrame, code_map: DataFrame, keep_unmapped: bool) -> DataFrame:
    """Movements once per id, SKU standardised, warehouse mapped to the shared code."""
    wh = code_lookup(code_map, "warehouse", "WMS").select(F.col("source_code").alias("_src"),
                                                          F.col("code").alias("_code"))
    # Repeated movement ids are exact copies: a hash-aggregated distinct keeps one.
    m = (movements.drop("note").distinct().withColumn("sku", std_code("sku"))
         .withColumn("_src", F.trim("warehouse")))
    m = m.join(wh, "_src", "left" if keep_unmapped else "inner")
    return m.drop("_src", "warehouse").withColumnRenamed("_code", "warehouse")


def transfer_matching(movements: DataFrame, code_map: DataFrame, as_of: str = "2026-01-01",
                      overdue_days: int = 14) -> DataFrame:
    """Pair each transfer out with the earliest transfer in of the same reference."""
    m = standard_movements(movements, code_map, keep_unmapped=True).where(F.col("ref").isNotNull())
    def first(kind):
        return F.min(F.when(F.col("kind") == kind, F.struct("ts", "movement_id", "sku", "warehouse", "units")))
    p = m.groupBy("ref").agg(first("transfer_out").alias("o"), first("transfer_in").alias("i"))
    p = p.where(F.col("o").isNotNull())
    arrived = F.col("i").isNotNull()
    hours = micros_between(F.col("o.ts"), F.col("i.ts")) / F.lit(3_600_000_000.0)
    limit = ts_ntz((date.fromisoformat(as_of) - timedelta(days=overdue_days)).isoformat())
    return p.select("ref", F.col("o.sku").alias("sku"), F.col("o.warehouse").alias("from_warehouse"),
                    F.col("i.warehouse").alias("to_warehouse"), F.col("o.units").alias("out_units"),
                    F.col("i.units").alias("in_units"), F.col("o.ts").alias("out_ts"), F.col("i.ts").alias("in_ts"),
                    F.when(arrived, hours).alias("transit_hours"), arrived.alias("arrived"),
                    F.coalesce(arrived & (F.col("i.units") < F.col("o.units")), F.lit(False)).alias("short"),
                    (~arrived & (F.col("o.ts") < limit)).alias("overdue"))


def stock_waterfall(movements: DataFrame, code_map: DataFrame, start: str = "2025-10-01",
                    end: str = "2026-01-01", with_times: bool = False) -> DataFrame:
    """Opening count + receipts - sales + transfers + adjustments against the closing count.
    ``with_times`` adds when the two counts were taken, opened_at and closed_at."""
    m = (standard_movements(movements, code_map, keep_unmapped=False)
         .withColumn("units", F.coalesce("units", F.lit(0))))
    s, e = ts_ntz(start), ts_ntz(end)
    is_count = F.col("kind") == "count"
    counts = m.groupBy("sku", "warehouse").agg(
        F.max(F.when(is_count & (F.col("ts") < s), F.struct("ts", "movement_id", "units"))).alias("_o"),
        F.max(F.when(is_count & (F.col("ts") >= s) & (F.col("ts") < e),
                     F.struct("ts", "movement_id", "units"))).alias("_a"))
    counts = counts.where(F.col("_o").isNotNull() & F.col("_a").isNotNull())
    between = m.join(counts, ["sku", "warehouse"]).where(
        (F.col("ts") > F.col("_o.ts")) & (F.col("ts") < F.col("_a.ts")))
    def total(kind):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("units"))), F.lit(0)).cast("bigint")
    flows = between.groupBy("sku", "warehouse").agg(
        total("receipt").alias("receipts"), total("dispatch").alias("sales"),
        (total("transfer_in") - total("transfer_out")).alias("movements"), total("adjustment").alias("adjustments"))
    j = counts.join(flows, ["sku", "warehouse"], "left")
    z = F.lit(0).cast("bigint")
    j = j.select("sku", "warehouse", F.col("_o.units").cast("bigint").alias("opening"),
                 *[F.coalesce(c, z).alias(c) for c in ("receipts", "sales", "movements", "adjustments")],
                 F.col("_a.units").cast("bigint").alias("actual"),
                 *([F.col("_o.ts").alias("opened_at"), F.col("_a.ts").alias("closed_at")] if with_times else []))
    calc = F.col("opening") + F.col("receipts") - F.col("sales") + F.col("movements") + F.col("adjustments")
    return j.select("sku", "warehouse", "opening", "receipts", "sales", "movements", "adjustments",
                    calc.alias("calculated"), "actual", (calc - F.col("actual")).alias("unexplained"),
                    *(["opened_at", "closed_at"] if with_times else []))
