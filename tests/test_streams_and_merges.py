"""Streaming jobs and incremental merges: the same final tables whatever the
batch split, and across a stop and restart."""

import tempfile

from pyspark.sql import functions as F

from shelfwise.operators import demand
from shelfwise.plans import weekly_merge
from shelfwise.plans.context import Retail
from shelfwise.sources.tables import read_table
from shelfwise.streaming import sales_stream, stock_levels


def _slices(df, n_files, order):
    rows = sorted(df.collect(), key=lambda r: tuple(r[c] for c in order))
    step = max(1, len(rows) // n_files + 1)
    return [rows[i:i + step] for i in range(0, len(rows), step)]


def _land(spark, schema, slices, folder, first=0):
    """Write slices of a feed as landing files, one file per slice."""
    for i, rows in enumerate(slices, start=first):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:04d}")


def _brute_levels(rows):
    """Movements applied one by one in (ts, id) order."""
    sign = {"receipt": 1, "transfer_in": 1, "dispatch": -1, "transfer_out": -1, "adjustment": 1}
    out = {}
    for r in sorted({r.movement_id: r for r in rows}.values(), key=lambda r: (r.ts, r.movement_id)):
        key = (r.sku, r.warehouse)
        level, n, last = out.get(key, (0, 0, None))
        level = r.units if r.kind == "count" else level + sign[r.kind] * r.units
        out[key] = (level, n + 1, r.ts)
    return out


def test_stock_levels_match_brute_force_across_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="levels-")
    moves = read_table(spark, sf0001, "stock_movements")
    code_map = read_table(spark, sf0001, "code_map")
    feed = moves.drop("note")
    parts = _slices(feed, 4, ["ts", "movement_id"])
    parts.reverse()
    # Newest first: the first run sees the later half of the journal, the second resumes from the checkpoint.
    _land(spark, feed.schema, parts[:2], f"{work}/landing")
    for landed in (2, len(parts)):
        if landed > 2:
            _land(spark, feed.schema, parts[2:], f"{work}/landing", first=2)
        q = stock_levels.start_stock_level_stream(spark, f"{work}/landing/part=*", code_map, f"{work}/out",
                                                  f"{work}/ckpt", max_files=1)
        q.awaitTermination()
    got = {(r.sku, r.warehouse): (r.level, r.movements, r.last_ts)
           for r in stock_levels.current_levels(spark, f"{work}/out").collect()}
    prepared = stock_levels.prepare_movements(moves, code_map).collect()
    assert got == _brute_levels(prepared)


def test_sales_stream_restart_gives_same_table(spark, sf0001):
    work = tempfile.mkdtemp(prefix="salesstream-")
    lines = read_table(spark, sf0001, "pos_lines")
    products, stores = read_table(spark, sf0001, "products"), read_table(spark, sf0001, "stores")
    parts = _slices(lines, 6, ["loaded_at", "line_id"])
    src = f"{work}/landing/part=*"
    parts.reverse()
    # Newest deliveries first. Stop after half of the feed, land the rest, restart from the checkpoint,
    # then restart once more with nothing new: no line is lost or written twice.
    _land(spark, lines.schema, parts[:3], f"{work}/landing")
    for step in range(3):
        if step == 1:
            _land(spark, lines.schema, parts[3:], f"{work}/landing", first=3)
        q = sales_stream.start_sales_stream(spark, src, products, stores, f"{work}/out", f"{work}/ckpt",
                                            max_files=1)
        q.awaitTermination()
    got = sales_stream.stream_lines(spark, f"{work}/out")
    assert got.count() == got.select("line_id").distinct().count()
    late = F.timestamp_diff("MICROSECOND", F.col("sold_at"), F.col("loaded_at")) > 7 * 86_400_000_000
    valid = Retail(spark, sf0001).sales()
    expected = valid.where(~late).select(*sales_stream.STREAM_COLUMNS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    dropped = sales_stream.stream_late_counts(spark, f"{work}/out").agg(F.sum("late_lines")).collect()[0][0] or 0
    assert dropped == valid.where(late).count()


def test_weekly_merge_any_split(spark, sf0001):
    valid = Retail(spark, sf0001).sales()
    hist = demand.demand_history(valid).where("lines > 0")
    for grain in ("year", "quarter"):
        work = tempfile.mkdtemp(prefix=f"weekly-{grain}-")
        table = weekly_merge.replay_loads(spark, valid, f"{work}/t", f"{work}/l", grain)
        assert table.drop("last_loaded").exceptAll(hist).count() == 0
        assert hist.exceptAll(table.drop("last_loaded")).count() == 0
    # Re-applying lines already merged changes nothing.
    weekly_merge.merge_weekly_batch(spark, valid, f"{work}/t", f"{work}/l", 999)
    again = weekly_merge.weekly_table(spark, f"{work}/t")
    assert again.drop("last_loaded").exceptAll(hist).count() == 0


def test_sla_alerts_any_batches_and_restart(spark, sf0001):
    from shelfwise.plans.oracles import sql_text
    from shelfwise.streaming import sla_alerts
    from tests.compare import assert_same, duck

    work = tempfile.mkdtemp(prefix="sla-")
    until = "2025-12-31 23:59:59.999999"
    log = read_table(spark, sf0001, "exception_updates")
    # Land the change log newest first, in four files, with a stop after the first two.
    parts = list(reversed(_slices(log, 4, ["updated_at", "exception_id", "seq"])))
    _land(spark, log.schema, parts[:2], f"{work}/landing")
    src = f"{work}/landing/part=*"
    sla_alerts.start_sla_alert_stream(spark, src, f"{work}/out", f"{work}/ckpt", until=until, max_files=1).awaitTermination()
    _land(spark, log.schema, parts[2:], f"{work}/landing", first=2)
    sla_alerts.start_sla_alert_stream(spark, src, f"{work}/out", f"{work}/ckpt", until=until, max_files=1).awaitTermination()
    cols, rows = duck(sf0001, sql_text("sla_breaches"))
    assert_same(sla_alerts.current_alerts(spark, f"{work}/out", until), cols, rows, ["exception_id"])
    events = spark.read.parquet(f"{work}/out/events")
    assert events.where("event = 'raised'").count() >= len(rows)


def test_weekly_merge_retried_batch_applies_once(spark, sf0001):
    valid = Retail(spark, sf0001).sales()
    hist = demand.demand_history(valid).where("lines > 0")
    work = tempfile.mkdtemp(prefix="weekly-retry-")
    table, ledger = f"{work}/t", f"{work}/l"
    weekly_merge.merge_weekly_batch(spark, valid.where("year(loaded_at) = 2024"), table, ledger, 0)
    rest = valid.where("year(loaded_at) > 2024")
    # The same batch run twice, as after a failure once its stage was complete.
    weekly_merge.merge_weekly_batch(spark, rest, table, ledger, 1)
    weekly_merge.merge_weekly_batch(spark, rest, table, ledger, 1)
    got = weekly_merge.weekly_table(spark, table).drop("last_loaded")
    assert got.exceptAll(hist).count() == 0 and hist.exceptAll(got).count() == 0
