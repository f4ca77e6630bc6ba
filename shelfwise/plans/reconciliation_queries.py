"""Named reconciliation queries over the stock feeds and the exception log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import reconciliation as rec
from shelfwise.operators import stock_feeds
from shelfwise.plans.context import Retail


def _matched(r: Retail) -> DataFrame:
    return stock_feeds.match_systems(r.aligned(), r.products_current)


def _exceptions(r: Retail) -> DataFrame:
    return rec.reconciliation_exceptions(_matched(r))


def _book(r: Retail) -> DataFrame:
    return rec.exception_book(rec.exception_register(r.feeds.exception_updates), _exceptions(r))


def standardise_records(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).standardised_records


def align_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).aligned()


def match_systems(spark: SparkSession, root: str) -> DataFrame:
    return _matched(Retail(spark, root))


def classify_exceptions(spark: SparkSession, root: str) -> DataFrame:
    c = rec.classify_exceptions(_matched(Retail(spark, root)))
    return c.select("sku", "warehouse", "variance", "status", "exc_type", "root_cause", "action")


def reconciliation_run(spark: SparkSession, root: str) -> DataFrame:
    return _exceptions(Retail(spark, root))


def exception_register_upsert(spark: SparkSession, root: str) -> DataFrame:
    return rec.exception_register(Retail(spark, root).feeds.exception_updates)


def prioritise_exceptions(spark: SparkSession, root: str) -> DataFrame:
    return rec.ranked_book(_book(Retail(spark, root))).select(*rec.BOOK_COLUMNS)


def exception_scope(spark: SparkSession, root: str) -> DataFrame:
    return rec.exception_scope(_book(Retail(spark, root))).select(*rec.SCOPE_COLUMNS)


def exception_history(spark: SparkSession, root: str) -> DataFrame:
    return rec.exception_history(Retail(spark, root).feeds.exception_updates)


def transfer_matching(spark: SparkSession, root: str) -> DataFrame:
    f = Retail(spark, root).feeds
    return rec.transfer_matching(f.stock_movements, f.code_map)


def stock_waterfall(spark: SparkSession, root: str) -> DataFrame:
    f = Retail(spark, root).feeds
    return rec.stock_waterfall(f.stock_movements, f.code_map)


def variance_totals(spark: SparkSession, root: str) -> DataFrame:
    return rec.variance_totals(_book(Retail(spark, root)))


def exception_kpis(spark: SparkSession, root: str) -> DataFrame:
    return rec.exception_kpis(_book(Retail(spark, root)))


def reconciliation_impact(spark: SparkSession, root: str) -> DataFrame:
    return rec.reconciliation_impact(_book(Retail(spark, root)))


def exceptions_by_type(spark: SparkSession, root: str) -> DataFrame:
    return rec.exceptions_by_type(_book(Retail(spark, root)))


def exposure_by_type(spark: SparkSession, root: str) -> DataFrame:
    return rec.exposure_by_type(_book(Retail(spark, root)))


def exception_ageing(spark: SparkSession, root: str) -> DataFrame:
    return rec.exception_ageing(_book(Retail(spark, root)))


def resolution_trend(spark: SparkSession, root: str) -> DataFrame:
    r = Retail(spark, root)
    return rec.resolution_trend(rec.exception_history(r.feeds.exception_updates), _book(r))


def system_balances(spark: SparkSession, root: str) -> DataFrame:
    return rec.system_balances(_book(Retail(spark, root)))


def repeat_score(spark: SparkSession, root: str) -> DataFrame:
    return rec.repeat_score(_book(Retail(spark, root)))


def top_exposure(spark: SparkSession, root: str) -> DataFrame:
    return rec.top_exposure(_book(Retail(spark, root)))


def reconciliation_highlights(spark: SparkSession, root: str) -> DataFrame:
    return rec.reconciliation_highlights(_book(Retail(spark, root)))


def exception_queue(spark: SparkSession, root: str) -> DataFrame:
    return rec.exception_queue(_book(Retail(spark, root)))


def investigation_trail(spark: SparkSession, root: str) -> DataFrame:
    return rec.investigation_trail(_book(Retail(spark, root)))
