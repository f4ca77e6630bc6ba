"""Shared derived inputs of the named queries.

A ``Retail`` object holds the lazy plans every job starts from (clean sales,
current products, aligned stock, ...). Nothing is computed until an action;
Catalyst sees one plan per query and prunes what it does not need.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import demand, masters, sales, stock_feeds
from shelfwise.sources.tables import Feeds

DEFAULT_AS_OF = "2026-01-01 00:00:00"


def just_before(ts: str) -> str:
    return (datetime.fromisoformat(ts) - timedelta(microseconds=1)).isoformat(sep=" ")


class Retail:
    """``clean_sales`` names the table that the sales ingest wrote; without it the raw till feed is read."""

    def __init__(self, spark: SparkSession, root: str, clean_sales: str | None = None):
        self.spark = spark
        self.clean_sales = clean_sales
        self.feeds = Feeds(spark, root)

    @cached_property
    def products_current(self) -> DataFrame:
        return masters.current_products(self.feeds.products)

    def sales(self, *columns: str) -> DataFrame:
        """Valid till lines with ``line_id`` and the columns named (all, if none), from the
        clean sales table where there is one."""
        wanted = columns or sales.SALES_COLUMNS
        if self.clean_sales:
            return self.spark.read.parquet(self.clean_sales).select(*dict.fromkeys(["line_id", *wanted]))
        f = self.feeds
        return sales.valid_sales(f.pos_lines, f.products, f.stores, wanted, tasks=self.line_tasks)

    @cached_property
    def line_tasks(self) -> int:
        # With fewer tasks than other shuffles have, joins would deal the lines out again.
        return max(sales.tasks_for(self.feeds.pos_lines), int(self.spark.conf.get("spark.sql.shuffle.partitions")))

    @cached_property
    def quarantined_lines(self) -> DataFrame:
        f = self.feeds
        return sales.quarantined_lines(f.pos_lines, f.products, f.stores)

    @cached_property
    def standardised_records(self) -> DataFrame:
        return stock_feeds.standardise_records(self.feeds.stock_snapshots, self.feeds.code_map)

    def aligned(self, cutoff: str = stock_feeds.DEFAULT_CUTOFF) -> DataFrame:
        return stock_feeds.align_cutoff(self.standardised_records, cutoff)

    def aligned_before(self, as_of: str = DEFAULT_AS_OF) -> DataFrame:
        return stock_feeds.align_cutoff(self.standardised_records, just_before(as_of))

    @cached_property
    def history(self) -> DataFrame:
        return demand.demand_history(self.sales("sku", "sold_at", "units", "revenue"))

    @cached_property
    def category_series(self) -> DataFrame:
        return demand.category_series(self.history, self.products_current)

    @cached_property
    def features(self) -> DataFrame:
        return demand.demand_features(self.sales("sku", "sold_at", "units", "revenue", "promoted"),
                                      self.feeds.promotions, self.products_current)
