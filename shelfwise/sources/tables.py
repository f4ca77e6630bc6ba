"""Readers for the raw feeds (one Parquet dataset per table under a root)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one feed with its declared schema; filters and projections applied
    later are pushed into the Parquet scan by Catalyst."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Feeds:
    """Lazy access to every feed under one root folder.

    Each property is a DataFrame plan, not data; nothing is read until an
    action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def pos_lines(self) -> DataFrame:
        return self.table("pos_lines")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @cached_property
    def shelf_space(self) -> DataFrame:
        return self.table("shelf_space")

    @cached_property
    def store_stock(self) -> DataFrame:
        return self.table("store_stock")

    @cached_property
    def promotions(self) -> DataFrame:
        return self.table("promotions")

    @cached_property
    def stock_snapshots(self) -> DataFrame:
        return self.table("stock_snapshots")

    @cached_property
    def stock_movements(self) -> DataFrame:
        return self.table("stock_movements")

    @cached_property
    def purchase_orders(self) -> DataFrame:
        return self.table("purchase_orders")

    @cached_property
    def cluster_baselines(self) -> DataFrame:
        return self.table("cluster_baselines")

    @cached_property
    def code_map(self) -> DataFrame:
        return self.table("code_map")

    @cached_property
    def exception_updates(self) -> DataFrame:
        return self.table("exception_updates")

    @cached_property
    def clearance_requests(self) -> DataFrame:
        return self.table("clearance_requests")
