"""Product master merges in any order and batches; ingest reruns write the same tables."""

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import masters
from shelfwise.plans import jobs
from shelfwise.sources.stored import merge_into
from shelfwise.sources.tables import read_table


def test_product_merge_any_order(spark, sf001):
    products = read_table(spark, sf001, "products")
    whole = sorted(masters.current_products(products).collect())
    rows = products.collect()
    random.Random(3).shuffle(rows)
    current = masters.current_products(spark.createDataFrame(rows[:50], products.schema))
    for i in range(50, len(rows), 150):
        current = masters.merge_products(current, spark.createDataFrame(rows[i:i + 150], products.schema))
    assert sorted(current.collect()) == whole


def test_ingest_rerun_writes_same_tables(spark, sf0001, tmp_path):
    out = str(tmp_path / "ingest")
    first = jobs.run_sales_ingest(spark, sf0001, out)
    a = sorted(spark.read.parquet(first["clean_sales"]).collect())
    qa = sorted(spark.read.parquet(first["quarantine"]).collect())
    second = jobs.run_sales_ingest(spark, sf0001, out)
    assert sorted(spark.read.parquet(second["clean_sales"]).collect()) == a
    assert sorted(spark.read.parquet(second["quarantine"]).collect()) == qa
    lines = read_table(spark, sf0001, "pos_lines").select("line_id").distinct().count()
    assert len(a) + len(qa) == lines
    reasons = {r.reject_reason for r in qa}
    assert reasons <= {"unknown_sku", "unknown_store", "null_units", "bad_time"}


def test_second_batch_merges_into_written_tables(spark, sf0001, tmp_path):
    """Half of each log first, then the rest: the same tables as from the whole log at once."""
    halves = []
    for half in (0, 1):
        root = str(tmp_path / f"half{half}")
        for name in ("products", "exception_updates"):
            rows = read_table(spark, sf0001, name)
            rows.where(F.pmod(F.hash("updated_at"), F.lit(2)) == half).write.parquet(f"{root}/{name}.parquet")
        halves.append(root)
    for job in (jobs.run_product_master, jobs.run_exception_register):
        whole = spark.read.parquet(job(spark, sf0001, str(tmp_path / "whole")))
        for root in (*halves, halves[0]):
            merged = spark.read.parquet(job(spark, root, str(tmp_path / "merged")))
            merged.count()
        assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))


def test_interrupted_merge_is_restored(spark, tmp_path):
    path, schema = str(tmp_path / "t"), T.StructType([T.StructField("n", T.LongType())])

    def add(n):
        return lambda table: table.union(spark.createDataFrame([(n,)], schema)).distinct()

    merge_into(spark, path, schema, add(1))
    (tmp_path / "t" / "_SUCCESS").unlink()  # as after a failed overwrite
    for part in (tmp_path / "t").glob("*.parquet"):
        part.unlink()
    merge_into(spark, path, schema, add(2))
    assert sorted(r.n for r in spark.read.parquet(path).collect()) == [1, 2]
