"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later steps then reread finished rows, also after an executor is lost,
    instead of computing them again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id long, text string) with null texts as empty; other columns are dropped,
    so their names cannot clash with the operators' own."""
    return docs.select(F.col(id_col).cast("bigint").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def crc_fold(id_column: Column, folds: int) -> Column:
    """The fold 0..folds-1 of a document: CRC-32 of its decimal id, modulo ``folds``.
    Documents without an id count as id 0."""
    return F.pmod(F.crc32(F.coalesce(id_column, F.lit(0)).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, text, label) of about ``max_rows`` labelled documents, all if there are fewer.

    Labels are drawn by a hash of the id, so every run picks the same ones.
    The draw comes before the join and is capped at twice ``max_rows``, so the
    broadcast side is small whatever the corpus and no text is shuffled.
    Labels that are null or lack an id are left out.
    """
    marked = (labels.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("int").alias("label"))
              .where("id IS NOT NULL AND label IS NOT NULL").distinct())
    n = max(1, marked.count())
    drawn = marked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int(min(1, max_rows / n) * (1 << 40)))
    return id_and_text(docs, id_col, text_col).join(F.broadcast(drawn.limit(2 * max_rows)), "id")


def join_counted(rows: DataFrame, table: DataFrame, key: str, count: str, *, hot: int = 1000) -> DataFrame:
    """``rows`` with the columns of ``table``, which has each key once and in ``count`` how many rows have it.

    Keys of more than one row in ``hot`` are fewer than ``hot``, whatever the
    input. They are broadcast, so that their rows stay where they are; only the others
    are brought together by key. ``rows`` are computed twice.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) * hot > total
    common = F.broadcast(table.where(is_hot))
    return rows.join(common, key).unionByName(
        rows.join(F.broadcast(table.where(is_hot).select(key)), key, "left_anti").join(table.where(~is_hot), key))
