"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, root)``, where docs are the documents that the
stage before it kept and root is the corpus folder, and returns a DataFrame. All but the
last return the columns of ``documents``, so a stage can be left out or moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import packing, quality, repeats, simhash, toxicity
from shelfwise.llm.common import read_corpus
from shelfwise.llm.queries import REPEAT_BYTES, TOKEN_LIMIT, tokenizer_file
from shelfwise.session import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, root: str, *, threshold: float = 0.3) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    model = quality.fit(docs, read_corpus(spark, root, "labels"), "quality")
    return docs.where(model.score_column(F.col("text")) >= threshold)


def clean_documents(spark: SparkSession, docs: DataFrame, root: str, *, threshold: float = 0.5) -> DataFrame:
    """Documents that are more likely clean than toxic of any grade."""
    model = toxicity.fit(docs, read_corpus(spark, root, "labels"), "toxic")
    return docs.where(model.grade_columns(F.col("text")).getField("toxic_probability") < threshold)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs, shingle=3, max_bits=2)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that stand more than once in the corpus. A character
    that loses some of its bytes becomes a replacement character."""
    kept = repeats.index_repeats(docs, length=REPEAT_BYTES).remove(F.col("text")).getField("kept")
    return (docs.withColumn("text", F.make_valid_utf8(kept.cast("string")))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each document stands in as few training sequences as possible."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), capacity=TOKEN_LIMIT, end_id=1)
    return packing.pack(pieces, TOKEN_LIMIT)


STAGES = [
    ("quality", good_documents),
    ("toxicity", clean_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeats),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``. Each stage's result is written to the
    cluster's shared folder and read again, so a lost executor repeats no earlier stage."""
    docs = read_corpus(spark, root, "documents")
    folder = work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
