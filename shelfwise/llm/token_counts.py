"""Token counts of documents, kept in a cache of text digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import cut, id_and_text, join_counted

CACHE_SCHEMA = "text_digest binary, tokenizer string, n_tokens bigint"


def _version(model_path: str) -> str:
    with open(model_path, "rb") as model:
        return hashlib.file_digest(model, "sha256").hexdigest()


@lru_cache(maxsize=2)
def _counter(name: str):
    """A function from texts to token counts, for a .model or a .json file; one per worker process."""
    path = SparkFiles.get(name)
    if name.endswith(".model"):
        import sentencepiece

        encoder = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(encoder.encode(t, num_threads=1)) for t in texts]
    import tokenizers

    encoder = tokenizers.Tokenizer.from_file(path)
    encoder.no_truncation()
    encoder.no_padding()
    return lambda texts: [len(encoder.encode(t, add_special_tokens=False)) for t in texts]


def count_column(text: Column, model_name: str) -> Column:
    """Tokens per text, with a model file that was sent to the workers."""
    @F.pandas_udf("bigint")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _counter(model_name)
        for texts in batches:
            yield pd.Series(count(texts), dtype="int64")
    return counted(text)


def token_counts(docs: DataFrame, model_path: str, cache_path: str, *, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit), one row per row of ``docs``.

    ``cache_path`` is a Parquet table of counts by SHA-256 of the text and of
    the tokenizer file. Only texts that the cache lacks are encoded, each once
    however often it repeats, and their counts are appended. A text is
    normalised no further than null to empty, because a tokenizer may count
    any other change. A new tokenizer file has counts of its own. Empty tables give
    empty results, and rows without an id keep a null one.

    Copies are counted by digest before they are brought together. The few
    digests that many rows share are broadcast with their token counts, so no task gets all copies of a text.

    Two runs that append at the same time may both store a text; readers take one.
    """
    spark = docs.sparkSession
    version = _version(model_path)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache_path)

    def known() -> DataFrame:
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
                .where(F.col("tokenizer") == version).select("text_digest", "n_tokens"))

    digested = id_and_text(docs, id_col, text_col).withColumn("text_digest", F.unhex(F.sha2("text", 256)))
    missing = (digested.groupBy("text_digest").agg(F.first("text").alias("text"))
               .join(known(), "text_digest", "left_anti"))
    spark.sparkContext.addFile(model_path)
    (missing.select("text_digest", F.lit(version).alias("tokenizer"),
                    count_column(F.col("text"), model_path.rpartition("/")[2]).alias("n_tokens"))
     .write.mode("append").parquet(cache_path))

    rows = cut(digested.select("id", F.octet_length("text").cast("bigint").alias("n_bytes"), "text_digest"))
    counts = cut(rows.groupBy("text_digest").agg(F.count(F.lit(1)).alias("copies"))
                 .join(known(), "text_digest").groupBy("text_digest", "copies").agg(F.max("n_tokens").alias("n_tokens")))
    return (join_counted(rows, counts, "text_digest", "copies")
            .select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
