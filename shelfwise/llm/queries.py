"""The corpus operators applied to whole tables of a corpus folder.

Each function takes ``(spark, root)``, where root holds one Parquet table per
name (documents, embeddings, labels), and returns a DataFrame. Tokenizer files
are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    language_model,
    packing,
    quality,
    quality_rules,
    repeats,
    simhash,
    token_counts,
    toxicity,
    vector_search,
    whitening,
)
from shelfwise.llm.bpe import Codec
from shelfwise.llm.common import crc_fold, read_corpus
from shelfwise.session import work_dir

#: Labels of every fifth document are kept back to measure the classifiers.
LABEL_FOLDS = 5
TOKEN_LIMIT = 4096
#: A string of so many bytes that stands twice is a repeat.
REPEAT_BYTES = 200
#: The language model learns from all documents but those of one fold in seven.
MODEL_FOLDS, MODEL_HELD_OUT = 7, 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_corpus(spark, root, "labels").where(crc_fold(F.col("doc_id"), LABEL_FOLDS) != 0)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other, by SimHash of three-word shingles within two bits?"""
    return simhash.near_duplicates(read_corpus(spark, root, "documents"), shingle=3, max_bits=2)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where does each document stand if all are packed into as few training sequences as possible?"""
    pieces = packing.token_pieces(read_corpus(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"),
                                  capacity=TOKEN_LIMIT, end_id=1)
    return packing.pack(pieces, TOKEN_LIMIT).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product, for every vector whose id is divisible by 20."""
    return vector_search.search(read_corpus(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely is each document of good quality? Learnt from four fifths of the labels."""
    docs = read_corpus(spark, root, "documents")
    model = quality.fit(docs, training_labels(spark, root), "quality")
    return quality.score_documents(docs, model).select(
        "doc_id", (crc_fold(F.col("doc_id"), LABEL_FOLDS) == 0).alias("held_out"), "score", "predicted")


def toxicity_grades(spark: SparkSession, root: str) -> DataFrame:
    """How toxic is each document, from 0 to 3? Learnt from four fifths of the labels."""
    docs = read_corpus(spark, root, "documents")
    model = toxicity.fit(docs, training_labels(spark, root), "toxic")
    return toxicity.grade_documents(docs, model)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = read_corpus(spark, root, "documents")
    codec = Codec(tokenizer_file("byte_bpe_50k.json")).fit(docs)
    both = docs.select("doc_id", codec.round_trip(F.col("text")).alias("r"))
    return both.select(
        "doc_id", F.size("r.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("r.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("r.text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens has each document, and is that over the limit of one training sequence?"""
    return token_counts.token_counts(read_corpus(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"),
                                     work_dir(spark, "token_counts"), limit=TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands elsewhere too, in strings of 200 bytes or more?"""
    docs = read_corpus(spark, root, "documents")
    found = docs.select("doc_id", repeats.index_repeats(docs, length=REPEAT_BYTES).remove(F.col("text")).alias("r"))
    return found.select(
        "doc_id", "r.n_bytes", (F.col("r.n_bytes") - F.octet_length("r.kept")).alias("n_removed"),
        F.size("r.spans").cast("bigint").alias("n_spans"), F.sha2("r.kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely is each document under a model of the corpus, and under word counts alone?"""
    docs = read_corpus(spark, root, "documents")
    fold = crc_fold(F.col("doc_id"), MODEL_FOLDS)
    model = language_model.fit(docs.where(fold != MODEL_HELD_OUT))
    scored = docs.select("doc_id", (fold == MODEL_HELD_OUT).alias("held_out"), model.score_column(F.col("text")).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known",
                         F.lit(model.totals["count-1"][1]).cast("bigint").alias("train_tokens"), "s.base_score", "s.score")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Where does each embedding lie on the 32 directions in which embeddings vary most?"""
    return whitening.whiten(read_corpus(spark, root, "embeddings"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, and on what counts?"""
    docs = read_corpus(spark, root, "documents")
    return quality_rules.judge_documents(docs, quality_rules.fit(docs, training_labels(spark, root), "quality"))
