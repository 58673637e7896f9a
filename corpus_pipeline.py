"""Turns raw documents into packed training sequences, one stored stage after another.

Each stage takes (spark, docs, folder) and returns a DataFrame; what it keeps is written as
Parquet and read back as the next stage's ``docs``. All stages but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm import language, packing, personal, phrase_index, simhash
from velostar.llm.jobs import tokenizer_text
from velostar.llm.workers import ship_package
from velostar.session import materialize

# Long texts make large batches, which an executor and its worker both hold in memory.
BATCH_BYTES = "4m"


def _prepare(spark: SparkSession) -> None:
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _less(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` less the rows that ``rejected`` names, given (doc_id, text) with a number of each row as id.

    So rows are judged one by one even where the table repeats a doc_id. The numbers are
    stored with the rows, and have a column name that the table doesn't use.
    """
    number = "_row"
    while number in docs.columns:
        number += "_"
    rows = materialize(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-rows")
    dropped = materialize(rejected(rows.select(F.col(number).alias("doc_id"), "text", F.col("doc_id").alias("own_id"))).select(F.col("doc_id").alias(number)), "dropped-rows")
    return rows.join(dropped, number, "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be recognised: null texts and those without a letter.

    Without any labelled text to learn from, all documents with a letter stay as well.
    """
    _prepare(spark)
    samples = language.learn(docs) if "lang" in docs.columns else {}
    if not samples:
        return docs.where(language.has_letter(F.col("text")))
    return _less(docs, lambda rows: language.identify(rows, samples).where(F.col("lang_pred") == language.UNKNOWN))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest id.

    Texts without a word, null ones included, are duplicates of each other.
    """
    _prepare(spark)

    def repeats(rows: DataFrame) -> DataFrame:
        found = simhash.near_duplicates(rows.select("doc_id", "text")).select("doc_id", "component_id")
        groups = materialize(found.join(rows.select("doc_id", "own_id"), "doc_id"), "duplicate-groups")
        kept = groups.groupBy("component_id").agg(F.min(F.struct("own_id", "doc_id")).alias("first")).select("first.doc_id")
        return groups.join(kept, "doc_id", "left_anti")

    return _less(docs, repeats)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a phrase of ten words of a benchmark item, or a whole shorter item.

    Null and empty texts hold none and stay.
    """
    _prepare(spark)
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _less(docs, lambda rows: phrase_index.find_benchmark(rows, benchmark).where("n_hit > 0"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and bring the column ``n_chars`` up to date.

    Every row stays; a null text stays null.
    """
    _prepare(spark)
    masked = personal.mask(docs, personal.learn(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of each document's tokens in training sequences; a null or empty text has its end token alone."""
    _prepare(spark)
    return packing.pack_documents(docs, tokenizer_text(spark, "byte_bpe_50k.json"))


STAGES = [
    ("identify language", identify_language),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark text", drop_benchmark_text),
    ("mask personal data", mask_personal_data),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
