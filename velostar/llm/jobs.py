"""One runnable job for each operator: ``f(spark, folder)`` reads the folder's tables whole."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm import (
    language,
    packing,
    personal,
    phrase_index,
    pitman_yor,
    quality,
    sharding,
    simhash,
    substrings,
    vector_graph,
    wordpiece,
)
from velostar.llm.workers import ship_package
from velostar.session import materialize, run_folder

SHARDS = 24


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_text(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """A tokenizer file from ``folder``, by default the one that TOKENIZER_DIR names."""
    return packing.read_tokenizer(spark, f"{folder or os.environ['TOKENIZER_DIR']}/{name}")


def id_remainder(divisor: int) -> Column:
    """Splits documents into learning and held-out ones, the same way in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document inside a 50-byte string that an earlier document has as well."""
    return substrings.remove_repeats(read(spark, folder, "documents")).drop("kept")


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; one seventh of them is held out from learning."""
    held_out = id_remainder(7) == 2
    docs = read(spark, folder, "documents")
    return pitman_yor.score_documents(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "spelt_score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one third of them is held out from learning."""
    held_out = id_remainder(3) == 1
    docs = read(spark, folder, "documents")
    return language.identify(docs, language.learn(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as text."""
    docs = read(spark, folder, "documents")
    found = personal.personal_data(docs, personal.learn(docs))

    def listed(spans: Column) -> Column:
        place = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, personal.KINDS)), s["kind"]), s["end"], s["kind"].alias("kind")))
        return F.array_join(F.transform(F.array_sort(place), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.col("base")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 24 shards of near-equal bytes, through virtual slots.

    The slot map is stored as version 1 of a new map and read back from there.
    """
    records = materialize(sharding.record_sizes(read(spark, folder, "documents")), "record-sizes")
    loads = sharding.slot_loads(records)
    maps = run_folder(spark, "slot-maps")
    sharding.save_map(spark, sharding.balanced_map({s: size for s, (size, _) in loads.items()}, SHARDS), maps, 1)
    placed = sharding.assign_shards(records, sharding.load_map(spark, maps, 1), {s: rows for s, (_, rows) in loads.items()})
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside a ten-word phrase of a benchmark item."""
    found = phrase_index.find_benchmark(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest near duplicate it is linked to."""
    return simhash.near_duplicates(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document and whether it and its host are good enough to keep."""
    return quality.judge(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    packed = packing.pack_documents(read(spark, folder, "documents"), tokenizer_text(spark, "byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def wordpiece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every document in greedy longest-match word pieces."""
    vocabulary = wordpiece.read_vocabulary(tokenizer_text(spark, "word_bpe_49k.json"))
    return wordpiece.count_tokens(read(spark, folder, "documents"), vocabulary)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows found for every fiftieth vector, by cosine."""
    return vector_graph.nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
