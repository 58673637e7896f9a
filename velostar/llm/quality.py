"""Document rules and verdicts on the hosts they come from, all in Spark's own functions.

Each document is measured by itself. The rules it breaks are then counted for its host. A
host with few documents says little, so its failure rate is shrunk towards the rate of all
hosts, with a beta prior fitted to how much the hosts differ. Documents of a host that still
fails too often are dropped with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A further rule that counts against the host alone: symbols in a hundred words.
MAX_SYMBOLS_PERCENT = 25
# Share of failing documents from which a host is dropped.
HOST_LIMIT = 0.8
WINDOW = 3
SPACE = r"[ \t-\r]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _with_repeated_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a window of three that the text has twice or more.

    Windows are hashed. A single sort of hashes with their places brings equal windows
    together. Each step is a column of its own, because a lambda would compute an expression
    from outside anew for each element.
    """
    size = F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))
    third = F.slice("words", WINDOW, F.greatest(size, F.lit(1)))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(1))), lambda a, b: F.xxhash64(a, b))
    hashed = texts.withColumn("_hashes", F.slice(F.zip_with(pairs, third, lambda a, b: F.xxhash64(a, b)), 1, size))
    ranked = hashed.withColumn("_ranked", F.sort_array(F.transform(
        "_hashes", lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("place")))))
    following = F.slice("_ranked", 2, F.greatest(F.size("_ranked"), F.lit(1)))
    # For each neighbouring pair with the same hash, both places; a third one repeats a place.
    equal = F.filter(F.zip_with("_ranked", following, lambda a, b: F.when(
        a["hash"] == b["hash"], F.array(a["place"], b["place"]))), lambda pair: pair.isNotNull())
    zero = F.lit(0).cast("long")
    return ranked.withColumn("_repeated", F.sort_array(F.flatten(equal))).withColumn("n_repeat_words", F.aggregate(
        "_repeated", F.struct(zero.alias("covered"), (zero - WINDOW).alias("last")),
        lambda s, p: F.struct((s["covered"] + F.least(zero + WINDOW, p - s["last"])).alias("covered"), p.alias("last")),
        lambda s: s["covered"]))


def measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host and the counts that the rules use; a null text has no words."""
    texts = docs.select("doc_id", F.col(host).alias("host"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("words", _words(F.col("text"))).transform(_with_repeated_words)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return texts.select(
        "doc_id", "host", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        "n_repeat_words")


def host_rates(measured: DataFrame) -> DataFrame:
    """host, documents, failures and the shrunk failure rate.

    The prior's mean is the mean of the hosts' rates. Its weight follows from how far their
    variance stays below that of all-or-nothing hosts (method of moments); hosts that don't
    differ give a strong prior. Documents without a host get no host verdict.
    """
    hosts = measured.where("host is not null").groupBy("host").agg(
        F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("variance"))
    weight = F.greatest(F.col("mean") * (1 - F.col("mean")) / F.greatest("variance", F.lit(1e-6)) - 1, F.lit(1.0))
    return hosts.join(F.broadcast(prior)).select(
        "host", "documents", "failures", ((F.col("failures") + F.col("mean") * weight) / (F.col("documents") + weight)).alias("rate"))


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures of every document, ``base_failed``, and ``kept`` after its host's verdict."""
    short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    littered = 100 * F.col("n_symbols") > MAX_SYMBOLS_PERCENT * F.col("n_words")
    measured = materialize(measures(docs, host).withColumn("base_failed", short | repetitive)
                           .withColumn("failed", F.col("base_failed") | littered), "measures")
    failing = host_rates(measured).where(F.col("rate") > HOST_LIMIT).select("host", F.lit(True).alias("host_failed"))
    return measured.join(failing, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("host_failed").isNull()).alias("kept"))
