"""Rule-based document quality, judged per document and per host.

Each document is measured (words, symbols, repeated lines and phrases) and
held against simple rules. Hosts are then judged by how often their documents
fail: the failure rate of each host is shrunk towards the rate of all hosts
with a beta prior fitted to the hosts themselves, so a host with three bad
pages out of three isn't condemned on that alone. A document is kept if it
passes its own rules and its host is acceptable.

Everything is built from Spark SQL functions. Null or empty text has no words
and fails; a null host is a host of its own; repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.session import freeze
from tablewash.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: A document needs so many words.
MIN_WORDS = 50
#: No more than this percentage of its words may stand in repeated phrases.
MAX_REPEATED_PERCENT = 50
#: A host is refused when its shrunk failure rate is above this.
MAX_HOST_FAILURE_RATE = 0.5
#: Words in a phrase whose repetition counts.
PHRASE = 3


def measure(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of every row plus the measures the rules use."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *keep,
        F.array_remove(F.split(body, SPACES), "").alias("_words"),
        F.length(F.translate(body, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
    )
    hashed = split.select(
        *keep, "word_chars", "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    # every phrase with its place, in phrase order, so equal phrases are neighbours
    places = F.when(F.col("n_words") >= PHRASE, F.sequence(F.lit(0), F.size("_hashes") - PHRASE)).otherwise(
        F.array().cast("array<int>"))
    phrases = hashed.withColumn("_phrases", F.sort_array(F.transform(places, lambda i: F.struct(
        F.xxhash64(*[F.get("_hashes", i + k) for k in range(PHRASE)]).alias("phrase"), i.alias("at")))))
    twice = F.filter("_phrases", lambda p, i: (p["phrase"] == F.get("_phrases", i - 1)["phrase"])
                     | (p["phrase"] == F.get("_phrases", i + 1)["phrase"]))
    found = phrases.withColumn("_at", F.sort_array(F.transform(twice, lambda p: p["at"])))
    # a repeated phrase covers its words up to where the next one starts
    covered = F.aggregate(
        F.transform("_at", lambda at, i: F.least(F.lit(PHRASE), F.coalesce(F.get("_at", i + 1) - at, F.lit(PHRASE)))),
        F.lit(0), lambda total, n: total + n)
    return found.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        covered.cast("long").alias("n_repeat_words"))


def fails_rules() -> Column:
    """True for a measured document that is too short or mostly repeats itself."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def host_verdicts(measured: DataFrame, host: str, failed: str,
                  max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and verdict.

    The prior's strength comes from how much the hosts' rates differ beyond
    what chance explains (the beta-binomial's method of moments). Hosts that
    all behave alike get a strong prior, and one host alone gets its own rate.
    """
    hosts = measured.groupBy(host).agg(
        F.count(F.lit(1)).alias("host_docs"), F.sum(F.col(failed).cast("long")).alias("host_failures"))
    docs, failures = F.col("host_docs"), F.col("host_failures")
    total = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum(docs).alias("docs"), F.sum(failures).alias("failures"),
                      F.sum(docs * docs).alias("squares"), F.sum(failures * failures / docs).alias("spread")).first()
    if not total["hosts"]:
        mean, strength = 0.0, 1.0
    else:
        n, mean = total["docs"], total["failures"] / total["docs"]
        chance = mean * (1 - mean)
        between = total["spread"] - n * mean * mean - chance * (total["hosts"] - 1)
        room = chance * (n - total["squares"] / n - (total["hosts"] - 1))
        alike = min(max(between / room if room > 0 else 0.0, 1e-4), 0.999)
        strength = 1 / alike - 1
    rate = (failures + mean * strength) / (docs + strength)
    return hosts.withColumn("host_failure_rate", rate).withColumn("host_accepted", rate <= max_rate)


def judge(docs: DataFrame, host: str, keep: list[str], text: str = "text",
          max_host_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Measures and verdicts for every row of ``docs``.

    The measures, a few numbers per document, are written once and read for
    both the hosts' rates and the final join. The hosts' table is small, so
    Spark broadcasts it at run time or else splits a host that is very common.
    """
    measured = measure(docs.withColumn("_host", F.col(host).cast("string")), [*keep, "_host"], text)
    measured = freeze(measured.withColumn("base_failed", fails_rules()))
    verdicts = host_verdicts(measured, "_host", "base_failed", max_host_rate).withColumnRenamed("_host", "_judged")
    return measured.join(verdicts, F.col("_host").eqNullSafe(F.col("_judged")), "left").select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("host_accepted")).alias("kept"), "host_failure_rate")


def documents_by_host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measures, and whether it is worth training on."""
    return judge(read_table(spark, data_dir, "documents"), host="source", keep=["doc_id"])
