"""Mixing sources to target weights by entropy balancing.

Every source has a target in words. Among all ways to give documents rates that
reach the targets, entropy balancing picks the one that stays closest to taking
each document once. Its dual has one unknown per source, and the solution is a
tilt: a document's rate is ``exp(multiplier * length)``, where length enters by
its square root, so long documents bear more of a change but aren't given up.
No rate exceeds ``MAX_REPEATS``.

The multipliers come from Newton steps, each one aggregation over the counts of
document sizes by source. Rates are then rounded to whole copies: documents draw
fixed random numbers from their ids, and each source's cut-off is placed where
its copies add up to its target, to within about half a document. Nothing is
gathered on the driver, reruns agree, and a source may hold any share of the rows.

Null sources are one source. Documents without words are taken once and count
nothing. Repeated rows are taken or left together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.session import freeze
from tablewash.sources.tables import read_table

MAX_REPEATS = 2
#: Words in the mix against words in all documents.
TOTAL_SHARE = 1.5
#: Relative weights of the sources in name order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: More sources than this are joined to the documents by shuffling instead of broadcasting.
BROADCAST_SOURCES = 100_000
TOLERANCE = 1e-6
MAX_STEPS = 60
#: Each pass narrows a source's cut-off to one of so many ranges.
RANGES, PASSES = 1024, 4


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source``, its words, and its place by name (null last), from 0."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       F.sum(F.col("size").cast("double") * F.col("size")).alias("squares"))
    # one row per source, so one task can number them
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("place", place)


def share_by_weight(sources: DataFrame, total: float, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target``: ``total`` shared by ``weight``, no source above ``max_repeats`` times its size.

    What a full source can't take goes to the others by weight, until none is
    above its limit.
    """
    limit, weight = max_repeats * F.col("source_size"), F.col("weight")
    level, full = 0.0, -1
    while True:
        over = weight * level >= limit
        now = sources.agg(F.coalesce(F.sum(F.when(over, limit)), F.lit(0.0)).alias("taken"),
                          F.sum(F.when(~over, weight)).alias("weight"), F.count_if(over).alias("full")).first()
        if now["full"] == full or not now["weight"]:
            return sources.withColumn("target", F.least(weight * level, limit).cast("double") if now["weight"]
                                      else limit.cast("double"))
        full, level = now["full"], (total - now["taken"]) / now["weight"]


def _length() -> Column:
    """Square root of a document's size over the size at which its source's average word stands."""
    return F.when(F.col("source_size") > 0, F.sqrt(F.col("size") * F.col("source_size") / F.col("squares"))).otherwise(0.0)


def _rate(max_repeats: float) -> Column:
    tilted = F.least(F.exp(F.least(F.col("multiplier") * _length(), F.lit(50.0))), F.lit(float(max_repeats)))
    return F.when(F.col("size") == 0, 1.0).when(F.col("filled"), float(max_repeats)).otherwise(tilted)


def _same_source(left: DataFrame, right: DataFrame) -> DataFrame:
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"])).drop("_source")


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Give ``rows`` their source's columns without moving them, so that a very common source stays spread out."""
    return _same_source(rows, F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources)


def solve_multipliers(docs: DataFrame, targets: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``targets`` with each source's ``multiplier``, by safeguarded Newton steps.

    ``filled`` marks sources whose target takes every document as often as allowed.
    """
    counts = freeze(_same_source(docs.filter("size > 0").groupBy("source", "size").count(),
                                 targets.select("source", "source_size", "squares")))
    keep = ["source", "source_size", "squares", "target", "filled"]
    state = freeze(targets.withColumn("filled", F.col("target") >= max_repeats * F.col("source_size") * (1 - TOLERANCE))
                   .select(*keep, F.lit(0.0).alias("multiplier"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high")))
    for _ in range(MAX_STEPS):
        words = F.col("size") * F.col("count") * _rate(max_repeats)
        rows = _same_source(counts.drop("source_size", "squares"), state)
        sums = rows.groupBy("source").agg(
            F.sum(words).alias("reached"),
            F.sum(F.when(_rate(max_repeats) < max_repeats, words * _length()).otherwise(0.0)).alias("slope"))
        excess = F.col("reached") - F.col("target")
        low = F.when(excess < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(excess >= 0, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - F.try_divide(excess, F.col("slope"))
        done = F.col("filled") | (F.abs(excess) <= TOLERANCE * F.col("target"))
        stepped = F.when(done, F.col("multiplier")).when((newton > low) & (newton < high), newton).otherwise(
            (low + high) / 2)
        state = freeze(_same_source(state, sums).select(
            *keep, stepped.alias("multiplier"), low.alias("low"), high.alias("high"), done.alias("done")))
        if not state.filter(~F.col("done") & (F.col("high") - F.col("low") > 1e-12)).take(1):
            break
        state = state.drop("done")
    return targets.select("source", "source_size", "squares", "target").join(
        state.select(F.col("source").alias("_source"), "multiplier", "filled"),
        F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna(
        {"multiplier": 0.0, "filled": False})


def _draw(key: str) -> Column:
    """A fixed number from 0 to 1 for each document."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key)), 11)).cast("double") / float(1 << 53)


def _order(max_repeats: float, key: str) -> Column:
    """Documents of a source get their extra copy in this order, the likeliest first."""
    rate = _rate(max_repeats)
    return _draw(key) / (rate - F.floor(rate))


def place_cutoffs(docs: DataFrame, sources: DataFrame, key: str, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add each source's ``cutoff``: documents up to it in drawing order get one copy more.

    Rounding down leaves part of the target open. Each pass sums the documents
    by range of the drawing order and goes on within the range where the open
    part is used up; the last takes the nearer end.
    """
    sources = freeze(sources)
    rated = _with_source(docs, sources).withColumn("rate", _rate(max_repeats))
    down = rated.groupBy("source").agg(F.sum(F.floor("rate") * F.col("size")).alias("sure"))
    open_part = _same_source(sources, down).withColumn("open", F.greatest(F.col("target") - F.col("sure"), F.lit(0.0)))
    drawn = freeze(rated.filter("rate > floor(rate) AND size > 0").select(
        "source", "size", F.least(_order(max_repeats, key), F.lit(4.0)).alias("at")))
    state = freeze(open_part.select("source", "open", F.lit(0.0).alias("low"), F.lit(4.001).alias("width")))
    by_range = Window.partitionBy("source").orderBy("range")
    for _ in range(PASSES):
        step = F.col("width") / RANGES
        ranged = _with_source(drawn, state.select("source", "low", "width")).withColumn(
            "range", F.floor((F.col("at") - F.col("low")) / step))
        inside = ranged.filter(F.col("range").between(0, RANGES - 1))
        sums = inside.groupBy("source", "range").agg(F.sum("size").alias("words"))
        # at most RANGES rows per source
        used = sums.withColumn("upto", F.sum("words").over(by_range))
        part = _same_source(used, state.select("source", "open")).filter(F.col("upto") >= F.col("open")).groupBy("source").agg(
            F.min_by(F.struct("range", "words", "upto"), "range").alias("at"))
        joined = state.join(part.withColumnRenamed("source", "_source"),
                            F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
        # without such a range, all documents in reach are needed
        state = freeze(joined.select(
            "source",
            F.when(F.col("at").isNull(), F.col("open")).otherwise(
                F.col("open") - F.col("at.upto") + F.col("at.words")).alias("open"),
            F.when(F.col("at").isNull(), F.col("low") + F.col("width")).otherwise(
                F.col("low") + F.col("at.range") * step).alias("low"),
            step.alias("width"), F.col("at.words").alias("words")))
    nearer = F.when(F.col("open") * 2 >= F.col("words"), F.col("low") + F.col("width")).otherwise(F.col("low"))
    return _same_source(sources, state.select("source", F.coalesce(nearer, F.col("low")).alias("cutoff")))


def balance(docs: DataFrame, targets: DataFrame, key: str = "doc_id", max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per source, everything :func:`add_copies` needs.

    ``docs`` has ``key``, ``source`` and ``size``; ``targets`` comes from
    :func:`share_by_weight`.
    """
    return place_cutoffs(docs, solve_multipliers(docs, targets, max_repeats), key, max_repeats)


def add_copies(docs: DataFrame, sources: DataFrame, key: str = "doc_id", max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each."""
    rated = _with_source(docs, sources).withColumn("_rate", _rate(max_repeats))
    more = (F.col("_rate") > F.floor("_rate")) & (F.least(_order(max_repeats, key), F.lit(4.0)) < F.col("cutoff"))
    return rated.withColumn("copies", (F.floor("_rate") + more.cast("int")).cast("long")).drop(
        "_rate", "squares", "multiplier", "filled", "cutoff")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
        key: str = "doc_id") -> DataFrame:
    """Solve for ``docs`` (``key``, ``source``, ``size``) with weights dealt to the sources by name."""
    sources = source_sizes(docs)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = freeze(sources.withColumn("weight", weight))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    return balance(docs, share_by_weight(sources, total_share * total), key)


def documents_in_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = freeze(read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return add_copies(docs, mix(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
