"""Mix the sources of a corpus to target weights by repeating and sampling documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.llm import texts
from pitchline.session import materialize

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0
#: Seeds tried for each source; the one whose draw comes nearest to the target is used.
SEEDS = 64
BROADCAST_SOURCES = 10_000


def words(text: Column) -> Column:
    """Number of words, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _copies(rate: Column, seed: Column) -> Column:
    """Whole repeats, and one more with the probability of the remaining fraction."""
    draw = F.pmod(F.xxhash64("doc_id", seed), F.lit(2**40)) / F.lit(float(2**40))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def source_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most_repeats: float = MOST_REPEATS) -> DataFrame:
    """One row for each source of (doc_id, source, size): source_size, target, rate and seed.

    Sources in code point order, null last, weigh ``weights`` in turn. They
    share ``share`` times all words; no target exceeds ``most_repeats`` times
    its source's size. What is above goes to the others by weight, which
    settles where the targets of all uncapped sources are one level times
    their weight. That level is the largest that any prefix of the sources,
    ordered by when they reach their cap, asks for.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
                    .withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(most_repeats)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = (sources.withColumn("level", (F.sum("source_size").over(everything) * F.lit(share) - earlier) / later)
                      .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
                      .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                           .otherwise(F.lit(0.0)))
                      .select("source", "source_size", "target", "rate"))
    sources = materialize(sources, "source-rates")
    tried = _with_source(sized, sources).groupBy("source", "target").agg(F.array(*(
        F.sum(_copies(F.col("rate"), F.lit(seed)) * F.col("size")) for seed in range(SEEDS))).alias("taken"))
    error = F.transform("taken", lambda taken, i: F.struct(F.abs(taken - F.col("target")), i.alias("seed")))
    seeds = tried.select("source", F.array_min(error)["seed"].alias("seed"))
    return materialize(sources.alias("a").join(seeds.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")))
                              .select("a.*", "b.seed"), "source-plan")


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each row's source; the sources are broadcast only if they are few."""
    small = sources.withColumnRenamed("source", "_source")
    if small.count() <= BROADCAST_SOURCES:
        small = F.broadcast(small)
    return rows.join(small, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _sized(documents: DataFrame) -> DataFrame:
    return materialize(documents.select("doc_id", "source", words(F.col("text")).alias("size")), "sizes")


def plan_mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             most_repeats: float = MOST_REPEATS) -> DataFrame:
    """What the mix takes of every document.

    Returns doc_id, size, source_size, target and taken (size times copies),
    one row per input row. Null sources form one source; null and empty texts
    have size 0. Rows that share an id are drawn together.
    """
    sized = _sized(documents)
    return _with_source(sized, source_plan(sized, weights, share, most_repeats)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * _copies(F.col("rate"), F.col("seed"))).alias("taken"))


def mix_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                  most_repeats: float = MOST_REPEATS) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns."""
    plan = source_plan(_sized(documents), weights, share, most_repeats)
    row = documents.select(F.struct(*documents.columns).alias("document"), "doc_id", "source")
    return (_with_source(row, plan)
            .select("document", F.explode(F.array_repeat(F.lit(0), _copies(F.col("rate"), F.col("seed")).cast("int"))))
            .select("document.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents of a data folder."""
    return plan_mix(texts.documents(spark, data_dir))
