"""Exact histogram of encoded document lengths, and totals for every context limit."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.llm import texts
from pitchline.llm.encoding import encoder, word_vocabulary
from pitchline.session import materialize

#: Lengths per block of the suffix sums: sums over blocks come first, then those within each block.
BLOCK = 256


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of token ids of a text; 0 for null."""
    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        return pa.array(encoder(vocabulary).lengths(column))
    return count(text)


def length_histogram(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(tokens, documents): how many documents have each encoded length."""
    tokens = token_count(F.col("text"), vocabulary or word_vocabulary())
    return documents.select(tokens.alias("tokens")).groupBy("tokens").agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Totals for each occurring length taken as a context limit.

    Returns context_limit, documents of that length, documents_within (not
    longer), documents_cut (longer), share_within (so the q-quantile of the
    lengths is the first limit whose share is q or more), tokens_within,
    tokens_cut (lost by truncation), tokens_kept and total_tokens. An empty
    histogram gives no rows.
    """
    block = F.floor(F.col("tokens") / BLOCK)
    sums = [F.sum("documents").alias("documents"), F.sum(F.col("documents") * F.col("tokens")).alias("mass")]
    after = Window.orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    later = histogram.groupBy(block.alias("block")).agg(*sums).select(
        "block", F.coalesce(F.sum("documents").over(after), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("mass").over(after), F.lit(0)).alias("later_mass"),
        F.sum("documents").over(Window.partitionBy()).alias("all_documents"),
        F.sum("mass").over(Window.partitionBy()).alias("total_tokens"))
    within = Window.partitionBy("block").orderBy("tokens").rowsBetween(1, Window.unboundedFollowing)
    longer = F.col("later_documents") + F.coalesce(F.sum("documents").over(within), F.lit(0))
    mass = F.col("later_mass") + F.coalesce(F.sum(F.col("documents") * F.col("tokens")).over(within), F.lit(0))
    return (histogram.withColumn("block", block).join(later, "block")
            .withColumn("documents_cut", longer).withColumn("_longer_tokens", mass)
            .withColumn("tokens_cut", F.col("_longer_tokens") - F.col("documents_cut") * F.col("tokens"))
            .select(F.col("tokens").alias("context_limit"), "documents",
                    (F.col("all_documents") - F.col("documents_cut")).alias("documents_within"), "documents_cut",
                    (1 - F.col("documents_cut") / F.col("all_documents")).alias("share_within"),
                    (F.col("total_tokens") - F.col("_longer_tokens")).alias("tokens_within"), "tokens_cut",
                    (F.col("total_tokens") - F.col("tokens_cut")).alias("tokens_kept"), "total_tokens"))


def token_length_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every context limit over the documents of a data folder.

    The histogram is read several times, so it is written once, which keeps
    the texts from being encoded again.
    """
    return context_limits(materialize(length_histogram(texts.documents(spark, data_dir)), "length-histogram"))
