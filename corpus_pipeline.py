"""A training corpus in five steps: clean, deduplicate, decontaminate, mix and encode.

``run(spark, data_dir)`` applies the stages to ``documents`` of a data folder.
Each stage's result is written as Parquet and read again as the next one's
documents, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import contamination, mixing, simhash, texts, token_files, toxicity
from pitchline.session import materialize
from pitchline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold; the model learns from the folder's labels."""
    model = toxicity.learn_toxicity(texts.documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles differ in two bits or fewer."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no item of the folder's benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or sampled so that their sources reach the target weights."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token-id files of the mixed documents, and each document's place in them."""
    return token_files.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = texts.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
