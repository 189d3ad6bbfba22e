"""The corpus pipeline over a whole small folder."""

from __future__ import annotations

import os

import corpus_pipeline
from pitchline.llm import contamination
from pitchline.session import materialize


def test_each_stage_works_on_what_the_last_one_kept(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    kept, docs = [documents.count()], documents
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        kept.append(docs.count())
        if name != "token_output":
            assert docs.columns == documents.columns
        if name == "benchmark_decontamination":
            assert contamination.find_contamination(docs, benchmark).count() == 0
    assert kept[0] > kept[1] > kept[2] > kept[3] > 0.5 * kept[0] and kept[4] == kept[5] > 0
