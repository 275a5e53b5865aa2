import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from pyspark.sql import functions as F

from rarewatch.config import materialize


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    documents = docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf001), "stage")
        assert docs.columns == documents.columns and docs.dtypes == documents.dtypes
        assert docs.select("doc_id").distinct().count() == docs.count()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    mixed = corpus_pipeline.mix(spark, docs, sf001)
    assert mixed.columns == ["shard", "position", "source", "doc_id", "first_word", "text"]
    assert mixed.filter("length(text) = 0").isEmpty() and not mixed.isEmpty()


def test_odd_rows(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, odd).count() >= 0


def test_columns_named_like_those_of_operators_are_kept(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    names = ["language", "score", "margin", "rejected", "items", "n_words", "n_hit", "contaminated", "passages", "document"]
    docs = docs.withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        assert kept.filter(" OR ".join(f"{name} <> concat('{name} ', doc_id)" for name in names)).isEmpty()
