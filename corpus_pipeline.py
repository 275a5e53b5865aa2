"""From raw documents to a training mix.

``run`` applies the stages to the table ``documents`` of a data folder. Each stage gets all that
the one before it kept, written as Parquet and read again, so a lost executor repeats one stage
at most. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.config import materialize
from rarewatch.llm import language_id
from rarewatch.llm.decontamination import find_benchmark_passages
from rarewatch.llm.line_dedup import drop_shared_lines
from rarewatch.llm.minhash_dedup import drop_near_duplicates
from rarewatch.llm.mixing import mix_sources, mixed_text


def _packed(docs: DataFrame) -> DataFrame:
    """Documents with all their columns in one, so that an operator's columns can't replace them."""
    return docs.select(F.struct("*").alias("document"), "text")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or no dictionary that fits better than the next."""
    guessed = language_id.identify_language(_packed(docs), language_id.fit_dictionaries(docs))
    return guessed.filter(~F.col("rejected")).select("document.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take long lines that at least five documents share out of all but one of them."""
    cleaned = drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that has 80 % of its five-word shingles in common."""
    return drop_near_duplicates(docs).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least one word in twenty belongs to a 13-word benchmark passage."""
    found = find_benchmark_passages(_packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.filter(~F.col("contaminated")).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; returns document parts by output shard and position."""
    return mixed_text(docs, mix_sources(docs)[1])


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", drop_lines),
    ("near-duplicate removal", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
