"""Ready-made jobs over the tables ``documents``, ``benchmark``, ``pages``, ``embeddings`` and
``conversations`` of a data folder. Each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm import language_id
from rarewatch.llm.context_mixing import score_texts
from rarewatch.llm.decontamination import find_benchmark_passages
from rarewatch.llm.embedding_dedup import near_duplicate_vectors
from rarewatch.llm.importance_resampling import resample
from rarewatch.llm.line_dedup import drop_shared_lines
from rarewatch.llm.main_text import extract_main_text
from rarewatch.llm.minhash_dedup import near_duplicates
from rarewatch.llm.mixing import mix_sources
from rarewatch.llm.personal_data import KINDS, find_personal_data
from rarewatch.llm.piece_encoding import encode_texts


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int) -> Column:
    """One in ``parts`` documents, by a checksum of the id, is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of four in five documents."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _held_out(5))
    dictionaries = language_id.fit_dictionaries(docs.filter(~F.col("held_out")))
    guessed = language_id.identify_language(docs.select("doc_id", "text", "held_out"), dictionaries)
    return guessed.select("doc_id", "held_out", F.col("language").alias("lang_pred"), "score", "margin", "rejected")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 13-word passages of benchmark items, and of which."""
    found = find_benchmark_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long lines that at least five documents share."""
    kept = drop_shared_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    sized, mix = mix_sources(_table(spark, folder, "documents"))
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sized.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that have at least 85 % of their three-word shingles in common."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of 0.98 or more."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document, and what else the search found."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.col("personal_data.kind")
    base = F.filter("personal_data", lambda s: s["kind"].isin(*KINDS[:4]))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is to a model trained on nine in ten of them."""
    scored = score_texts(_table(spark, folder, "documents"), ~_held_out(10))
    return scored.withColumn("held_out", _held_out(10))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_texts(_table(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by likeness to the benchmark texts, and the rank of the tenth that is drawn."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10)
