"""Incremental ingestion of the transaction feed and the score log.

State lives in versioned tables (see ``sources.versioned``). Each batch is
summarised per key and merged into the previous summary by max/min, which is
idempotent: merging a batch twice, or an older version after a newer one,
changes nothing. Clean, quarantine, scored and orphan tables are derived from
the merged summaries and committed together under one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.operators import cleaning
from rarewatch.sources.versioned import commit, is_committed, latest_version, read_version, write_table


def merge_transactions(
    spark: SparkSession, root: str, raw_batch: DataFrame, version: int | None = None
) -> int:
    """Merge a batch of raw feed rows into the clean and quarantine tables under root.

    With an explicit ``version`` (a micro-batch id) an already committed
    version is skipped, so replaying a batch after a restart is a no-op.
    """
    previous_version = latest_version(spark, root)
    v = version if version is not None else (previous_version or 0) + 1
    if version is not None and is_committed(spark, root, v):
        return v
    summary = cleaning.summarize_versions(raw_batch)
    row_hash = F.xxhash64(*[F.col(c) for c in raw_batch.columns])
    versions = raw_batch.select("txn_id", row_hash.alias("row_hash")).distinct()
    if previous_version is not None:
        summary = cleaning.combine_summaries(read_version(spark, root, "summary").unionByName(summary))
        versions = read_version(spark, root, "versions").unionByName(versions).distinct()
    merged = write_table(root, "summary", summary, v)
    counts = write_table(root, "versions", versions, v).groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("n_versions")
    )
    write_table(root, "clean", cleaning.clean_from_summary(merged), v)
    write_table(root, "quarantine", cleaning.rejected_from_summary(merged).join(counts, "txn_id"), v)
    commit(spark, root, v)
    return v


def merge_scores(
    spark: SparkSession, root: str, scores_batch: DataFrame, clean: DataFrame, version: int | None = None
) -> int:
    """Merge a batch of score-log rows; rebuild the scored table S and the orphan table."""
    previous_version = latest_version(spark, root)
    v = version if version is not None else (previous_version or 0) + 1
    if version is not None and is_committed(spark, root, v):
        return v
    current = cleaning.latest_scores(scores_batch)
    if previous_version is not None:
        current = cleaning.latest_scores(read_version(spark, root, "current").unionByName(current))
    merged = write_table(root, "current", current, v)
    write_table(root, "scored", cleaning.attach_scores(merged, clean), v)
    write_table(root, "orphans", merged.join(clean.select("txn_id"), "txn_id", "left_anti"), v)
    commit(spark, root, v)
    return v


def read_table_version(spark: SparkSession, root: str, table: str) -> DataFrame:
    df = read_version(spark, root, table)
    if df is None:
        raise FileNotFoundError(f"no committed version of {table} under {root}")
    return df
