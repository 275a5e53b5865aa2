"""Streaming ingestion of the transaction feed and the score log.

Each stream is a file source with a declared schema. Every micro-batch is
merged into versioned state with ``foreachBatch``; the version is the batch
id, so a batch replayed after a restart finds its version committed and does
nothing, and stream progress lives in the query's checkpoint folder. State is
per-key summaries merged by max/min, so rows may arrive in any order: an
older version or score arriving late never replaces a newer one, and a
score may arrive before its transaction (it waits in the score state until
the transaction's row is there).

Downstream tables (clean, scored, alerts, hourly monitor, metrics) are
derived from the latest committed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.operators import cleaning, metrics, thresholds
from rarewatch.plans import ingest
from rarewatch.sources.schemas import ALERT_SCORES, CARD_TXNS
from rarewatch.sources.versioned import commit, is_committed, latest_version, read_version, write_table


def _run(stream: DataFrame, checkpoint: str, handler, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def transactions_stream(
    spark: SparkSession, source_glob: str, state_root: str, checkpoint: str, max_files: int | None = None
):
    """Merge the card transaction stream into clean and quarantine state."""
    reader = spark.readStream.schema(CARD_TXNS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source_glob)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.merge_transactions(batch.sparkSession, state_root, batch, version=batch_id + 1)

    return _run(stream, checkpoint, handle)


def merge_current_scores(
    spark: SparkSession, root: str, batch: DataFrame, version: int, valid_only: bool = False
) -> None:
    """Merge a batch of score rows into the current-score state (newest per
    transaction and model). With ``valid_only`` rows with null or NaN p1 are
    ignored before merging, as alerting requires."""
    if is_committed(spark, root, version):
        return
    if valid_only:
        batch = batch.filter(F.col("p1").isNotNull() & ~F.isnan("p1"))
    current = cleaning.latest_scores(batch)
    if latest_version(spark, root) is not None:
        current = cleaning.latest_scores(read_version(spark, root, "current").unionByName(current))
    write_table(root, "current", current, version)
    commit(spark, root, version)


def scores_stream(
    spark: SparkSession,
    source_glob: str,
    state_root: str,
    checkpoint: str,
    valid_only: bool = False,
    max_files: int | None = None,
):
    reader = spark.readStream.schema(ALERT_SCORES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source_glob)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_current_scores(batch.sparkSession, state_root, batch, batch_id + 1, valid_only)

    return _run(stream, checkpoint, handle)


def clean_state(spark: SparkSession, txn_root: str) -> DataFrame:
    return ingest.read_table_version(spark, txn_root, "clean")


def scored_state(spark: SparkSession, txn_root: str, score_root: str, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """S from the latest committed transaction and score state."""
    current = read_version(spark, score_root, "current")
    return cleaning.attach_scores(current, clean_state(spark, txn_root), extra_cols)


def open_alerts(spark: SparkSession, score_root: str, threshold: float = 0.5) -> DataFrame:
    """Pairs whose current (valid) score is above the cut-off; orphans included."""
    current = read_version(spark, score_root, "current")
    return current.filter(F.col("p1") > threshold).select(
        "txn_id", "model_name", "score_id", "model_version", "scored_ts", "p1"
    )


def hourly_monitor(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per model and event hour (UTC): counts, recall, precision and missed amount."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_ts") / 3600) * 3600)
    flag = F.col("p1") > threshold
    pos = F.col("class") == 1
    agg = scored.groupBy("model_name", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos).alias("positives"),
        F.count_if(flag).alias("flagged"),
        F.count_if(flag & pos).alias("tp"),
        F.coalesce(F.sum(F.when(~flag & pos, thresholds.cents())), F.lit(0)).alias("_missed_cents"),
    )
    return agg.select(
        "model_name", "hour", "n", "positives", "flagged", "tp",
        F.when(F.col("positives") > 0, F.col("tp") / F.col("positives")).alias("recall"),
        F.when(F.col("flagged") > 0, F.col("tp") / F.col("flagged")).alias("precision"),
        (F.col("_missed_cents") / F.lit(100.0)).alias("amount_missed"),
    )


def model_metrics(scored: DataFrame) -> DataFrame:
    """Per model: size, positives, exact PR-AUC and the least-loss cut-off."""
    sizes = metrics.positives(scored)
    auc = metrics.pr_auc(scored)
    least = thresholds.min_loss_threshold(scored).select("model_name", "threshold", "loss")
    return sizes.join(auc, "model_name").join(least, "model_name").select(
        "model_name", "n", "positives", "pr_auc", "threshold", "loss"
    )
