"""Cleaning the transaction feed and the score log.

The feed repeats transactions: exact resends, and corrections with a later
``ingest_ts``. The clean table keeps, per ``txn_id``, its newest version when
that version is unambiguous and valid. Everything is expressed as one
partial (map-side) aggregation per key, so a transaction or card that
repeats millions of times is combined before the shuffle, never collected.

Per ``txn_id`` the aggregation keeps two structs over (ingest_ts, row): the
maximum, and the minimum of (-ingest_ts, row). Both pick a row with the
greatest ``ingest_ts``; they differ exactly when two distinct rows share it,
which is a conflict. Both merge by max/min, so summaries of separate batches
combine into the summary of their union, which is what incremental and
streaming ingestion rely on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.columns import label_as_int
from rarewatch.sources.schemas import CARD_TXNS, CLEAN_COLUMNS, FEATURES

_ROW_COLS = [f.name for f in CARD_TXNS.fields if f.name != "txn_id"]

REASONS = ["conflict", "label", "amount", "time", "features"]


def summarize_versions(raw: DataFrame) -> DataFrame:
    """Per txn_id: ``hi`` and ``lo`` structs of its newest rows (see module doc)."""
    row = [F.col(c) for c in _ROW_COLS]
    return raw.groupBy("txn_id").agg(
        F.max(F.struct(F.col("ingest_ts").alias("_k"), *row)).alias("hi"),
        F.min(F.struct((-F.unix_micros("ingest_ts")).alias("_k"), *row)).alias("lo"),
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summary rows of overlapping batches into one row per txn_id."""
    return summaries.groupBy("txn_id").agg(F.max("hi").alias("hi"), F.min("lo").alias("lo"))


def _reason(summary: DataFrame) -> Column:
    def hi(c: str) -> Column:
        return F.col(f"hi.{c}")

    same = reduce(lambda a, b: a & b, [hi(c).eqNullSafe(F.col(f"lo.{c}")) for c in _ROW_COLS])
    bad_features = reduce(lambda a, b: a | b, [hi(c).isNull() | F.isnan(hi(c)) for c in FEATURES])
    return (
        F.when(~same, "conflict")
        .when(hi("class").isNull() | ~hi("class").isin(0, 1), "label")
        .when(hi("amount").isNull() | (hi("amount") < 0), "amount")
        .when(hi("time_s").isNull(), "time")
        .when(bad_features, "features")
    )


def clean_from_summary(summary: DataFrame) -> DataFrame:
    """The clean table: one row per valid txn_id with its newest stored values."""
    return summary.filter(_reason(summary).isNull()).select(
        "txn_id", *[F.col(f"hi.{c}").alias(c) for c in CLEAN_COLUMNS if c != "txn_id"]
    )


def rejected_from_summary(summary: DataFrame) -> DataFrame:
    """Rejected txn_ids with the first reason that applies and the newest ingest time."""
    return (
        summary.withColumn("reason", _reason(summary))
        .filter(F.col("reason").isNotNull())
        .select("txn_id", "reason", F.col("hi.ingest_ts").alias("latest_ingest_ts"))
    )


def ingest_transactions(raw: DataFrame) -> DataFrame:
    """Clean table C: the newest valid version of each transaction.

    Exact resends collapse on their own, since equal rows produce equal
    structs; the descriptor takes part in conflict detection but is not kept.
    """
    return clean_from_summary(summarize_versions(raw))


def transaction_quarantine(raw: DataFrame) -> DataFrame:
    """Rejected transactions with reason, newest ingest time and distinct-row count."""
    versions = raw.dropDuplicates().groupBy("txn_id").agg(F.count(F.lit(1)).alias("n_versions"))
    rejected = rejected_from_summary(summarize_versions(raw))
    return rejected.join(versions, "txn_id").select(
        "txn_id", "reason", "latest_ingest_ts", "n_versions"
    )


def latest_scores(scores: DataFrame) -> DataFrame:
    """The current score of each (txn_id, model_name): newest scored_ts, then score_id."""
    return scores.groupBy("txn_id", "model_name").agg(
        F.max(F.struct("scored_ts", "score_id", "model_version", "p1")).alias("s")
    ).select("txn_id", "model_name", "s.scored_ts", "s.score_id", "s.model_version", "s.p1")


def valid_probability(col: str = "p1") -> Column:
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (c >= 0) & (c <= 1)


def attach_scores(current: DataFrame, clean: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Scored table S: current valid scores joined to truth and amount from C.

    ``extra_cols`` carries more columns of C (merchant, event time) along the
    same join, so downstream breakdowns need no second join.
    """
    return (
        current.filter(valid_probability())
        .join(clean.select("txn_id", "amount", label_as_int("class").alias("class"), *extra_cols), "txn_id")
        .select("txn_id", "model_name", "model_version", "p1", "amount", "class", *extra_cols)
    )


def ingest_scores(scores: DataFrame, clean: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    return attach_scores(latest_scores(scores), clean, extra_cols)


def orphan_scores(scores: DataFrame, clean: DataFrame) -> DataFrame:
    """Current scores whose transaction is not in the clean table."""
    return latest_scores(scores).join(clean.select("txn_id"), "txn_id", "left_anti")


# DuckDB statement of the clean table, used as an independent check.


def nan_sql(col: str) -> str:
    """NaN test in DuckDB; the text cast keeps the planner from folding it away
    using Parquet column statistics."""
    return f"isnan(CAST(CAST({col} AS VARCHAR) AS DOUBLE))"


_FEATURE_BAD_SQL = " OR ".join(f"{c} IS NULL OR {nan_sql(c)}" for c in FEATURES)
CHECKED_TRANSACTIONS_SQL = f"""
raw_distinct AS (SELECT DISTINCT * FROM card_txns),
versioned AS (
  SELECT *, max(ingest_ts) OVER (PARTITION BY txn_id) AS _latest,
         count(*) OVER (PARTITION BY txn_id) AS _n_versions
  FROM raw_distinct),
newest AS (
  SELECT *, count(*) OVER (PARTITION BY txn_id) AS _n_latest
  FROM versioned WHERE ingest_ts = _latest),
checked AS (
  SELECT *, CASE
      WHEN _n_latest > 1 THEN 'conflict'
      WHEN class IS NULL OR class NOT IN (0, 1) THEN 'label'
      WHEN amount IS NULL OR amount < 0 THEN 'amount'
      WHEN time_s IS NULL THEN 'time'
      WHEN {_FEATURE_BAD_SQL} THEN 'features' END AS _reason
  FROM newest),
clean AS (SELECT {", ".join(CLEAN_COLUMNS)} FROM checked WHERE _reason IS NULL)
"""

CLEAN_TRANSACTIONS_SQL = f"WITH {CHECKED_TRANSACTIONS_SQL} SELECT * FROM clean"

QUARANTINED_TRANSACTIONS_SQL = f"""WITH {CHECKED_TRANSACTIONS_SQL}
SELECT DISTINCT txn_id, _reason AS reason, _latest AS latest_ingest_ts, _n_versions AS n_versions
FROM checked WHERE _reason IS NOT NULL"""

# The scored table S on top of the clean table.
SCORED_CTE_SQL = f"""{CHECKED_TRANSACTIONS_SQL},
current_scores AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id, model_name
                                 ORDER BY scored_ts DESC, score_id DESC) AS _rn
    FROM alert_scores) WHERE _rn = 1),
scored AS (
  SELECT s.txn_id, s.model_name, s.model_version, s.p1, c.amount, c.class
  FROM current_scores s JOIN clean c ON s.txn_id = c.txn_id
  WHERE s.p1 IS NOT NULL AND NOT {nan_sql('s.p1')} AND s.p1 >= 0 AND s.p1 <= 1)
"""

SCORED_TRANSACTIONS_SQL = f"WITH {SCORED_CTE_SQL} SELECT * FROM scored"
