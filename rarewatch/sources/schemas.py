"""Declared schemas of the input tables and the column lists operators share."""

from __future__ import annotations

from pyspark.sql import types as T

FEATURES = [f"v{i}" for i in range(1, 29)]
# Model inputs: the 28 anonymised components and the amount, in stored order.
PREDICTORS = FEATURES + ["amount"]
# Numeric columns that profiling reports on, in stored order.
NUMERIC = ["time_s"] + PREDICTORS

CARD_TXNS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("time_s", T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in FEATURES],
        T.StructField("amount", T.DoubleType()),
        T.StructField("class", T.IntegerType()),
        T.StructField("descriptor", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

# The clean transaction table: the raw feed without the free-text descriptor.
CLEAN_COLUMNS = [f.name for f in CARD_TXNS.fields if f.name != "descriptor"]

ALERT_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_ts", T.TimestampType()),
        T.StructField("p1", T.DoubleType()),
    ]
)

SCORE_HISTORY = T.StructType(
    [
        T.StructField("history_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("in_training", T.BooleanType()),
        T.StructField("p1", T.DoubleType()),
    ]
)

TUNING_TRIALS = T.StructType(
    [
        T.StructField("trial_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("search", T.StringType()),
        T.StructField("workflow", T.StringType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("iteration", T.IntegerType()),
        T.StructField("params", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("fold", T.IntegerType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("elapsed_s", T.DoubleType()),
        T.StructField("logged_ts", T.TimestampType()),
    ]
)

SEARCH_SPACE = T.StructType(
    [
        T.StructField("param_key", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("param", T.StringType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("is_integer", T.BooleanType()),
        T.StructField("log_scale", T.BooleanType()),
    ]
)

SCHEMAS = {
    "card_txns": CARD_TXNS,
    "alert_scores": ALERT_SCORES,
    "score_history": SCORE_HISTORY,
    "tuning_trials": TUNING_TRIALS,
    "search_space": SEARCH_SPACE,
}
