"""CSV exports of search results: the leaderboard and the per-fold metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.operators import trials
from rarewatch.sources.tables import read_csv, write_csv

LEADERBOARD_CSV = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("mean", T.DoubleType()),
    ]
)


def export_run(trials_table: DataFrame, run_id: str, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/leaderboard`` and ``<out_dir>/fold_metrics`` for one run,
    replacing earlier exports, and return the leaderboard as read back."""
    run = trials_table.filter(F.col("run_id") == run_id)
    board = trials.leaderboard(trials.model_summary(run)).select(*LEADERBOARD_CSV.fieldNames())
    write_csv(board, f"{out_dir}/leaderboard")
    write_csv(run.select("model_id", "algorithm", "fold", "metric", "value"), f"{out_dir}/fold_metrics")
    return read_csv(trials_table.sparkSession, f"{out_dir}/leaderboard", LEADERBOARD_CSV)
