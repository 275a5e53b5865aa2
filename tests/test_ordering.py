"""Distributed ranks and running totals equal a single-machine computation,
whatever the input partitioning."""

import random

import pandas as pd
from pyspark.sql import functions as F

from rarewatch.operators.ordering import rank_within, running_totals


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    # Skewed groups: one group holds most rows.
    return [(i, "big" if rng.random() < 0.9 else f"g{rng.randint(0, 4)}", rng.randint(0, 50), rng.randint(0, 3)) for i in range(n)]


def test_rank_within_matches_pandas(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, grp string, key int, w int").repartition(13)
    got = rank_within(df, ["grp"], [F.col("key"), F.col("id")], "rank").toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "grp", "key", "w"]).sort_values(["grp", "key", "id"])
    pdf["rank"] = pdf.groupby("grp").cumcount() + 1
    merged = got.merge(pdf, on="id", suffixes=("", "_e"))
    assert len(merged) == len(rows)
    assert (merged["rank"] == merged["rank_e"]).all()


def test_running_totals_match_pandas(spark):
    rows = _rows(seed=3)
    df = spark.createDataFrame(rows, "id long, grp string, key int, w int").repartition(5)
    pts = df.groupBy("grp", "key").agg(F.sum("w").alias("w"))
    got = running_totals(pts, ["grp"], [F.col("key").desc()], ["w"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "grp", "key", "w"]).groupby(["grp", "key"], as_index=False)["w"].sum()
    pdf = pdf.sort_values(["grp", "key"], ascending=[True, False])
    pdf["cum_w"] = pdf.groupby("grp")["w"].cumsum()
    merged = got.merge(pdf, on=["grp", "key"], suffixes=("", "_e"))
    assert len(merged) == len(pdf)
    assert (merged["cum_w"] == merged["cum_w_e"]).all()
