"""Hand-sized goldens for the metric, threshold and cost operators."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rarewatch.operators import metrics, thresholds

# Ten scored rows: ties at 0.9 and 0.5, exact zeros, a zero amount.
TEN = [
    (1, 0.9, 1, 100.0), (2, 0.9, 0, 50.0), (3, 0.8, 1, 200.0), (4, 0.5, 1, 40.0), (5, 0.5, 0, 300.0),
    (6, 0.3, 0, 20.0), (7, 0.2, 1, 10.0), (8, 0.1, 0, 500.0), (9, 0.0, 0, 80.0), (10, 0.0, 0, 0.0),
]


@pytest.fixture(scope="module")
def ten(spark):
    return spark.createDataFrame(TEN, "txn_id long, p1 double, class int, amount double").withColumn(
        "model_name", F.lit("m")
    )


def test_pr_auc_starts_at_precision_one(ten):
    assert metrics.pr_auc(ten).first()["pr_auc"] == pytest.approx(0.625595, abs=1e-6)


def test_pr_curve_groups_ties(ten):
    curve = metrics.pr_curve(ten).orderBy(F.col("threshold").desc()).collect()
    assert curve[0]["threshold"] == float("inf") and curve[0]["precision"] == 1.0
    assert len(curve) == 1 + 7


def test_precision_at_recall_takes_highest_threshold(ten):
    row = metrics.precision_at_recall(ten, 0.9).first()
    assert row["threshold"] == 0.2
    assert row["precision"] == pytest.approx(4 / 7)


def test_binned_auc_is_close(ten):
    assert metrics.pr_auc_binned(ten).first()["pr_auc"] == pytest.approx(0.625595, abs=0.02)


def test_precision_is_null_when_nothing_flagged(ten):
    assert metrics.classification_metrics(ten, 1.0).first()["precision"] is None


def test_min_loss_takes_first_of_tied_run(ten):
    row = thresholds.min_loss_threshold(ten).first()
    assert row["threshold"] == pytest.approx(0.1)
    assert row["loss"] == pytest.approx(37.0)


def test_grid_choices(ten):
    picks = {r["policy"]: r["idx"] for r in thresholds.threshold_choices(ten).collect()}
    assert picks == {"recall_0.9": 0, "precision_0.9": 500, "break_even": 300}


def test_grid_buckets_match_direct_comparison(spark):
    # Scores on grid points and one double either side of them.
    import numpy as np

    vals = []
    for i in range(0, 1000, 7):
        g = i / 999
        vals += [g, float(np.nextafter(g, 2)), float(np.nextafter(g, -1))]
    vals = [min(max(v, 0.0), 1.0) for v in vals]
    rows = [(k, v, k % 2, 1.0) for k, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "txn_id long, p1 double, class int, amount double").withColumn("model_name", F.lit("m"))
    sweep = {r["idx"]: (r["tp"], r["fp"]) for r in thresholds.threshold_sweep(df).collect()}
    for i in range(0, 1000, 37):
        t = i / 999
        tp = sum(1 for _, v, c, _ in rows if v > t and c == 1)
        fp = sum(1 for _, v, c, _ in rows if v > t and c == 0)
        assert sweep[i] == (tp, fp)


def test_recall_never_rises_with_threshold(ten):
    recalls = [r["recall"] for r in thresholds.threshold_sweep(ten).orderBy("idx").collect()]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))


def test_binned_area_where_scores_crowd_near_zero(spark):
    draw = np.random.default_rng(4)
    label = (draw.random(20_000) < 0.02).astype(int)
    p1 = np.clip(draw.gamma(2, 1e-4, 20_000) * (1 + 4 * label), 0, 1)
    rows = spark.createDataFrame(pd.DataFrame({"model_name": "m", "class": label, "p1": p1}))
    exact, binned = metrics.pr_auc(rows).first()["pr_auc"], metrics.pr_auc_binned(rows).first()["pr_auc"]
    assert abs(exact - binned) < 0.005
    few = rows.limit(5_000)
    assert abs(metrics.pr_auc(few).first()["pr_auc"] - metrics.pr_auc_binned(few).first()["pr_auc"]) < 1e-9
    none = metrics.pr_auc_binned(rows.withColumn("class", F.lit(0))).first()
    assert none["pr_auc"] is None
