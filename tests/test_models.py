"""Learners on a real split: probabilities in range, better than prevalence,
and a saved workflow scores exactly as before saving."""

import os
import tempfile

import pytest
from helpers import data_root
from pyspark.sql import functions as F

from rarewatch.operators import metrics
from rarewatch.plans import models, queries
from rarewatch.sources import registry


@pytest.fixture(scope="module")
def split(spark):
    return queries.split_rows(spark, os.path.join(data_root(), "sf0.01"))


@pytest.mark.parametrize("algorithm", ["logistic_regression", "decision_tree"])
def test_model_beats_prevalence_and_reloads(spark, split, algorithm):
    train, test = split
    model = models.fit_workflow(train, algorithm)
    scored = models.probability_of_fraud(model, test).withColumn("model_name", F.lit("m"))
    rows = scored.select("txn_id", "p1").collect()
    assert all(0.0 <= r["p1"] <= 1.0 for r in rows)
    prevalence = test.filter("class = 1").count() / test.count()
    assert metrics.pr_auc(scored).first()["pr_auc"] >= 5 * prevalence
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert registry.save(spark, root, algorithm, model, 29) == 1
    assert registry.save(spark, root, algorithm, model, 29) == 2
    loaded, version, _ = registry.load(spark, root, algorithm)
    assert version == 2
    again = dict(models.probability_of_fraud(loaded, test).select("txn_id", "p1").collect())
    assert all(abs(again[r["txn_id"]] - r["p1"]) < 1e-9 for r in rows)


def test_refit_is_repeatable(spark, split):
    train, test = split
    a = models.probability_of_fraud(models.fit_workflow(train, "random_forest", {"trees": 20}), test)
    b = models.probability_of_fraud(models.fit_workflow(train.repartition(3), "random_forest", {"trees": 20}), test)
    pa = dict(a.select("txn_id", "p1").collect())
    pb = dict(b.select("txn_id", "p1").collect())
    assert all(abs(pa[k] - pb[k]) < 1e-9 for k in pa)
