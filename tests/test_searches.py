"""Recipes, the budgeted search with its board, and the genetic search, on small budgets."""

import pytest
from pyspark.sql import functions as F

from rarewatch.plans import  genetic, models, queries, recipes
from rarewatch.sources.schemas import PREDICTORS


@pytest.fixture(scope="module")
def folds(spark, sf001):
    return queries.training_folds(spark, sf001)


@pytest.fixture(scope="module")
def test_rows(spark, sf001):
    return queries.split_rows(spark, sf001)[1]


def test_any_order_of_steps_prepares_new_rows_alike(folds, test_rows):
    smote = recipes.oversample(recipes.rebalancing.smote, 0.1, 5)
    steps = [recipes.normalize, smote, recipes.select_by_roc(0.8), recipes.normalize]
    model, rows, predictors = recipes.fit(steps, folds, "decision_tree")
    genuine = folds.count()
    assert rows.count() > genuine and rows.filter("txn_id >= 0").count() == genuine and 0 < len(predictors) < len(PREDICTORS)
    scored = models.probability_of_fraud(model, test_rows)
    assert scored.select(test_rows.columns).exceptAll(test_rows).isEmpty() and scored.count() == test_rows.count()
    # Rows to train on and rows to score go through the same stages.
    prepared = [f"prepared_{p}" for p in predictors]
    ready = folds
    for stage in model.stages[:-2]:
        ready = stage.transform(ready)
    pairs = ready.select("txn_id", *prepared).join(rows.select("txn_id", *[F.col(c).alias(f"{c}_trained") for c in prepared]), "txn_id")
    assert pairs.filter(" OR ".join(f"abs({c} - {c}_trained) > 1e-9" for c in prepared)).isEmpty()


def test_every_published_recipe_has_its_steps():
    assert {name: len(steps) for name, steps in recipes.RECIPES.items()} == {
        "basic": 1, "smote": 2, "adasyn": 2, "rose": 2, "roc": 1, "roc_smote": 3, "roc_adasyn": 3, "roc_rose": 3, "rec_1800": 2, "rec_3600": 4,
    }


def test_genetic_search_stops_and_resumes(spark, folds, test_rows, tmp_path, monkeypatch):
    monkeypatch.setattr(genetic, "BOUNDS", {"mtry": (1.0, 29.0), "trees": (10.0, 40.0), "min_n": (5.0, 400.0)})
    monkeypatch.setattr(genetic, "SUGGESTION", (5.0, 20.0, 10.0))
    log = str(tmp_path / "log")
    search = lambda generations: genetic.genetic_search(spark, folds, test_rows, 6, generations, 2, 10, log).collect()
    first, whole = search(1), search(8)
    assert [tuple(r) for r in whole[:6]] == [tuple(r) for r in first] and (whole[0].x1, whole[0].x2, whole[0].x3) == (5.0, 20.0, 10.0)
    best = [r.best_so_far for r in whole[::6]]
    assert best == sorted(best)
    gains = [i for i in range(len(best)) if i == 0 or best[i] > best[i - 1]]
    assert len(best) == min(8, gains[-1] + 3)
