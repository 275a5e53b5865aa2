"""End-to-end jobs: the published AutoML route, the genetic route, and comparisons of recipes and of
training with and without oversampling.

Each stage writes its result under the job's folder and the job skips a stage
whose output is already committed, so a stopped job resumes from the last
finished stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.config import materialize
from rarewatch.operators import cleaning, metrics, rebalancing, splitting, thresholds, trials
from rarewatch.operators.cost import loss_at_threshold
from rarewatch.plans import automl, genetic, models, recipes, selection
from rarewatch.plans.fold_rows import single_fit_rows
from rarewatch.plans.predictors import ScoringModel
from rarewatch.plans.side_by_side import fit_models, score_arrays
from rarewatch.sources import registry
from rarewatch.sources.schemas import PREDICTORS
from rarewatch.sources.tables import write_csv
from rarewatch.sources.versioned import commit, latest_version, read_version, write_table


def stage(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    """Run ``build()`` once: its result is written under root/name and reused by reruns."""
    stage_root = f"{root}/{name}"
    if latest_version(spark, stage_root) is not None:
        return read_version(spark, stage_root, "out")
    out = write_table(stage_root, "out", build(), 1)
    commit(spark, stage_root, 1)
    return out


# Workflows of the budgeted search: seconds, whether training rows are oversampled, and the leader's name.
AUTOML = {"rec_1800": (1800.0, False, "fit_1800"), "rec_3600": (3600.0, True, "fit_3600")}


def automl_search(train_folds: DataFrame, root: str, registry_root: str, workflow: str, max_models: int = automl.MAX_MODELS) -> DataFrame:
    """Run one workflow's budgeted search and save its leader to the registry."""
    spark = train_folds.sparkSession
    budget, oversampled, name = AUTOML[workflow]
    board = automl.budgeted_search(train_folds, f"{root}/{workflow}", workflow, budget, 1, max_models, oversampled)
    best = automl.load_model(spark, f"{root}/{workflow}", automl.leader(board))
    model = PipelineModel([ScoringModel(best, list(PREDICTORS))])
    registry.save(spark, registry_root, name, model, len(models.kept_predictors(train_folds)))
    return board


def fraud_automl_job(spark: SparkSession, card_txns: DataFrame, root: str, max_models: int = automl.MAX_MODELS) -> DataFrame:
    """Clean and split the feed, search both workflows, save both leaders, score training and test rows,
    and compare alert policies chosen on training rows on the test rows."""
    clean = stage(spark, root, "clean", lambda: cleaning.ingest_transactions(card_txns).drop("time_s"))
    stage(spark, root, "quarantine", lambda: cleaning.transaction_quarantine(card_txns))
    split = stage(spark, root, "split", lambda: splitting.stratified_split(clean, 0.8, "split:42"))
    folds = splitting.stratified_kfold(split.filter("is_train"), 10, "fold:42").select("txn_id", "fold")
    train_folds = stage(spark, root, "train_folds", lambda: clean.join(folds, "txn_id"))
    scored = None
    for workflow, (_, _, name) in AUTOML.items():
        stage(spark, root, f"board_{workflow}", lambda w=workflow: automl_search(train_folds, f"{root}/automl", f"{root}/registry", w, max_models))

        def score(name=name) -> DataFrame:
            model, _, _ = registry.load(spark, f"{root}/registry", name)
            rows = models.probability_of_fraud(model, clean.join(split.select("txn_id", "is_train"), "txn_id"))
            return rows.select("txn_id", "class", "amount", "p1", "is_train", F.lit(name).alias("model_name"))

        part = stage(spark, root, f"scored_{name}", score)
        scored = part if scored is None else scored.unionByName(part)
    stage(spark, root, "losses", lambda: thresholds.loss_curve(scored.filter("is_train"), 1001))
    return stage(spark, root, "policies", lambda: thresholds.policy_comparison(scored))


def ten_recipes(train: DataFrame, test: DataFrame, root: str, algorithm: str = "random_forest", params: dict | None = None) -> DataFrame:
    """The same model trained on each recipe, judged on test rows. Models, each with its fitted recipe, go
    to the registry under ``root``, and test scores to ``root``/test_scores."""
    spark = train.sparkSession

    def run(name: str) -> tuple:
        model, rows, predictors = recipes.fit(recipes.RECIPES[name], train, algorithm, params)
        counts = rebalancing.class_counts(rows)
        scores = models.probability_of_fraud(model, test).select("txn_id", "class", "p1", F.lit(name).alias("recipe"))
        return model, (name, *counts, predictors), materialize(scores, f"scores-{name}")

    with ThreadPoolExecutor(3) as pool:
        done = list(pool.map(run, recipes.RECIPES))
    for model, (name, _, _, predictors), _ in done:
        registry.save(spark, f"{root}/registry", f"recipe_{name}", model, len(predictors))
    scored = reduce(DataFrame.unionByName, [s for _, _, s in done])
    version = (latest_version(spark, root) or 0) + 1
    scored = write_table(root, "test_scores", scored, version)
    commit(spark, root, version)
    facts = spark.createDataFrame([f for _, f, _ in done], "recipe string, n0 long, n1 long, predictors array<string>")
    at_recall = metrics.precision_at_recall(scored, 0.9, ["recipe"]).select("recipe", F.col("precision").alias("precision_at_recall"))
    return facts.join(metrics.pr_auc(scored, ["recipe"]), "recipe").join(at_recall, "recipe")


def genetic_tuning_job(
    spark: SparkSession, train: DataFrame, test: DataFrame, root: str, population: int = 50, generations: int = 20
) -> DataFrame:
    """Genetic search on the holdout, reporting the best rounded settings."""
    hist = genetic.genetic_search(spark, train, test, population, generations, 5, 10, f"{root}/generations")
    hist = materialize(hist, "genetic-history")
    best = hist.orderBy(F.col("fitness").desc_nulls_last(), "generation", "individual").first()
    mtry, trees, min_n, threshold, _ = genetic.Holdout(train, test, 10).fitness([(best["x1"], best["x2"], best["x3"])])[0]
    n_gen = hist.agg(F.max("generation")).first()[0]
    return spark.createDataFrame(
        [(mtry, trees, min_n, best["fitness"], threshold, int(n_gen))],
        "mtry int, trees int, min_n int, fitness double, threshold double, generations int",
    )


def anneal_tuning_job(found: DataFrame, out_dir: str) -> DataFrame:
    """Rank a search's configurations by their mean PR-AUC over the folds, and write the ranking as CSV."""
    summary = trials.model_summary(found.withColumns({"run_id": F.lit("annealing"), "search": F.lit("annealing")}).filter("metric = 'pr_auc'"))
    ranked = trials.leaderboard(summary).select("rank", "model_id")
    board = materialize(ranked.join(summary, "model_id").select("rank", "workflow", "model_id", "algorithm", "mean", "std_err"), "leaderboard")
    write_csv(board.orderBy("rank"), out_dir)
    return board


FAMILIES = ("logistic_regression", "decision_tree", "random_forest", "boosted_trees", "neural_network", "polynomial_svm")


def oversampling_comparison(train_folds: DataFrame, test: DataFrame, root: str, algorithms: Sequence[str] = FAMILIES) -> DataFrame:
    """The same families fitted with the plain and the oversampled recipe, judged on test rows: PR-AUC,
    precision and recall at the point nearest 90% recall, and money lost at the least-loss cut-off chosen
    on training rows. All families of a recipe are fitted together. Test scores and result are kept under ``root``."""
    spark, trained, tested = train_folds.sparkSession, [], []
    whole = train_folds.withColumn("fold", F.lit(0))
    for recipe, kind in (("basic", "basic"), ("oversampled", "oversampled")):
        prepared = selection.prepare_fold(whole, -1, kind)
        ready = models.assemble_prepared(prepared.recipe, prepared.train)
        laid = single_fit_rows(ready, vector_to_array(models.FEATURES), F.col("class"))
        fits = fit_models(laid, [(a, models.settings(a)) for a in algorithms])
        named = {f"{recipe}|{a}": f[0] for a, f in zip(algorithms, fits)}
        for rows, parts in ((train_folds, trained), (test, tested)):
            x = vector_to_array(prepared.recipe.stages[-1].getOutputCol())
            scored = prepared.recipe.transform(rows).select("txn_id", "class", "amount", x.alias("x"))
            parts.append(score_arrays(scored, F.col("x"), named).withColumnRenamed("model_id", "model_name"))
    test_scores = write_table(root, "test_scores", reduce(DataFrame.unionByName, tested), (latest_version(spark, root) or 0) + 1)
    train_scores = materialize(reduce(DataFrame.unionByName, trained), "cmp-train")
    auc = metrics.pr_auc(test_scores)
    par = metrics.precision_at_recall(test_scores, 0.9).select(
        "model_name", F.col("precision").alias("precision_at_recall"), "recall", "threshold"
    )
    least = thresholds.min_loss_threshold(train_scores).select("model_name", F.col("threshold").alias("_t"))
    loss = test_scores.join(F.broadcast(least), "model_name")
    lost = loss_at_threshold(loss, "_t").select("model_name", "loss")
    out = auc.join(par, "model_name").join(lost, "model_name")
    out = out.select(
        F.split("model_name", r"\|")[0].alias("recipe"), F.split("model_name", r"\|")[1].alias("algorithm"),
        "pr_auc", "precision_at_recall", "recall", "threshold", "loss",
    )
    version = (latest_version(spark, root) or 0) + 1
    out = write_table(root, "comparison", out, version)
    commit(spark, root, version)
    return out
