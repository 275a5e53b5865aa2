"""Named queries: each takes a Spark session and the folder holding the input
tables (``card_txns``, ``alert_scores``, ``score_history``, ``tuning_trials``,
``search_space`` as Parquet) and returns a DataFrame.

They are thin compositions of the operators; the operators hold the logic.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import rarewatch
from rarewatch.config import materialize, scratch_path, state_path

from rarewatch.operators import (
    cleaning,
    drift,
    features,
    metrics,
    profiling,
    rebalancing,
    splitting,
    thresholds,
    velocity,
)
from rarewatch.plans import  genetic, ingest, jobs, models, stacking
from rarewatch.plans.fold_rows import fold_rows
from rarewatch.plans.predictors import ScoringModel
from rarewatch.sources import exports, registry, tables
from rarewatch.sources.schemas import CLEAN_COLUMNS, PREDICTORS
from rarewatch.sources.versioned import commit, latest_version, stored_once, write_table
from rarewatch.streaming import feeds


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table C, stored once for each state of the feed: the first query that needs it
    writes it, later ones read the columns they use. A changed feed gets a new table."""
    root = state_path(spark, f"clean-{rarewatch.__version__}/{tables.table_state(spark, data_dir, 'card_txns')}")
    return stored_once(spark, root, lambda: cleaning.ingest_transactions(tables.read_card_txns(spark, data_dir)))


def scored_table(spark: SparkSession, data_dir: str, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """The scored table S (current valid score per transaction and model), materialised."""
    scores = tables.read_alert_scores(spark, data_dir)
    return materialize(cleaning.ingest_scores(scores, clean_table(spark, data_dir), extra_cols), "scored")


# Ingestion -----------------------------------------------------------------


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed, merge it into versioned clean and quarantine tables, read C back."""
    root = scratch_path(spark, "feed")
    ingest.merge_transactions(spark, root, tables.read_card_txns(spark, data_dir))
    return ingest.read_table_version(spark, root, "clean")


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.transaction_quarantine(tables.read_card_txns(spark, data_dir))


def ingest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current score per (transaction, model) with truth and amount; orphans go to a side table."""
    root = scratch_path(spark, "scores")
    ingest.merge_scores(spark, root, tables.read_alert_scores(spark, data_dir), clean_table(spark, data_dir))
    return ingest.read_table_version(spark, root, "scored")


# Evaluation of deployed scores ---------------------------------------------


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(scored_table(spark, data_dir), 0.5)


def confusion_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_statistics(scored_table(spark, data_dir), 0.5)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_metrics(scored_table(spark, data_dir), 0.5)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_curve(scored_table(spark, data_dir))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_auc(scored_table(spark, data_dir))


def pr_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_auc_binned(scored_table(spark, data_dir))


def precision_at_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.precision_at_recall(scored_table(spark, data_dir), 0.9)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.threshold_sweep(scored_table(spark, data_dir), 1000)


def threshold_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.threshold_choices(scored_table(spark, data_dir))


def loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.loss_curve(scored_table(spark, data_dir), 1001)


def min_loss_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.min_loss_threshold(scored_table(spark, data_dir), 1001)


def merchant_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly shift of every large merchant's scores against the rows its model was trained on."""
    return drift.merchant_drift(tables.read_table(spark, data_dir, "score_history"))


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, and for how much, a card paid in the 10 minutes, hour and day before each transaction."""
    return velocity.card_velocity(clean_table(spark, data_dir))


# Profiling -------------------------------------------------------------------


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_summary(tables.read_card_txns(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_balance(clean_table(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_profile(tables.read_card_txns(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.feature_histograms(clean_table(spark, data_dir))


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.feature_quantiles(clean_table(spark, data_dir))


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.feature_quantiles_approx(clean_table(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(clean_table(spark, data_dir))


def pca_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.pca_profile(clean_table(spark, data_dir))


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_density(clean_table(spark, data_dir))


def point_biserial(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.point_biserial(clean_table(spark, data_dir))


def correlation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_test(profiling.point_biserial(clean_table(spark, data_dir)))


def feature_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.feature_long(clean_table(spark, data_dir))


# Splits and samples ------------------------------------------------------------


def split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.stratified_split(clean_table(spark, data_dir), 0.8, "split:42")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the 80/20 split, with all columns of the clean table."""
    clean = clean_table(spark, data_dir)
    return clean.filter(splitting.training_rows(clean, 0.8, "split:42"))


def folds_table(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_table(spark, data_dir).filter("is_train")
    return splitting.stratified_kfold(train, 10, "fold:42")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_table(spark, data_dir)


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    return folds_table(spark, data_dir)


def fold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.fold_counts(folds_table(spark, data_dir))


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.sample_exact(clean_table(spark, data_dir), 1000, "sample:10")


def downsample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.downsample_majority(clean_table(spark, data_dir), 50_000, "down:10")


# Trial log -----------------------------------------------------------------------


# Feature preparation -------------------------------------------------------------


def near_zero_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.near_zero_variance(training_rows(spark, data_dir))


def roc_feature_select(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.roc_feature_select(training_rows(spark, data_dir))


def prepared_split(spark: SparkSession, data_dir: str):
    """Fit the filter-and-scale recipe on training rows; return (recipe, prepared rows)
    with every clean row, training and test alike, materialised."""
    clean = clean_table(spark, data_dir)
    rows = clean.withColumn("is_train", splitting.training_rows(clean, 0.8, "split:42"))
    recipe = features.fit_recipe(rows.filter("is_train"))
    prepared = features.prepared_columns(recipe, rows, ["txn_id", "is_train", "class"])
    return recipe, materialize(prepared, "prepared")


def recipe_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """rec_1800: near-zero-variance filter and scaling fitted on training rows, applied to all. The fitted
    recipe goes to the registry, to prepare new rows the same way."""
    recipe, prepared = prepared_split(spark, data_dir)
    registry.save(spark, registry_root(spark, data_dir), "recipe_prepare", recipe, len(features.recipe_columns(recipe)))
    return prepared


# Neighbours and rebalancing ------------------------------------------------------


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_rows(spark, data_dir)
    nn = rebalancing.minority_neighbors(train, PREDICTORS, 5)
    return nn.select(F.col("qid").alias("txn_id"), "rank", F.col("nid").alias("neighbor_id"), "distance")


def _synthetic_output(df: DataFrame) -> DataFrame:
    return df.select("parent_id", "neighbor_id", "u", *PREDICTORS, "class")


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    return _synthetic_output(rebalancing.smote(training_rows(spark, data_dir), PREDICTORS, 5, 0.5, 123))


def borderline_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    return _synthetic_output(rebalancing.borderline_smote(training_rows(spark, data_dir), PREDICTORS, 5, 0.5, 135))


def adasyn(spark: SparkSession, data_dir: str) -> DataFrame:
    return _synthetic_output(rebalancing.adasyn(training_rows(spark, data_dir), PREDICTORS, 5, 0.5, 135))


def rose(spark: SparkSession, data_dir: str) -> DataFrame:
    return _synthetic_output(rebalancing.rose(training_rows(spark, data_dir), PREDICTORS, 0.5, 245))


def tomek_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalancing.tomek_links(training_rows(spark, data_dir), PREDICTORS, exact=True)


def tomek_links_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalancing.tomek_links(training_rows(spark, data_dir), PREDICTORS, exact=False)


def scored_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """S with the 80/20 split flag of each transaction."""
    trains = splitting.training_rows(clean_table(spark, data_dir), 0.8, "split:42")
    return scored_table(spark, data_dir).withColumn("is_train", trains)


def threshold_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.threshold_transfer(scored_with_split(spark, data_dir), 0.9)


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.policy_comparison(scored_with_split(spark, data_dir))


# Models ---------------------------------------------------------------------------


def registry_root(spark: SparkSession, data_dir: str) -> str:
    """Where models of one data folder are kept, also for later sessions."""
    return state_path(spark, f"model-registry/{hashlib.sha256(data_dir.encode()).hexdigest()[:32]}")


def split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows) of the clean table under the 80/20 split."""
    clean = clean_table(spark, data_dir)
    trains = splitting.training_rows(clean, 0.8, "split:42")
    return clean.filter(trains), clean.filter(~trains)


def _train_and_score(spark: SparkSession, data_dir: str, algorithm: str, params: dict | None = None) -> DataFrame:
    train, test = split_rows(spark, data_dir)
    model = models.fit_workflow(train, algorithm, params, seed=1)
    n_features = len(model.stages[0].getInputCols())
    registry.save(spark, registry_root(spark, data_dir), algorithm, model, n_features)
    return models.probability_of_fraud(model, test).select("txn_id", "class", "p1", "prediction")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_and_score(spark, data_dir, "logistic_regression")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_and_score(spark, data_dir, "random_forest")


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_and_score(spark, data_dir, "decision_tree")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_and_score(spark, data_dir, "boosted_trees")


def neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_and_score(spark, data_dir, "neural_network")


def polynomial_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_and_score(spark, data_dir, "polynomial_svm")


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_and_score(spark, data_dir, "naive_bayes")


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a stack of four families, save it to the registry as one model, and score the test rows."""
    model = stacking.fit_stack(training_folds(spark, data_dir))
    registry.save(spark, registry_root(spark, data_dir), "stacked_ensemble", model, len(PREDICTORS))
    return models.probability_of_fraud(model, split_rows(spark, data_dir)[1]).select("txn_id", "class", "p1", "prediction")


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every clean row with the latest saved logistic_regression workflow,
    fitting and saving one first when the registry has none."""
    root = registry_root(spark, data_dir)
    if registry.latest(spark, root, "logistic_regression") is None:
        logistic_regression(spark, data_dir)
    model, version, threshold = registry.load(spark, root, "logistic_regression")
    scored = models.probability_of_fraud(model, clean_table(spark, data_dir), threshold)
    out = scored.select(
        "txn_id", F.lit("logistic_regression").alias("model_name"), F.lit(str(version)).alias("model_version"),
        "p1", "prediction",
    )
    return materialize(out, "batch-scores")


# Oversampled recipe and registry ---------------------------------------------------


def oversampled_split(spark: SparkSession, data_dir: str):
    """rec_3600 on training rows: recipe, then borderline SMOTE on the scaled
    predictors, then Tomek-link removal among real and synthetic rows.
    Returns (recipe, resampled training rows, prepared test rows)."""
    recipe, prepared = prepared_split(spark, data_dir)
    kept = features.recipe_columns(recipe)
    train = prepared.filter("is_train")
    synthetic = rebalancing.borderline_smote(train, kept, 5, 0.5, 135)
    synth_rows = synthetic.select(
        F.col("synthetic_id").alias("txn_id"), F.lit(True).alias("is_train"), "class", *kept
    )
    pool = materialize(
        train.select("txn_id", "is_train", "class", *kept).withColumn("is_synthetic", F.lit(False)).unionByName(
            synth_rows.withColumn("is_synthetic", F.lit(True))
        ),
        "oversampled",
    )
    removed = rebalancing.tomek_removals(pool, kept)
    kept_rows = pool.join(removed, "txn_id", "left_anti")
    test = prepared.filter(~F.col("is_train"))
    return recipe, kept_rows, test


def recipe_oversampled(spark: SparkSession, data_dir: str) -> DataFrame:
    recipe, train, test = oversampled_split(spark, data_dir)
    columns = list(PREDICTORS)
    train_out = train.select(
        F.when(F.col("is_synthetic"), F.lit(None).cast("long")).otherwise(F.col("txn_id")).alias("txn_id"),
        "is_train", "is_synthetic", "class",
        *[(F.col(c) if c in train.columns else F.lit(None).cast("double")).alias(c) for c in columns],
    )
    test_out = test.select("txn_id", "is_train", F.lit(False).alias("is_synthetic"), "class", *columns)
    return train_out.unionByName(test_out)


def rebalance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts of the training set each rebalancing recipe yields."""
    train = training_rows(spark, data_dir)
    real = train.select("class", F.lit(False).alias("_syn"))
    recipes = {
        "basic": real,
        "smote": real.unionByName(rebalancing.smote(train).select("class", F.lit(True).alias("_syn"))),
        "adasyn": real.unionByName(rebalancing.adasyn(train).select("class", F.lit(True).alias("_syn"))),
        "borderline_smote": real.unionByName(
            rebalancing.borderline_smote(train).select("class", F.lit(True).alias("_syn"))
        ),
        "rose": rebalancing.rose(train).select("class", F.lit(True).alias("_syn")),
    }
    parts = []
    for name, rows in recipes.items():
        counts = rows.groupBy("class").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if("_syn").alias("n_synthetic")
        )
        frame = spark.createDataFrame([(name, 0), (name, 1)], "recipe string, class int")
        parts.append(
            frame.join(counts, "class", "left").select(
                "recipe", "class", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                F.coalesce("n_synthetic", F.lit(0)).alias("n_synthetic"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save two fitted workflows (filter-and-scale, and oversampled) as fit_1800 and
    fit_3600 in a fresh registry folder, reload the latest of each, and list it."""
    root = scratch_path(spark, "registry")
    train, _ = split_rows(spark, data_dir)
    plain = models.fit_workflow(train, "logistic_regression")
    registry.save(spark, root, "fit_1800", plain, len(plain.stages[0].getInputCols()))
    recipe, resampled, _ = oversampled_split(spark, data_dir)
    over = models.fit_on_prepared(models.assemble_prepared(recipe, resampled), recipe, "logistic_regression")
    registry.save(spark, root, "fit_3600", over, len(recipe.stages[0].getInputCols()))
    return registry.listing(spark, root).select("model_name", "version", "saved_ts", "n_features")


# Streams ------------------------------------------------------------------------


def _stream_roots(spark: SparkSession) -> dict[str, str]:
    base = scratch_path(spark, "streams")
    return {k: f"{base}/{k}" for k in ("txns", "scores", "txns_ck", "scores_ck")}


def _run_feed_streams(spark: SparkSession, data_dir: str, scores: bool = True, valid_only: bool = False):
    roots = _stream_roots(spark)
    feeds.transactions_stream(spark, f"{data_dir}/card_txns*.parquet", roots["txns"], roots["txns_ck"])
    if scores:
        feeds.scores_stream(spark, f"{data_dir}/alert_scores*.parquet", roots["scores"], roots["scores_ck"], valid_only)
    return roots


def transactions_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    roots = _run_feed_streams(spark, data_dir, scores=False)
    return feeds.clean_state(spark, roots["txns"]).select(*CLEAN_COLUMNS)


def scores_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    roots = _run_feed_streams(spark, data_dir)
    return feeds.scored_state(spark, roots["txns"], roots["scores"])


def score_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    roots = _stream_roots(spark)
    feeds.scores_stream(spark, f"{data_dir}/alert_scores*.parquet", roots["scores"], roots["scores_ck"], valid_only=True)
    return feeds.open_alerts(spark, roots["scores"], 0.5)


def hourly_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    roots = _run_feed_streams(spark, data_dir)
    return feeds.hourly_monitor(feeds.scored_state(spark, roots["txns"], roots["scores"], ("event_ts",)))


def metrics_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    roots = _run_feed_streams(spark, data_dir)
    return feeds.model_metrics(materialize(feeds.scored_state(spark, roots["txns"], roots["scores"]), "stream-scored"))


# Model selection and searches -------------------------------------------------------


def training_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the 80/20 split with their stratified fold, materialised."""
    train, _ = split_rows(spark, data_dir)
    folds = splitting.stratified_kfold(train.select("txn_id", "class"), 10, "fold:42").select("txn_id", "fold")
    return materialize(train.join(folds, "txn_id"), "train-folds")


def _kept_trials(spark: SparkSession, root: str, trials: DataFrame) -> DataFrame:
    """Add the trials to those kept under ``root`` as its latest version."""
    version = (latest_version(spark, root) or 0) + 1
    out = write_table(root, "trials", trials, version)
    commit(spark, root, version)
    return out


def search_root(spark: SparkSession, data_dir: str) -> str:
    """Where searches on the present state of the feed are kept, also for later sessions."""
    return state_path(spark, f"searches/{tables.table_state(spark, data_dir, 'card_txns')}")


def budgeted_automl(spark: SparkSession, data_dir: str, workflow: str = "rec_1800") -> DataFrame:
    """Models of four families and two stacks of them, found within the workflow's time budget, with
    ten-fold metrics. All models are kept by id; the leader also goes to the registry."""
    return jobs.automl_search(training_folds(spark, data_dir), search_root(spark, data_dir), registry_root(spark, data_dir), workflow)


def ten_recipes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One random forest on each of ten preprocessing recipes, compared on test rows."""
    train, test = split_rows(spark, data_dir)
    return jobs.ten_recipes(materialize(train, "train"), test, f"{search_root(spark, data_dir)}/ten-recipes")


def holdout_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Downsampled rows without time_s, split 3:1 within class by hash rank."""
    down = splitting.downsample_majority(clean_table(spark, data_dir), 50_000, "down:10").drop("time_s")
    rows = materialize(splitting.holdout_split(down, 0.75, "split:10"), "holdout")
    return rows.filter("is_train").drop("is_train"), rows.filter(~F.col("is_train")).drop("is_train")


def holdout_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = holdout_rows(spark, data_dir)
    found = genetic.Holdout(train, test, seed=10).fitness([genetic.SUGGESTION])
    return spark.createDataFrame(found, "mtry int, trees int, min_n int, threshold double, fitness double")


def genetic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest settings for precision at 90% recall: 50 individuals for up to 20 generations. A stopped
    search goes on from its last finished generation."""
    train, test = holdout_rows(spark, data_dir)
    return genetic.genetic_search(spark, train, test, log_path=f"{search_root(spark, data_dir)}/genetic/generations")


# End-to-end jobs ---------------------------------------------------------------------


def fraud_automl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published route from the raw feed to alert policies. A stopped job goes on from its last finished stage."""
    return jobs.fraud_automl_job(spark, tables.read_card_txns(spark, data_dir), f"{search_root(spark, data_dir)}/automl-job")


def genetic_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genetic search's best settings. A stopped job goes on from its last finished generation."""
    train, test = holdout_rows(spark, data_dir)
    return jobs.genetic_tuning_job(spark, train, test, f"{search_root(spark, data_dir)}/genetic")


def oversampling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six model families with and without oversampling, compared on test rows."""
    _, test = split_rows(spark, data_dir)
    return jobs.oversampling_comparison(training_folds(spark, data_dir), test, f"{search_root(spark, data_dir)}/oversampling")
