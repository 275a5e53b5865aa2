"""Feature preparation learned from training rows only.

* ``near_zero_variance`` decides which predictors carry almost no information.
* ``roc_feature_select`` scores each predictor by its univariate ROC AUC.
* ``fit_recipe`` fits the filter-and-scale recipe as a ``PipelineModel`` of
  built-in stages (assembler, scaler), so the fitted state is saved with a
  model and replayed identically on new rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.operators.ordering import running_totals
from rarewatch.sources.schemas import PREDICTORS


def _long(rows: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    return rows.unpivot(list(keep) if keep else [F.lit(0).alias("_k")], list(cols), "variable", "value")


def near_zero_variance(
    train: DataFrame, cols: Sequence[str] = PREDICTORS, freq_cut: float = 19.0, unique_cut: float = 10.0
) -> DataFrame:
    """Distinct count, top-two frequency ratio and share of distinct values per
    predictor; a predictor is dropped when constant, or when its frequency
    ratio exceeds ``freq_cut`` and at most ``unique_cut`` percent of values are
    distinct.

    The top two counts come from how many values have each count, a small table, instead of
    sorting each column's values or counting them again.
    """
    counts = _long(train, cols).groupBy("variable", "value").agg(F.count(F.lit(1)).alias("c"))
    often = counts.groupBy("variable", "c").agg(F.count(F.lit(1)).alias("n"))
    descending = F.sort_array(F.collect_list(F.struct("c", "n")), asc=False)
    second = often.groupBy("variable").agg(F.sum("n").alias("n_distinct"), descending.alias("_top")).select(
        "variable", "n_distinct", F.get("_top", F.lit(0))["c"].alias("m1"), F.get("_top", F.lit(0))["n"].alias("n_top"), F.get("_top", F.lit(1))["c"].alias("m2")
    )
    rows = train.count()
    ratio = (
        F.when(F.col("n_distinct") == 1, F.lit(None).cast("double"))
        .when(F.col("n_top") >= 2, F.lit(1.0))
        .otherwise(F.col("m1") / F.col("m2"))
    )
    pct = 100.0 * F.col("n_distinct") / F.lit(float(rows))
    out = second.select("variable", "n_distinct", ratio.alias("freq_ratio"), pct.alias("pct_unique"))
    dropped = (F.col("n_distinct") == 1) | ((F.col("freq_ratio") > freq_cut) & (F.col("pct_unique") <= unique_cut))
    return out.withColumn("dropped", F.coalesce(dropped, F.lit(False)))


def roc_feature_select(train: DataFrame, cols: Sequence[str] = PREDICTORS, top_share: float = 0.7) -> DataFrame:
    """Univariate ROC AUC of each predictor (Mann-Whitney, ties count half),
    score = max(auc, 1 - auc), keeping scores at or above their ``top_share``
    quantile.

    Counts below each value come from range-sliced running totals over the
    distinct values of each predictor, so no predictor is sorted in one task.
    """
    long = train.unpivot(["class"], list(cols), "variable", "value")
    pts = long.groupBy("variable", "value").agg(
        F.count_if(F.col("class") == 1).alias("pos"), F.count_if(F.col("class") == 0).alias("neg")
    )
    cum = running_totals(pts, ["variable"], [F.col("value")], ["neg"])
    n1 = train.filter(F.col("class") == 1).count()
    n0 = train.filter(F.col("class") == 0).count()
    below = F.col("cum_neg") - F.col("neg")
    wins = F.col("pos") * (below + 0.5 * F.col("neg"))
    per_var = cum.groupBy("variable").agg(F.sum(wins).alias("_w"))
    if n1 == 0 or n0 == 0:
        auc = F.lit(None).cast("double")
    else:
        auc = F.col("_w") / F.lit(float(n1) * float(n0))
    scored = per_var.select("variable", auc.alias("auc")).withColumn(
        "score", F.greatest(F.col("auc"), 1 - F.col("auc"))
    )
    # One row per predictor, so a window over all of them is small.
    everything = Window.partitionBy()
    with_cut = scored.withColumn("cutoff", F.percentile("score", F.lit(top_share)).over(everything))
    return with_cut.withColumn("kept", F.coalesce(F.col("score") >= F.col("cutoff"), F.lit(False)))


def varied_predictors(train: DataFrame, cols: Sequence[str], pct: float) -> set[str]:
    """Predictors with distinct values for certain in more than ``pct`` percent of the rows.

    Some rows never hold more distinct values than all of them. Where somewhat more than ``pct`` percent
    of the rows, chosen by hash, hold enough already, the others needn't be counted."""
    some = train.filter(F.pmod(F.xxhash64(*cols), F.lit(1000)) < 12 * pct + 20)
    enough = train.count() * pct / 100
    found = _long(some, cols).distinct().groupBy("variable").count()
    return {r["variable"] for r in found.filter(F.col("count") > enough).collect()}


def dropped_predictors(train: DataFrame, cols: Sequence[str] = PREDICTORS) -> list[str]:
    """The predictors that ``near_zero_variance`` drops. Only those that may have few distinct values are counted in full."""
    varied = varied_predictors(train, cols, 10.0) if cols else set()
    doubtful = [c for c in cols if c not in varied]
    nzv = near_zero_variance(train, doubtful) if doubtful else None
    return sorted(r["variable"] for r in nzv.filter("dropped").select("variable").collect()) if doubtful else []


def fit_recipe(train: DataFrame, cols: Sequence[str] = PREDICTORS, output_col: str = "features") -> PipelineModel:
    """Fit the filter-and-scale recipe on training rows: drop near-zero-variance
    predictors, then centre and scale the rest by training mean and sample sd."""
    dropped = set(dropped_predictors(train, cols))
    kept = [c for c in cols if c not in dropped]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=kept, outputCol="_raw_features", handleInvalid="error"),
            StandardScaler(inputCol="_raw_features", outputCol=output_col, withMean=True, withStd=True),
        ]
    )
    return pipeline.fit(train)


def recipe_columns(recipe: PipelineModel) -> list[str]:
    """The predictors the fitted recipe feeds the model, in order."""
    return list(recipe.stages[0].getInputCols())


def prepared_columns(
    recipe: PipelineModel, rows: DataFrame, keep: Sequence[str], cols: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Apply the recipe and spread the scaled vector back into named columns;
    dropped predictors are null."""
    kept = recipe_columns(recipe)
    out = recipe.transform(rows).withColumn("_arr", vector_to_array(recipe.stages[1].getOutputCol()))
    index = {c: i for i, c in enumerate(kept)}
    values = [
        (F.col("_arr")[index[c]] if c in index else F.lit(None).cast("double")).alias(c) for c in cols
    ]
    return out.select(*keep, *values)


NEAR_ZERO_VARIANCE_SQL = f"""
train AS (SELECT c.* FROM clean c JOIN split s USING (txn_id) WHERE s.is_train),
tlong AS (SELECT variable, value FROM (UNPIVOT train ON {", ".join(PREDICTORS)} INTO NAME variable VALUE value)),
vcounts AS (SELECT variable, value, count(*) AS c FROM tlong GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY variable ORDER BY c DESC, value) AS r FROM vcounts),
per_var AS (
  SELECT variable, count(*) AS n_distinct, max(c) FILTER (WHERE r = 1) AS m1, max(c) FILTER (WHERE r = 2) AS m2
  FROM ranked GROUP BY variable),
nzv AS (
  SELECT variable, n_distinct, CASE WHEN n_distinct > 1 THEN m1 / m2 END AS freq_ratio,
         100.0 * n_distinct / (SELECT count(*) FROM train) AS pct_unique
  FROM per_var)
SELECT *, coalesce(n_distinct = 1 OR (freq_ratio > 19 AND pct_unique <= 10), false) AS dropped FROM nzv
"""

ROC_SELECT_SQL = f"""
train AS (SELECT c.* FROM clean c JOIN split s USING (txn_id) WHERE s.is_train),
tlong AS (SELECT class, variable, value FROM (UNPIVOT train ON {", ".join(PREDICTORS)} INTO NAME variable VALUE value)),
pairs AS (
  SELECT a.variable, avg(CASE WHEN a.value > b.value THEN 1.0 WHEN a.value = b.value THEN 0.5 ELSE 0.0 END) AS auc
  FROM tlong a JOIN tlong b ON a.variable = b.variable AND a.class = 1 AND b.class = 0 GROUP BY a.variable),
scored AS (SELECT variable, auc, greatest(auc, 1 - auc) AS score FROM pairs),
cut AS (SELECT quantile_cont(score, 0.7) AS cutoff FROM scored)
SELECT variable, auc, score, cutoff, score >= cutoff AS kept FROM scored, cut
"""
