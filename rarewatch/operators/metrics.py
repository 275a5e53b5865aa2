"""Classification metrics over a scored table, grouped (by model by default).

Input is a scored table with ``p1`` (probability of fraud), ``class`` and
``amount`` plus grouping columns. A model can hold a third of all rows, so
every metric is a partial aggregation; the exact precision-recall curve uses
the range-sliced running totals of ``ordering`` rather than a per-model window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.functions.columns import safe_ratio
from rarewatch.functions.distributions import (
    binomial_upper_tail,
    chi_square_1df_upper_tail,
    clopper_pearson,
)
from rarewatch.operators.ordering import running_totals

GROUP = ("model_name",)


def _threshold(threshold: float | str) -> Column:
    return F.col(threshold) if isinstance(threshold, str) else F.lit(float(threshold))


def flagged(threshold: float | str = 0.5, inclusive: bool = False) -> Column:
    """Alert decision: p1 strictly above the cut-off, or at least it when inclusive."""
    t = _threshold(threshold)
    return (F.col("p1") >= t) if inclusive else (F.col("p1") > t)


def confusion_counts(
    scored: DataFrame,
    threshold: float | str = 0.5,
    group_cols: Sequence[str] = GROUP,
    inclusive: bool = False,
) -> DataFrame:
    """tp, fp, fn, tn per group; class 1 is the positive class."""
    flag = flagged(threshold, inclusive)
    pos = F.col("class") == 1
    neg = F.col("class") == 0
    return scored.groupBy(*group_cols).agg(
        F.count_if(flag & pos).alias("tp"),
        F.count_if(flag & neg).alias("fp"),
        F.count_if(~flag & pos).alias("fn"),
        F.count_if(~flag & neg).alias("tn"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumns(
        {
            "recall": safe_ratio(tp, tp + fn),
            "precision": safe_ratio(tp, tp + fp),
            "f_meas": safe_ratio(2 * tp, 2 * tp + fp + fn),
        }
    )


def classification_metrics(
    scored: DataFrame, threshold: float = 0.5, group_cols: Sequence[str] = GROUP
) -> DataFrame:
    """Recall, precision and F1 of the fraud class (not class-weighted) at a cut-off."""
    counts = with_rates(confusion_counts(scored, threshold, group_cols))
    return counts.select(
        *group_cols, F.lit(float(threshold)).alias("threshold"), "recall", "precision", "f_meas"
    )


@F.pandas_udf(
    T.StructType([T.StructField(c, T.DoubleType()) for c in ("acc_lower", "acc_upper", "acc_p_value", "mcnemar_p")])
)
def _confusion_tests(tp: pd.Series, fp: pd.Series, fn: pd.Series, tn: pd.Series) -> pd.DataFrame:
    rows = []
    for a, b, c, d in zip(tp, fp, fn, tn):
        n = int(a + b + c + d)
        correct = int(a + d)
        lower, upper = clopper_pearson(correct, n)
        nir = max(a + c, b + d) / n if n else None
        p_acc = binomial_upper_tail(correct, n, nir) if n else None
        off = b + c
        mcnemar = chi_square_1df_upper_tail((abs(b - c) - 1) ** 2 / off) if off else None
        rows.append((lower, upper, p_acc, mcnemar))
    return pd.DataFrame(rows, columns=["acc_lower", "acc_upper", "acc_p_value", "mcnemar_p"])


def confusion_statistics(
    scored: DataFrame, threshold: float = 0.5, group_cols: Sequence[str] = GROUP
) -> DataFrame:
    """Accuracy with its exact interval and test against the no-information rate,
    kappa, McNemar's test and the usual rates, per group."""
    c = confusion_counts(scored, threshold, group_cols)
    # As doubles: products of counts pass the range of integers at a few billion rows.
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    acc = safe_ratio(tp + tn, n)
    pe = safe_ratio((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    sens = safe_ratio(tp, tp + fn)
    spec = safe_ratio(tn, tn + fp)
    tests = _confusion_tests(tp, fp, fn, tn)
    return c.select(
        *group_cols,
        acc.alias("accuracy"),
        tests["acc_lower"].alias("acc_lower"),
        tests["acc_upper"].alias("acc_upper"),
        safe_ratio(F.greatest(tp + fn, fp + tn), n).alias("nir"),
        tests["acc_p_value"].alias("acc_p_value"),
        F.when(pe != 1, (acc - pe) / (F.lit(1.0) - pe)).alias("kappa"),
        tests["mcnemar_p"].alias("mcnemar_p"),
        sens.alias("sensitivity"),
        spec.alias("specificity"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp + fn, n).alias("prevalence"),
        safe_ratio(tp, n).alias("detection_rate"),
        safe_ratio(tp + fp, n).alias("detection_prevalence"),
        ((sens + spec) / 2).alias("balanced_accuracy"),
    )


def score_points(scored: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Distinct scores per group with their positive and negative counts."""
    return (
        scored.filter(F.col("p1").isNotNull() & F.col("class").isNotNull())
        .groupBy(*group_cols, "p1")
        .agg(
            F.count_if(F.col("class") == 1).alias("pos"),
            F.count_if(F.col("class") == 0).alias("neg"),
        )
    )


def positives(scored: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("class") == 1).alias("positives")
    )


def _cumulative_points(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    pts = score_points(scored, group_cols)
    cum = running_totals(pts, group_cols, [F.col("p1").desc()], ["pos", "neg"])
    totals = positives(scored, group_cols).select(*group_cols, "positives")
    return cum.join(F.broadcast(totals), list(group_cols))


def pr_curve(scored: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Exact precision-recall curve: a point per distinct score, flagged by p1 >= score,
    after a first point (threshold +Infinity, recall 0, precision 1)."""
    cum = _cumulative_points(scored, group_cols)
    P = F.col("positives")
    points = cum.select(
        *group_cols,
        F.col("p1").alias("threshold"),
        safe_ratio(F.col("cum_pos"), P).alias("recall"),
        safe_ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
    )
    start = positives(scored, group_cols).select(
        *group_cols,
        F.lit(float("inf")).alias("threshold"),
        F.when(P > 0, F.lit(0.0)).alias("recall"),
        F.lit(1.0).alias("precision"),
    )
    return start.unionByName(points)


def pr_auc(scored: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Trapezoidal area under the exact PR curve, starting at (recall 0, precision 1).

    The previous point of each score is its running total minus its own counts,
    so no ordered lag over the whole group is needed. Null for a group without
    positives.
    """
    cum = _cumulative_points(scored, group_cols)
    P = F.col("positives").cast("double")
    tp, fl = F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")
    tp0, fl0 = tp - F.col("pos"), fl - F.col("pos") - F.col("neg")
    prec = tp / fl
    prec0 = F.when(fl0 == 0, F.lit(1.0)).otherwise(tp0 / fl0)
    piece = F.when(P > 0, (tp - tp0) / P * (prec + prec0) / 2)
    area = cum.groupBy(*group_cols).agg(F.sum(piece).alias("_area"))
    groups = positives(scored, group_cols)
    return groups.join(area, list(group_cols), "left").select(
        *group_cols, F.when(F.col("positives") > 0, F.coalesce("_area", F.lit(0.0))).alias("pr_auc")
    )


def pr_auc_binned(scored: DataFrame, group_cols: Sequence[str] = GROUP, bins: int = 1000) -> DataFrame:
    """Approximate PR-AUC from at most ``bins`` score bins.

    Bins are cut at approximate quantiles of the positives' scores, so each holds about the same small
    share of recall wherever the scores crowd; a score that is such a quantile has a bin of its own, so
    a few hundred positives give the exact area. One partial aggregation gives (group, bin) counts; the
    running total is over at most ``bins`` rows per group.
    """
    step = math.isqrt((bins - 1) // 2)
    shares = [i / step**2 for i in range(step**2)]
    valid = scored.filter(F.col("p1").isNotNull() & F.col("class").isNotNull())
    cuts = F.percentile_approx("p1", shares, 10_000)
    # Cuts in runs of ``step``: a score's bin takes one look at the runs' first cuts and one at a run.
    runs = F.array(*[F.slice("_cuts", i * step + 1, step) for i in range(step)])
    per_group = valid.filter("class = 1").groupBy(*group_cols).agg(cuts.alias("_cuts")).select(*group_cols, runs.alias("_runs"))
    placed = valid.join(F.broadcast(per_group), list(group_cols)).withColumn("_run", F.size(F.filter("_runs", lambda r: r[0] <= F.col("p1"))))
    passed = F.filter(F.get("_runs", F.col("_run") - 1), lambda c: c <= F.col("p1"))
    placed = placed.withColumn("_passed", F.when(F.col("_run") > 0, passed))
    above = F.when(F.col("p1") > F.array_max("_passed"), 1).otherwise(0)
    place = F.when(F.col("_run") > 0, 2 * (F.col("_run") * (step + 1) + F.size("_passed")) + above).otherwise(0)
    counts = placed.groupBy(*group_cols, place.alias("bin")).agg(
        F.count_if(F.col("class") == 1).alias("pos"), F.count_if(F.col("class") == 0).alias("neg")
    )
    w = Window.partitionBy(*group_cols).orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumns({"cum_pos": F.sum("pos").over(w), "cum_neg": F.sum("neg").over(w)})
    cum = cum.join(positives(scored, group_cols).select(*group_cols, "positives"), list(group_cols))
    P = F.col("positives").cast("double")
    tp, fl = F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")
    tp0, fl0 = tp - F.col("pos"), fl - F.col("pos") - F.col("neg")
    piece = F.when(P > 0, (tp - tp0) / P * (tp / fl + F.when(fl0 == 0, F.lit(1.0)).otherwise(tp0 / fl0)) / 2)
    area = cum.groupBy(*group_cols).agg(F.sum(piece).alias("_area"))
    return positives(scored, group_cols).join(area, list(group_cols), "left").select(
        *group_cols, F.when(F.col("positives") > 0, F.coalesce("_area", F.lit(0.0))).alias("pr_auc")
    )


def precision_at_recall(
    scored: DataFrame, target: float = 0.9, group_cols: Sequence[str] = GROUP
) -> DataFrame:
    """The exact-curve point whose recall is nearest the target; ties take the
    highest threshold. Apply its threshold with p1 >= threshold."""
    curve = pr_curve(scored, group_cols).filter(F.col("recall").isNotNull())
    best = F.min_by(
        F.struct("threshold", "recall", "precision"),
        F.struct(F.abs(F.col("recall") - F.lit(target)), -F.col("threshold")),
    )
    return curve.groupBy(*group_cols).agg(best.alias("b")).select(*group_cols, "b.*")


# DuckDB statements of the metrics over the scored table (see cleaning.SCORED_CTE_SQL).
CONFUSION_CTE_SQL = """
confusion AS (
  SELECT model_name,
         count(*) FILTER (WHERE p1 > 0.5 AND class = 1) AS tp,
         count(*) FILTER (WHERE p1 > 0.5 AND class = 0) AS fp,
         count(*) FILTER (WHERE p1 <= 0.5 AND class = 1) AS fn,
         count(*) FILTER (WHERE p1 <= 0.5 AND class = 0) AS tn
  FROM scored GROUP BY model_name)
"""

CLASSIFICATION_METRICS_SQL = """
SELECT model_name, 0.5::DOUBLE AS threshold,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f_meas
FROM confusion
"""

PR_CURVE_CTE_SQL = """
points AS (
  SELECT model_name, p1, count(*) FILTER (WHERE class = 1) AS pos,
         count(*) FILTER (WHERE class = 0) AS neg
  FROM scored GROUP BY model_name, p1),
cumulative AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg
  FROM points WINDOW w AS (PARTITION BY model_name ORDER BY p1 DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
model_pos AS (SELECT model_name, count(*) FILTER (WHERE class = 1) AS positives
              FROM scored GROUP BY model_name),
curve AS (
  SELECT model_name, 'Infinity'::DOUBLE AS threshold,
         CASE WHEN positives > 0 THEN 0.0 END AS recall, 1.0::DOUBLE AS precision
  FROM model_pos
  UNION ALL
  SELECT c.model_name, c.p1 AS threshold,
         CASE WHEN m.positives > 0 THEN c.cum_pos / m.positives END AS recall,
         c.cum_pos / (c.cum_pos + c.cum_neg) AS precision
  FROM cumulative c JOIN model_pos m USING (model_name))
"""

PR_AUC_CTE_SQL = """
ordered_curve AS (
  SELECT *, lag(recall) OVER w AS prev_recall, lag(precision) OVER w AS prev_precision
  FROM curve WINDOW w AS (PARTITION BY model_name ORDER BY threshold DESC)),
auc AS (
  SELECT model_name,
         CASE WHEN max(recall) IS NOT NULL
              THEN coalesce(sum((recall - prev_recall) * (precision + prev_precision) / 2), 0) END AS pr_auc
  FROM ordered_curve GROUP BY model_name)
"""
