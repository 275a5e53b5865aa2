"""Threshold grids: sweeps of recall and precision, money lost, and the
cut-offs chosen from them.

A grid of n cut-offs ``t_i = i / m`` (m = n - 1) is evaluated in one pass:
each score goes to the bucket ``#{i : t_i < p1}``, so it is flagged at t_i
exactly when ``i < bucket``. With k = floor(p1 * m + 0.5) (the nearest grid
index) the bucket is k, plus one when p1 > k / m. Counts and amounts are
totalled per (group, bucket, class) by a partial aggregation, and a running
sum over at most n rows per group gives every cut-off at once. Money is kept
in integer cents, so totals and their arg-min are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.functions.columns import safe_ratio
from rarewatch.operators.metrics import GROUP

POLICIES = ("recall_0.9", "precision_0.9", "break_even")


def cents(col: str = "amount"):
    """Amounts have two decimals; their cent value is an exact integer."""
    return F.round(F.col(col) * 100).cast("long")


def grid_bucket(m: int):
    k = F.floor(F.col("p1") * m + 0.5)
    return (k + F.when(F.col("p1") > k / F.lit(float(m)), 1).otherwise(0)).cast("int")


def grid_counts(scored: DataFrame, n: int, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Confusion counts and error amounts (cents) at each of n grid cut-offs, p1 > t."""
    m = n - 1
    group_cols = list(group_cols)
    rows = scored.filter(F.col("p1").isNotNull() & F.col("class").isNotNull())
    pos, neg = F.col("class") == 1, F.col("class") == 0
    totals = rows.groupBy(*group_cols, grid_bucket(m).alias("idx")).agg(
        F.count_if(pos).alias("pos"),
        F.count_if(neg).alias("neg"),
        F.sum(F.when(pos, cents())).alias("pos_cents"),
        F.sum(F.when(neg, cents())).alias("neg_cents"),
    )
    grid = (
        rows.select(*group_cols)
        .distinct()
        .select(*group_cols, F.explode(F.sequence(F.lit(0), F.lit(m))).alias("idx"))
    )
    g = grid.join(totals, group_cols + ["idx"], "left").fillna(0, ["pos", "neg", "pos_cents", "neg_cents"])
    upto = Window.partitionBy(*group_cols).orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group_cols)
    unflag = {c: F.sum(c).over(upto) for c in ("pos", "neg", "pos_cents", "neg_cents")}
    total = {c: F.sum(c).over(whole) for c in ("pos", "neg", "neg_cents")}
    return g.select(
        *group_cols,
        F.col("idx").cast("int").alias("idx"),
        (F.col("idx") / F.lit(float(m))).alias("threshold"),
        (total["pos"] - unflag["pos"]).alias("tp"),
        (total["neg"] - unflag["neg"]).alias("fp"),
        unflag["pos"].alias("fn"),
        unflag["neg"].alias("tn"),
        (total["neg_cents"] - unflag["neg_cents"]).alias("fp_cents"),
        unflag["pos_cents"].alias("fn_cents"),
    ).withColumn(
        # Loss in thousandths of a unit: a false positive costs amount / 10
        # (its cents), a missed fraud costs the whole amount (ten times its cents).
        "loss_milli", F.col("fp_cents") + 10 * F.col("fn_cents")
    )


def threshold_sweep(scored: DataFrame, n: int = 1000, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Recall and precision at n evenly spaced cut-offs i / (n - 1), flagged by p1 > t."""
    g = grid_counts(scored, n, group_cols)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return g.select(
        *group_cols, "idx", "threshold", "tp", "fp", "fn",
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(tp, tp + fp).alias("precision"),
    )


def loss_curve(scored: DataFrame, n: int = 1001, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Money lost (as a non-positive number) at n cut-offs i / (n - 1)."""
    g = grid_counts(scored, n, group_cols)
    return g.select(*group_cols, "idx", "threshold", (-F.col("loss_milli") / F.lit(1000.0)).alias("lost"))


def min_loss_threshold(scored: DataFrame, n: int = 1001, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """The grid cut-off losing least money, ties to the lowest index, compared exactly."""
    g = grid_counts(scored, n, group_cols)
    best = F.min_by(
        F.struct("idx", "threshold", "loss_milli", "tp", "fp", "fn"), F.struct("loss_milli", "idx")
    )
    return g.groupBy(*group_cols).agg(best.alias("b")).select(
        *group_cols,
        "b.idx",
        "b.threshold",
        (F.col("b.loss_milli") / F.lit(1000.0)).alias("loss"),
        "b.tp",
        "b.fp",
        "b.fn",
    )


def threshold_choices(
    scored: DataFrame,
    recall_target: float = 0.9,
    precision_target: float = 0.9,
    n: int = 1000,
    group_cols: Sequence[str] = GROUP,
) -> DataFrame:
    """Grid cut-offs nearest a recall target, a precision target, and the break-even
    point; ties take the lowest index. Only rows with both rates defined compete."""
    sweep = threshold_sweep(scored, n, group_cols).filter(
        F.col("recall").isNotNull() & F.col("precision").isNotNull()
    )
    row = F.struct("idx", "threshold", "recall", "precision")
    r, p = F.col("recall"), F.col("precision")
    picks = sweep.groupBy(*group_cols).agg(
        F.min_by(row, F.struct(F.abs(r - recall_target), F.col("idx"))).alias("p0"),
        F.min_by(row, F.struct(F.abs(p - precision_target), F.col("idx"))).alias("p1"),
        F.min_by(row, F.struct(F.abs(p - r), F.col("idx"))).alias("p2"),
    )
    names = [f"recall_{recall_target:g}", f"precision_{precision_target:g}", "break_even"]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(nm).alias("policy"), F.col(f"p{i}").alias("pick")) for i, nm in enumerate(names)])
    )
    return picks.select(*group_cols, stacked.alias("c")).select(
        *group_cols, "c.policy", "c.pick.idx", "c.pick.threshold", "c.pick.recall", "c.pick.precision"
    )


# DuckDB statements: plain grid cross joins, independent of the bucket trick.
THRESHOLD_SWEEP_CTE_SQL = """
grid AS (SELECT range::INTEGER AS idx, range::DOUBLE / 999 AS threshold FROM range(0, 1000)),
sweep AS (
  SELECT s.model_name, g.idx, g.threshold,
         count(*) FILTER (WHERE s.p1 > g.threshold AND s.class = 1) AS tp,
         count(*) FILTER (WHERE s.p1 > g.threshold AND s.class = 0) AS fp,
         count(*) FILTER (WHERE s.p1 <= g.threshold AND s.class = 1) AS fn
  FROM scored s CROSS JOIN grid g GROUP BY s.model_name, g.idx, g.threshold),
sweep_rates AS (
  SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
            CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision
  FROM sweep)
"""

THRESHOLD_CHOICES_CTE_SQL = """
defined AS (SELECT * FROM sweep_rates WHERE recall IS NOT NULL AND precision IS NOT NULL),
choices AS (
  SELECT model_name, 'recall_0.9' AS policy, idx, threshold, recall, precision FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY abs(recall - 0.9), idx) AS rn FROM defined)
  WHERE rn = 1
  UNION ALL
  SELECT model_name, 'precision_0.9', idx, threshold, recall, precision FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY abs(precision - 0.9), idx) AS rn FROM defined)
  WHERE rn = 1
  UNION ALL
  SELECT model_name, 'break_even', idx, threshold, recall, precision FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY abs(precision - recall), idx) AS rn FROM defined)
  WHERE rn = 1)
"""

LOSS_CURVE_CTE_SQL = """
loss_grid AS (SELECT range::INTEGER AS idx, range::DOUBLE / 1000 AS threshold FROM range(0, 1001)),
losses AS (
  SELECT s.model_name, g.idx, g.threshold,
         coalesce(sum(CASE WHEN s.p1 > g.threshold AND s.class = 0 THEN CAST(s.amount AS DECIMAL(18,2)) * 0.1
                           WHEN s.p1 <= g.threshold AND s.class = 1 THEN CAST(s.amount AS DECIMAL(18,2)) END), 0) AS loss,
         count(*) FILTER (WHERE s.p1 > g.threshold AND s.class = 1) AS tp,
         count(*) FILTER (WHERE s.p1 > g.threshold AND s.class = 0) AS fp,
         count(*) FILTER (WHERE s.p1 <= g.threshold AND s.class = 1) AS fn
  FROM scored s CROSS JOIN loss_grid g GROUP BY s.model_name, g.idx, g.threshold),
least_loss AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY loss, idx) AS rn FROM losses)
  WHERE rn = 1)
"""


def _apply_cutoffs(rows: DataFrame, cutoffs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Confusion counts and loss of each (group, policy) cut-off on rows, p1 > t.

    ``cutoffs`` holds a few rows per group (one per policy), so it is
    broadcast; each row meets only its group's cut-offs.
    """
    joined = rows.join(F.broadcast(cutoffs), list(group_cols))
    flag = F.col("p1") > F.col("threshold")
    pos, neg = F.col("class") == 1, F.col("class") == 0
    return joined.groupBy(*group_cols, "policy", "threshold").agg(
        F.count_if(flag & pos).alias("tp"),
        F.count_if(flag & neg).alias("fp"),
        F.count_if(~flag & pos).alias("fn"),
        F.count_if(~flag & neg).alias("tn"),
        F.coalesce(F.sum(F.when(flag & neg, cents())), F.lit(0)).alias("_fp_cents"),
        F.coalesce(F.sum(F.when(~flag & pos, cents())), F.lit(0)).alias("_fn_cents"),
    )


def threshold_transfer(scored_split: DataFrame, target: float = 0.9, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """The recall-target cut-off chosen on training rows, applied to training and
    test rows alike. ``scored_split`` is S with an ``is_train`` column."""
    group_cols = list(group_cols)
    chosen = threshold_choices(scored_split.filter("is_train"), target, 0.9, 1000, group_cols).filter(
        F.col("policy") == f"recall_{target:g}"
    )
    cut = chosen.select(*group_cols, F.col("threshold").alias("_t"))
    rows = scored_split.join(F.broadcast(cut), group_cols)
    flag = F.col("p1") > F.col("_t")
    pos, neg = F.col("class") == 1, F.col("class") == 0
    counts = rows.groupBy(*group_cols, "is_train").agg(
        F.first("_t").alias("threshold"),
        F.count_if(flag & pos).alias("tp"),
        F.count_if(flag & neg).alias("fp"),
        F.count_if(~flag & pos).alias("fn"),
        F.count_if(~flag & neg).alias("tn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        *group_cols, "is_train", "threshold", "tp", "fp", "fn", "tn",
        safe_ratio(tp, tp + fn).alias("recall"), safe_ratio(tp, tp + fp).alias("precision"),
    )


def policy_cutoffs(train_scored: DataFrame, group_cols: Sequence[str] = GROUP, default: float = 0.5) -> DataFrame:
    """Per group: the default cut-off, the 90%-recall grid cut-off and the
    least-loss grid cut-off, all chosen on the given (training) rows."""
    group_cols = list(group_cols)
    groups = train_scored.select(*group_cols).distinct()
    base = groups.select(*group_cols, F.lit("default").alias("policy"), F.lit(float(default)).alias("threshold"))
    recall = threshold_choices(train_scored, 0.9, 0.9, 1000, group_cols).filter(F.col("policy") == "recall_0.9")
    least = min_loss_threshold(train_scored, 1001, group_cols)
    return base.unionByName(recall.select(*group_cols, "policy", "threshold")).unionByName(
        least.select(*group_cols, F.lit("min_loss").alias("policy"), "threshold")
    )


def policy_comparison(scored_split: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Default, 90%-recall and least-loss policies chosen on training rows and
    judged on test rows: recall, precision and money lost."""
    group_cols = list(group_cols)
    cutoffs = policy_cutoffs(scored_split.filter("is_train"), group_cols)
    counts = _apply_cutoffs(scored_split.filter(~F.col("is_train")), cutoffs, group_cols)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        *group_cols,
        "policy",
        "threshold",
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(tp, tp + fp).alias("precision"),
        ((F.col("_fp_cents") + 10 * F.col("_fn_cents")) / F.lit(1000.0)).alias("loss"),
    )
