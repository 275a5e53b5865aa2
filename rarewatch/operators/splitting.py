"""Reproducible stratified splits, folds and exact samples.

Rows are ordered by the portable hash of (txn_id, tag), then txn_id, so the
result depends neither on partitioning nor on row order, and can be
recomputed in any engine. Ranks within a class come from the range-sliced
``rank_within``: a window partitioned by class would put the majority class,
nearly all rows, into one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.functions.columns import portable_hash
from rarewatch.operators.ordering import rank_within


def _fraction(prop: float) -> Fraction:
    return Fraction(prop).limit_denominator(1_000_000)


def _class_sizes(df: DataFrame) -> DataFrame:
    return df.groupBy("class").agg(F.count(F.lit(1)).alias("_n_class"))


def stratified_split(clean: DataFrame, prop: float = 0.8, tag: str = "split:42") -> DataFrame:
    """txn_id, class, is_train: within each class the first floor(prop * n) rows by hash rank train."""
    frac = _fraction(prop)
    keyed = clean.select("txn_id", "class", portable_hash("txn_id", tag).alias("_h"))
    ranked = rank_within(keyed, ["class"], [F.col("_h"), F.col("txn_id")], "_rank")
    sizes = F.broadcast(_class_sizes(clean))
    # floor(prop * n) in integer arithmetic: prop is held as an exact fraction.
    cut = F.expr(f"(_n_class * {frac.numerator}) div {frac.denominator}")
    return ranked.join(sizes, "class").select("txn_id", "class", (F.col("_rank") <= cut).alias("is_train"))


def training_rows(clean: DataFrame, prop: float = 0.8, tag: str = "split:42") -> Column:
    """Whether a row with txn_id and class trains, by the rule of ``stratified_split``.

    Only ids and hashes are ranked, to find the last training row of each class. Any table with
    the two columns can then be split by comparison with it, without a join."""
    frac = _fraction(prop)
    keyed = clean.select("txn_id", "class", portable_hash("txn_id", tag).alias("_h"))
    ranked = rank_within(keyed, ["class"], [F.col("_h"), F.col("txn_id")], "_rank")
    cut = F.expr(f"(_n_class * {frac.numerator}) div {frac.denominator}")
    last = ranked.join(F.broadcast(_class_sizes(clean)), "class").filter(F.col("_rank") == cut)
    trains = F.lit(False)
    for row in last.select("class", "_h", "txn_id").collect():
        h = portable_hash("txn_id", tag)
        before = (h < row["_h"]) | ((h == row["_h"]) & (F.col("txn_id") <= row["txn_id"]))
        trains = trains | ((F.col("class") == row["class"]) & before)
    return trains


def stratified_kfold(train: DataFrame, v: int = 10, tag: str = "fold:42") -> DataFrame:
    """txn_id, class, fold: fold = ((rank - 1) mod v) + 1 within each class."""
    keyed = train.select("txn_id", "class", portable_hash("txn_id", tag).alias("_h"))
    ranked = rank_within(keyed, ["class"], [F.col("_h"), F.col("txn_id")], "_rank")
    return ranked.select("txn_id", "class", (F.pmod(F.col("_rank") - 1, F.lit(v)) + 1).cast("int").alias("fold"))


def first_by_hash(df: DataFrame, n: int, tag: str, id_col: str = "txn_id") -> DataFrame:
    """The first n rows by (hash, id), all rows when there are fewer.

    Small n uses Spark's top-k (``TakeOrderedAndProject``, k rows per task);
    large n ranks through range slices so no task holds n rows.
    """
    keyed = df.withColumn("_h", portable_hash(id_col, tag))
    if n <= 100_000:
        return keyed.orderBy("_h", id_col).limit(n).drop("_h")
    ranked = rank_within(keyed, [], [F.col("_h"), F.col(id_col)], "_rank")
    return ranked.filter(F.col("_rank") <= n).drop("_h", "_rank")


def sample_exact(clean: DataFrame, n: int = 1000, tag: str = "sample:10") -> DataFrame:
    return first_by_hash(clean, n, tag).select("txn_id", "class", "amount")


def downsample_majority(clean: DataFrame, n_majority: int = 50_000, tag: str = "down:10") -> DataFrame:
    """Every class-1 row and the first n_majority class-0 rows by hash rank."""
    keyed = clean.filter(F.col("class") == 0).withColumn("_h", portable_hash("txn_id", tag))
    ranked = rank_within(keyed, [], [F.col("_h"), F.col("txn_id")], "_rank")
    kept = ranked.filter(F.col("_rank") <= n_majority).drop("_h", "_rank")
    return clean.filter(F.col("class") == 1).unionByName(kept)


def fold_counts(folds: DataFrame) -> DataFrame:
    """Rows and fraud rows of the analysis and assessment part of each fold."""
    per_fold = folds.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("class") == 1).alias("n_pos")
    )
    # per_fold has one row per fold, so a window over all of it is small.
    everything = Window.partitionBy()
    both = per_fold.withColumns({"_tn": F.sum("n").over(everything), "_tp": F.sum("n_pos").over(everything)})
    roles = F.explode(
        F.array(
            F.struct(F.lit("assessment").alias("role"), F.col("n").alias("n"), F.col("n_pos").alias("n_pos")),
            F.struct(
                F.lit("analysis").alias("role"),
                (F.col("_tn") - F.col("n")).alias("n"),
                (F.col("_tp") - F.col("n_pos")).alias("n_pos"),
            ),
        )
    )
    return both.select(F.col("fold").cast("int").alias("fold"), roles.alias("r")).select("fold", "r.role", "r.n", "r.n_pos")


def holdout_split(df: DataFrame, prop: float = 0.75, tag: str = "split:10") -> DataFrame:
    """Adds is_train to every row of df by the same per-class hash-rank rule."""
    return df.withColumn("is_train", training_rows(df, prop, tag))


def hash_sql(id_expr: str, tag: str) -> str:
    """The portable hash in DuckDB SQL."""
    return f"('0x' || substr(md5({id_expr}::VARCHAR || ':{tag}'), 1, 12))::BIGINT"


SPLIT_CTE_SQL = f"""
split AS (
  SELECT txn_id, class,
         row_number() OVER (PARTITION BY class ORDER BY {hash_sql('txn_id', 'split:42')}, txn_id)
           <= (4 * count(*) OVER (PARTITION BY class)) // 5 AS is_train
  FROM clean),
folds AS (
  SELECT txn_id, class,
         ((row_number() OVER (PARTITION BY class ORDER BY {hash_sql('txn_id', 'fold:42')}, txn_id) - 1) % 10 + 1)::INTEGER AS fold
  FROM split WHERE is_train)
"""

FOLD_COUNTS_SQL = """
SELECT fold, 'assessment' AS role, count(*) AS n, count(*) FILTER (WHERE class = 1) AS n_pos FROM folds GROUP BY fold
UNION ALL
SELECT f.fold, 'analysis', count(*), count(*) FILTER (WHERE o.class = 1)
FROM (SELECT DISTINCT fold FROM folds) f JOIN folds o ON o.fold <> f.fold GROUP BY f.fold
"""

SAMPLE_SQL = f"""
SELECT txn_id, class, amount FROM clean ORDER BY {hash_sql('txn_id', 'sample:10')}, txn_id LIMIT 1000
"""

DOWNSAMPLE_SQL = f"""
SELECT * FROM clean WHERE class = 1
UNION ALL
SELECT * FROM (SELECT * FROM clean WHERE class = 0 ORDER BY {hash_sql('txn_id', 'down:10')}, txn_id LIMIT 50000)
"""
