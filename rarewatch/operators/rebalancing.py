"""Rebalancing of training rows: SMOTE, borderline SMOTE, ADASYN, ROSE and
Tomek-link removal.

Samplers change training rows only. Every random choice is a portable hash of
(row id, draw number, seed), so results repeat for a seed regardless of
partitioning. Parents get integer quotas and meet their k neighbours before
``explode(sequence)`` makes the draws, so joins see parents, not draws, and a
parent with a large quota is shared by many tasks.

Synthetic rows get negative ids, -(parent position * stride + draw), so they
can join neighbour searches alongside real rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.config import materialize
from rarewatch.functions.columns import portable_hash
from rarewatch.operators.neighbors import as_points, knn
from rarewatch.operators.ordering import rank_within, running_totals
from rarewatch.sources.schemas import PREDICTORS

SYNTH_COLUMNS = ["parent_id", "neighbor_id", "u"]
# Draws of one parent that one task makes in a row; larger quotas are spread over tasks.
DRAWS_PER_RANGE = 10_000


def _draw(parts: Sequence[Column], tag: str) -> Column:
    """Uniform draw in [0, 1) from the portable hash of the joined parts."""
    return portable_hash(F.concat_ws(":", *[p.cast("string") for p in parts]), tag).cast("double") / F.lit(
        float(2**48)
    )


def class_counts(train: DataFrame) -> tuple[int, int]:
    row = train.agg(
        F.count_if(F.col("class") == 0).alias("n0"), F.count_if(F.col("class") == 1).alias("n1")
    ).first()
    return int(row["n0"]), int(row["n1"])


def synthetic_count(n0: int, n1: int, over_ratio: float = 0.5) -> int:
    """G = max(0, floor(over_ratio * n0) - n1); none when fewer than 2 minority rows."""
    if n1 < 2:
        return 0
    return max(0, int(over_ratio * n0) - n1)


def minority_neighbors(train: DataFrame, cols: Sequence[str], k: int, seeds: DataFrame | None = None) -> DataFrame:
    """The k nearest class-1 rows of each class-1 row, or of those in ``seeds`` (txn_id)."""
    minority = as_points(train.filter(F.col("class") == 1), cols)
    if seeds is None:
        return knn(minority, minority, k)
    return knn(minority.join(seeds.select(F.col("txn_id").alias("id")), "id", "left_semi"), minority, k)


def majority_share(train: DataFrame, cols: Sequence[str], k: int) -> DataFrame:
    """For each class-1 row: m, the number of class-0 rows among its k nearest training rows."""
    minority = as_points(train.filter(F.col("class") == 1), cols)
    nn = knn(minority, as_points(train, cols), k)
    return nn.groupBy("qid").agg(F.count_if(F.col("nlabel") == 0).alias("m")).withColumnRenamed("qid", "txn_id")


def _interpolate(
    train: DataFrame,
    parents: DataFrame,
    neighbors: DataFrame,
    cols: Sequence[str],
    k: int,
    seed: int,
    stride: int,
) -> DataFrame:
    """Synthetic rows from parents with integer quotas (txn_id, _pos, quota)."""
    values = train.filter(F.col("class") == 1).select("txn_id", F.struct(*cols).alias("x"))
    near = (
        neighbors.select("qid", "rank", F.col("nid").alias("txn_id"))
        .join(values, "txn_id")
        .groupBy(F.col("qid").alias("parent_id"))
        .agg(F.array_sort(F.collect_list(F.struct("rank", "txn_id", "x"))).alias("_near"))
    )
    quota = F.col("quota").cast("long")
    step = F.lit(DRAWS_PER_RANGE).cast("long")
    ranges = (
        parents.filter(quota > 0)
        .join(values, "txn_id")
        .select(F.col("txn_id").alias("parent_id"), "_pos", "quota", F.col("x").alias("_p"))
        .join(near, "parent_id")
        .withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), quota, step)))
        .repartition("parent_id", "_from")
    )
    draws = ranges.withColumn("_g", F.explode(F.sequence("_from", F.least(F.col("_from") + step - 1, quota))))
    pick = F.pmod(portable_hash(F.concat_ws(":", "parent_id", "_g"), f"nbr:{seed}"), F.size("_near")) + 1
    draws = draws.withColumns(
        {"_n": F.element_at("_near", pick.cast("int")), "u": _draw([F.col("parent_id"), F.col("_g")], f"u:{seed}")}
    )
    parent, neighbor = F.col("_p"), F.col("_n")["x"]
    return draws.select(
        "parent_id",
        F.col("_n")["txn_id"].alias("neighbor_id"),
        "u",
        *[(parent[c] + F.col("u") * (neighbor[c] - parent[c])).alias(c) for c in cols],
        F.lit(1).alias("class"),
        (-(F.col("_pos") * stride + F.col("_g"))).cast("long").alias("synthetic_id"),
    )


def _even_quotas(parents: DataFrame, G: int, tag: str) -> tuple[DataFrame, int]:
    """Spread G draws evenly over parents in hash order: G div n each, one more
    for the first G mod n."""
    keyed = parents.select("txn_id", portable_hash("txn_id", tag).alias("_h"))
    ranked = rank_within(keyed, [], [F.col("_h"), F.col("txn_id")], "_pos")
    n = ranked.count()
    if n == 0:
        return ranked.withColumn("quota", F.lit(0)), 1
    base, extra = divmod(G, n)
    quota = F.lit(base) + F.when(F.col("_pos") <= extra, 1).otherwise(0)
    return ranked.withColumn("quota", quota.cast("long")), base + 2


def _empty_synthetic(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    spark = train.sparkSession
    schema = "parent_id long, neighbor_id long, u double, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame([], schema + ", class int, synthetic_id long")


def smote(
    train: DataFrame, cols: Sequence[str] = PREDICTORS, k: int = 5, over_ratio: float = 0.5, seed: int = 123
) -> DataFrame:
    """G synthetic class-1 rows between class-1 rows and their k nearest class-1 neighbours."""
    n0, n1 = class_counts(train)
    G = synthetic_count(n0, n1, over_ratio)
    if G == 0:
        return _empty_synthetic(train, cols)
    nn = minority_neighbors(train, cols, k)
    parents, stride = _even_quotas(train.filter(F.col("class") == 1), G, f"parent:{seed}")
    return _interpolate(train, parents, nn, cols, k, seed, stride)


def borderline_smote(
    train: DataFrame, cols: Sequence[str] = PREDICTORS, k: int = 5, over_ratio: float = 0.5, seed: int = 135
) -> DataFrame:
    """SMOTE seeded only by class-1 rows with k/2 <= m < k class-0 rows among
    their k nearest training rows (the border)."""
    n0, n1 = class_counts(train)
    G = synthetic_count(n0, n1, over_ratio)
    if G == 0:
        return _empty_synthetic(train, cols)
    m = majority_share(train, cols, k)
    seeds = materialize(m.filter((F.col("m") * 2 >= k) & (F.col("m") < k)).select("txn_id"), "border-seeds")
    if seeds.isEmpty():
        return _empty_synthetic(train, cols)
    nn = minority_neighbors(train, cols, k, seeds)
    parents, stride = _even_quotas(seeds, G, f"parent:{seed}")
    return _interpolate(train, parents, nn, cols, k, seed, stride)


def adasyn(
    train: DataFrame, cols: Sequence[str] = PREDICTORS, k: int = 5, over_ratio: float = 0.5, seed: int = 135
) -> DataFrame:
    """SMOTE with each class-1 row's share of the G rows proportional to m, its
    class-0 neighbours. Quotas are floor(G * M_i / M) - floor(G * M_(i-1) / M)
    over cumulative m in id order: whole numbers within 1 of G * w_i, summing to G."""
    n0, n1 = class_counts(train)
    G = synthetic_count(n0, n1, over_ratio)
    if G == 0:
        return _empty_synthetic(train, cols)
    m = materialize(majority_share(train, cols, k).withColumn("_grp", F.lit(0)), "majority-share")
    total = m.agg(F.sum("m")).first()[0] or 0
    if total == 0:
        return _empty_synthetic(train, cols)
    cum = running_totals(m, ["_grp"], [F.col("txn_id")], ["m"])
    big = "decimal(38,0)"
    upto = (F.col("cum_m").cast(big) * F.lit(G).cast(big) / F.lit(total).cast(big))
    before = ((F.col("cum_m") - F.col("m")).cast(big) * F.lit(G).cast(big) / F.lit(total).cast(big))
    quotas = cum.select("txn_id", (F.floor(upto) - F.floor(before)).cast("long").alias("quota"))
    ranked = rank_within(quotas.withColumn("_h", portable_hash("txn_id", f"parent:{seed}")), [], [F.col("_h"), F.col("txn_id")], "_pos")
    stride = G + 1
    nn = minority_neighbors(train, cols, k)
    return _interpolate(train, ranked, nn, cols, k, seed, stride)


def rose(
    train: DataFrame, cols: Sequence[str] = PREDICTORS, over_ratio: float = 0.5, seed: int = 245
) -> DataFrame:
    """Balanced smoothed bootstrap replacing both classes: 2 * over_ratio * n0 rows,
    half class 1; each a same-class parent drawn with replacement plus Gaussian
    noise with sd s_j * (4 / ((d + 2) n_c))^(1 / (d + 4))."""
    spark = train.sparkSession
    n0, n1 = class_counts(train)
    total = int(round(2 * over_ratio * n0))
    n_draw = {1: total // 2, 0: total - total // 2}
    d = len(cols)
    stats = train.groupBy("class").agg(*[F.stddev_samp(c).alias(f"_sd_{c}") for c in cols])
    ranked = rank_within(
        train.select("txn_id", "class", *cols).withColumn("_h", portable_hash("txn_id", f"rose:{seed}")),
        ["class"],
        [F.col("_h"), F.col("txn_id")],
        "_pos",
    )
    sizes = {0: n0, 1: n1}
    parts = []
    for c in (0, 1):
        if n_draw[c] == 0 or sizes[c] == 0:
            continue
        parts.append(
            spark.range(n_draw[c]).select(
                F.col("id").alias("_g"),
                F.lit(c).alias("class"),
                (F.floor(_draw([F.lit(c), F.col("id")], f"pick:{seed}") * sizes[c]) + 1).cast("long").alias("_pos"),
                F.lit(float((4.0 / ((d + 2) * sizes[c])) ** (1.0 / (d + 4)))).alias("_hf"),
            )
        )
    if not parts:
        return _empty_synthetic(train, cols)
    draws = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    joined = draws.join(ranked, ["class", "_pos"]).join(F.broadcast(stats), "class")

    def noise(j: int) -> Column:
        u1 = 1.0 - _draw([F.col("class"), F.col("_g"), F.lit(j)], f"n1:{seed}")
        u2 = _draw([F.col("class"), F.col("_g"), F.lit(j)], f"n2:{seed}")
        return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * 3.141592653589793 * u2)

    values = [
        (F.col(c) + F.coalesce(F.col(f"_sd_{c}"), F.lit(0.0)) * F.col("_hf") * noise(j)).alias(c)
        for j, c in enumerate(cols)
    ]
    return joined.select(
        F.col("txn_id").alias("parent_id"),
        F.lit(None).cast("long").alias("neighbor_id"),
        F.lit(None).cast("double").alias("u"),
        *values,
        F.col("class").cast("int").alias("class"),
        (-(F.col("_g") * 2 + F.col("class") + 1)).cast("long").alias("synthetic_id"),
    )


def tomek_removals(
    rows: DataFrame, cols: Sequence[str] = PREDICTORS, exact: bool = True, id_col: str = "txn_id"
) -> DataFrame:
    """Ids of the class-0 members of Tomek links: opposite-class pairs that are
    each other's nearest row (ties to the smaller id).

    Every link holds a class-1 row, so only those rows are searched for, and then
    the class-0 rows found nearest to them."""
    points = as_points(rows, cols, id_col)
    nearest = knn(points.filter(F.col("label") == 1), points, 1, exact=exact)
    nearest = materialize(nearest.filter(F.col("nlabel") == 0).select("qid", "nid", "distance"), "nearest")
    partners = points.join(nearest.groupBy(F.col("nid").alias("id")).agg(F.min("distance").alias("within")), "id")
    back = knn(partners, points, 1, exact=exact).select(F.col("nid").alias("qid"), F.col("qid").alias("nid"))
    return nearest.join(back, ["qid", "nid"]).select(F.col("nid").alias(id_col)).distinct()


def tomek_links(rows: DataFrame, cols: Sequence[str] = PREDICTORS, exact: bool = True) -> DataFrame:
    """Training rows minus the class-0 member of every Tomek link: (txn_id, class)."""
    removed = tomek_removals(rows, cols, exact)
    return rows.join(removed, "txn_id", "left_anti").select("txn_id", "class")


# DuckDB brute-force statements (plain cross joins) over training rows.
_DIST_SQL = "sqrt(" + " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in PREDICTORS) + ")"

MINORITY_NEIGHBORS_SQL = f"""
mtrain AS (SELECT c.* FROM clean c JOIN split s USING (txn_id) WHERE s.is_train AND c.class = 1),
pairs AS (SELECT a.txn_id, b.txn_id AS neighbor_id, {_DIST_SQL} AS distance
          FROM mtrain a JOIN mtrain b ON a.txn_id <> b.txn_id)
SELECT txn_id, rank, neighbor_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY distance, neighbor_id)::INTEGER AS rank FROM pairs)
WHERE rank <= 5
"""

TOMEK_KEPT_SQL = f"""
train AS (SELECT c.* FROM clean c JOIN split s USING (txn_id) WHERE s.is_train),
pairs AS (SELECT a.txn_id, a.class, b.txn_id AS nid, b.class AS nclass, {_DIST_SQL} AS distance
          FROM train a JOIN train b ON a.txn_id <> b.txn_id),
nearest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY distance, nid) AS r FROM pairs) WHERE r = 1),
removed AS (SELECT a.txn_id FROM nearest a JOIN nearest b ON a.nid = b.txn_id AND b.nid = a.txn_id
            WHERE a.class = 0 AND b.class = 1)
SELECT txn_id, class FROM train WHERE txn_id NOT IN (SELECT txn_id FROM removed)
"""
