"""Profiling of the raw feed and the clean table.

Whole-table statistics are single aggregations over all columns at once
(one pass, partial aggregation). Per-variable results that need order
(exact quantiles) go through range-sliced ranks; histograms and densities
aggregate within the map stage, so only totals by (variable, bin) or grid
point cross the network.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.functions.distributions import normal_quantile, student_t_two_sided
from rarewatch.operators.cleaning import nan_sql
from rarewatch.operators.ordering import rank_within
from rarewatch.sources.schemas import CARD_TXNS, NUMERIC, PREDICTORS


def _stack(pairs: list[tuple[str, F.Column]], name: str = "variable", value: str = "value") -> F.Column:
    return F.explode(F.array(*[F.struct(F.lit(n).alias(name), c.alias(value)) for n, c in pairs]))


def table_summary(raw: DataFrame) -> DataFrame:
    """One row per stored column: position, name, SQL type, row and column counts."""
    fields = raw.schema.fields
    described = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return raw.agg(F.count(F.lit(1)).alias("n_rows")).select(described.alias("c"), "n_rows").select(
        "c.position", "c.column", "c.data_type", "n_rows", F.lit(len(fields)).alias("n_columns")
    )


def missing_profile(raw: DataFrame) -> DataFrame:
    """Null (or NaN, for doubles) count and share per column over distinct rows."""
    rows = raw.dropDuplicates()
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in rows.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(f.name)
        aggs.append(F.count_if(miss).alias(f"m_{f.name}"))
    counts = rows.agg(*aggs)
    stacked = _stack([(f.name, F.col(f"m_{f.name}")) for f in rows.schema.fields], "column", "n_missing")
    return counts.select(stacked.alias("c"), "_n").select(
        "c.column",
        "c.n_missing",
        F.when(F.col("_n") > 0, 100.0 * F.col("c.n_missing") / F.col("_n")).alias("pct_missing"),
        F.col("_n").alias("n_rows"),
    )


def column_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each column, from one aggregation (a bounded driver result)."""
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def feature_histograms(clean: DataFrame, cols: Sequence[str] = NUMERIC, bins: int = 30) -> DataFrame:
    """Equal-width histogram of each column over its own range; empty bins kept."""
    spark = clean.sparkSession
    ranges = column_ranges(clean, cols)
    pairs = []
    for c in cols:
        lo, hi = ranges[c]
        if lo is None:
            continue
        if hi == lo:
            b = F.lit(1)
        else:
            b = F.least(F.lit(bins), 1 + F.floor(F.lit(float(bins)) * (F.col(c) - F.lit(lo)) / F.lit(hi - lo)))
        pairs.append((c, b.cast("int")))
    if not pairs:
        return spark.createDataFrame([], "variable string, bin int, bin_lo double, bin_hi double, n bigint")
    counts = clean.select(_stack(pairs, "variable", "bin").alias("v")).groupBy("v.variable", "v.bin").agg(
        F.count(F.lit(1)).alias("n")
    )
    edges = spark.createDataFrame(
        [(c, b, float(ranges[c][0]), float(ranges[c][1])) for c, _ in pairs for b in range(1, bins + 1)],
        "variable string, bin int, lo double, hi double",
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return edges.join(counts, ["variable", "bin"], "left").select(
        "variable",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def feature_long(clean: DataFrame, cols: Sequence[str] = NUMERIC) -> DataFrame:
    """Wide to long: one row per (txn_id, numeric column) with the row's class."""
    return clean.unpivot(["txn_id", "class"], list(cols), "variable", "value").select(
        "txn_id", "variable", "value", "class"
    )


def exact_quantiles(
    long: DataFrame, probs: Sequence[float], group_cols: Sequence[str] = ("variable",), id_col: str = "txn_id"
) -> DataFrame:
    """Type-7 quantiles: h = (n - 1) p + 1, q = x(j) + (h - j)(x(j+1) - x(j)).

    The values are ranked within each group through range slices; only the
    two order statistics each probability needs are then picked out with a
    join against a small broadcast table of target ranks.
    """
    group_cols = list(group_cols)
    rows = long.filter(F.col("value").isNotNull())
    ranked = rank_within(rows, group_cols, [F.col("value"), F.col(id_col)], "_r")
    sizes = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    h = (F.col("_n") - 1).cast("double") * F.col("p") + 1
    per_prob = F.array(*[F.struct(F.lit(i).alias("_pi"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
    targets = sizes.select(*group_cols, "_n", F.explode(per_prob).alias("t"))
    targets = targets.select(*group_cols, "_n", "t._pi", "t.p").withColumn("_h", h)
    targets = targets.withColumns({"_j": F.floor("_h").cast("long")}).withColumn(
        "_j1", F.least(F.col("_j") + 1, F.col("_n"))
    )
    wanted = targets.select(*group_cols, F.explode(F.array("_j", "_j1")).alias("_r")).distinct()
    picked = ranked.join(F.broadcast(wanted), group_cols + ["_r"]).select(*group_cols, "_r", "value")
    lo = picked.withColumnsRenamed({"_r": "_j", "value": "_xj"})
    hi = picked.withColumnsRenamed({"_r": "_j1", "value": "_xj1"})
    out = targets.join(lo, group_cols + ["_j"]).join(hi, group_cols + ["_j1"])
    q = F.col("_xj") + (F.col("_h") - F.col("_j")) * (F.col("_xj1") - F.col("_xj"))
    return out.select(*group_cols, "_pi", "p", q.alias("q"))


def _percent_probs() -> list[float]:
    return [k / 100 for k in range(101)]


def feature_quantiles(clean: DataFrame, cols: Sequence[str] = NUMERIC) -> DataFrame:
    """Exact percentiles 0..100 of each column with the matching normal quantiles."""
    spark = clean.sparkSession
    q = exact_quantiles(feature_long(clean, cols), _percent_probs())
    z = spark.createDataFrame([(k, normal_quantile(k / 100)) for k in range(101)], "_pi int, z double")
    return q.join(F.broadcast(z), "_pi").select("variable", F.col("_pi").alias("k"), "p", "q", "z")


def feature_quantiles_approx(clean: DataFrame, cols: Sequence[str] = NUMERIC, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles from Spark's mergeable quantile sketch (rank error
    about n / accuracy), with exact minimum and maximum at the ends."""
    probs = _percent_probs()
    aggs = []
    for c in cols:
        aggs += [
            F.percentile_approx(c, probs, accuracy).alias(f"q_{c}"),
            F.min(c).alias(f"lo_{c}"),
            F.max(c).alias(f"hi_{c}"),
        ]
    row = clean.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("variable"), F.col(f"q_{c}").alias("qs"), F.col(f"lo_{c}").alias("lo"), F.col(f"hi_{c}").alias("hi"))
                for c in cols
            ]
        )
    )
    per_var = row.select(stacked.alias("s")).select("s.*")
    out = per_var.select("variable", "lo", "hi", F.posexplode("qs").alias("k", "q"))
    q = F.when(F.col("k") == 0, F.col("lo")).when(F.col("k") == 100, F.col("hi")).otherwise(F.col("q"))
    return out.select("variable", F.col("k").cast("int").alias("k"), (F.col("k") / 100.0).alias("p"), q.alias("q"))


def correlation_matrix(clean: DataFrame, cols: Sequence[str] = PREDICTORS) -> DataFrame:
    """Pearson r for every ordered pair of columns, null when either is constant.

    Spark computes the covariance matrix in one distributed pass; only the
    p x p matrix reaches the driver.
    """
    spark = clean.sparkSession
    cols = list(cols)
    vec = VectorAssembler(inputCols=cols, outputCol="_x").transform(clean.select(*cols))
    m = Correlation.corr(vec, "_x", "pearson").first()[0].toArray()
    # Spark correlates every column with itself as 1, a constant one too.
    spread = clean.select(*[(F.max(c) > F.min(c)).alias(c) for c in cols]).first()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r = float(m[i, j])
            rows.append((a, b, r if spread[a] and spread[b] and not np.isnan(r) else None))
    return spark.createDataFrame(rows, "var_x string, var_y string, r double")


def pca_profile(clean: DataFrame, cols: Sequence[str] = PREDICTORS) -> DataFrame:
    """Principal components of the standardised, non-constant predictors."""
    spark = clean.sparkSession
    sds = clean.agg(*[F.stddev_samp(c).alias(c) for c in cols]).first()
    kept = [c for c in cols if sds[c] is not None and sds[c] > 0]
    vec = VectorAssembler(inputCols=kept, outputCol="_x").transform(clean.select(*kept))
    scaled = StandardScaler(inputCol="_x", outputCol="_z", withMean=True, withStd=True).fit(vec).transform(vec)
    model = PCA(k=len(kept), inputCol="_z", outputCol="_pc").fit(scaled)
    pcs = model.pc.toArray()
    share = model.explainedVariance.toArray()
    total = float(len(kept))
    rows, cumulative = [], 0.0
    for comp in range(len(kept)):
        vecc = pcs[:, comp]
        sign = 1.0 if vecc[np.argmax(np.abs(vecc))] >= 0 else -1.0
        cumulative += float(share[comp])
        for i, c in enumerate(kept):
            rows.append((comp + 1, c, float(share[comp]) * total, float(share[comp]), cumulative, sign * float(vecc[i])))
    return spark.createDataFrame(
        rows, "component int, variable string, variance double, proportion double, cumulative double, loading double"
    )


def point_biserial(clean: DataFrame, cols: Sequence[str] = NUMERIC) -> DataFrame:
    """Pearson r between the 0/1 label and each column, null when either is constant."""
    y = F.col("class").cast("double")
    aggs = [F.count(F.lit(1)).alias("_n"), F.stddev_samp(y).alias("_sy")]
    for c in cols:
        aggs += [F.covar_samp(y, F.col(c)).alias(f"cv_{c}"), F.stddev_samp(c).alias(f"sd_{c}")]
    row = clean.agg(*aggs)

    def r(c: str) -> F.Column:
        ok = (F.col("_sy") > 0) & (F.col(f"sd_{c}") > 0)
        return F.when(ok, F.col(f"cv_{c}") / (F.col("_sy") * F.col(f"sd_{c}")))

    return row.select(_stack([(c, r(c)) for c in cols], "variable", "r").alias("s"), "_n").select(
        "s.variable", "s.r", F.col("_n").alias("n")
    )


@F.pandas_udf(T.DoubleType())
def _t_test_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if (a is None or np.isnan(a)) else student_t_two_sided(a, b) for a, b in zip(t, df)], dtype="float64")


def correlation_test(biserial: DataFrame) -> DataFrame:
    """t statistic and two-sided p-value of each correlation, n - 2 degrees of freedom."""
    r, n = F.col("r"), F.col("n")
    usable = r.isNotNull() & (n >= 3)
    perfect = F.abs(r) == 1
    t = F.when(usable & ~perfect, r * F.sqrt((n - 2) / (F.lit(1.0) - r * r)))
    with_t = biserial.withColumn("t", t)
    p = F.when(usable & perfect, F.lit(0.0)).when(usable, _t_test_p(F.col("t"), (n - 2).cast("double")))
    return with_t.select("variable", "r", "t", p.alias("p_value"))


def class_balance(clean: DataFrame) -> DataFrame:
    """Count and percentage of rows per class present."""
    counts = clean.groupBy("class").agg(F.count(F.lit(1)).alias("n"))
    # counts has one row per class, so a window over all of it is small.
    everything = Window.partitionBy()
    return counts.select("class", "n", (100.0 * F.col("n") / F.sum("n").over(everything)).alias("pct"))


# Cells into which a scan for order statistics divides a stretch of values, as a power of two.
_CELL_BITS = 10
# Bandwidths beyond which a kernel is 0 in double precision.
_KERNEL_REACH = 39.0


def _whole(x: np.ndarray) -> np.ndarray:
    """Doubles as whole numbers in the same order, and back."""
    bits = x.view(np.int64)
    return bits ^ ((bits >> 63) & np.int64(2**63 - 1))


def _values_by_class(batches: Iterator[pa.RecordBatch], cols: Sequence[str]) -> Iterator[tuple[str, int, np.ndarray]]:
    """(column, class, its values) of every batch, without missing ones."""
    for batch in batches:
        label = batch.column("class").to_numpy(zero_copy_only=False)
        for c in np.unique(label):
            mine = label == c
            for name in cols:
                x = batch.column(name).to_numpy(zero_copy_only=False)[mine]
                yield name, int(c), x[~np.isnan(x)]


def order_statistics(clean: DataFrame, wanted: set[tuple[str, int, int]]) -> dict[tuple[str, int, int], float]:
    """The value at each (column, class, rank), ranks from 1, without sorting the table.

    Every scan counts the values in the cells of the stretches that hold a wanted one, and goes on with the
    cell it lies in, from its least to its greatest value. A few scans leave one value, also among many copies."""
    at = {w: (-(2**63), 2**63 - 1, w[2]) for w in wanted}
    cols = sorted({name for name, _, _ in wanted})
    rows = clean.select("class", *[F.col(c).cast("double").alias(c) for c in cols])
    while stretches := sorted({(name, c, low, high) for (name, c, _), (low, high, _) in at.items() if low < high}):
        numbers: dict[tuple[str, int], list[int]] = {}
        for i, (name, c, _, _) in enumerate(stretches):
            numbers.setdefault((name, c), []).append(i)
        shift = [max(0, (high - low).bit_length() - _CELL_BITS) for _, _, low, high in stretches]

        def count(batches, stretches=stretches, numbers=numbers, shift=shift):
            n = np.zeros((len(stretches), 2**_CELL_BITS), np.int64)
            least, most = np.full(n.shape, 2**63 - 1), np.full(n.shape, -(2**63))
            for name, c, x in _values_by_class(batches, cols):
                ordered = _whole(np.sort(x))
                for i in numbers.get((name, c), ()):
                    low, high = stretches[i][2:]
                    part = ordered[np.searchsorted(ordered, low) : np.searchsorted(ordered, high, side="right")]
                    if len(part):
                        cell = ((part - np.int64(low)).view(np.uint64) >> np.uint64(shift[i])).astype(np.int64)
                        ends = np.append(np.flatnonzero(np.diff(cell)), len(cell) - 1)
                        starts = np.append(0, ends[:-1] + 1)
                        n[i, cell[ends]] += ends - starts + 1
                        least[i, cell[ends]] = np.minimum(least[i, cell[ends]], part[starts])
                        most[i, cell[ends]] = np.maximum(most[i, cell[ends]], part[ends])
            i, cell = np.nonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (i, cell, n[i, cell], least[i, cell], most[i, cell])], ["i", "cell", "n", "low", "high"])

        counted = rows.mapInArrow(count, "i long, cell long, n long, low long, high long").groupBy("i", "cell")
        found: dict[tuple, list] = {}
        for r in sorted(counted.agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).collect()):
            found.setdefault(stretches[r["i"]], []).append((r["n"], r["low"], r["high"]))
        for w, (low, high, rank) in at.items():
            for n, least, most in found.get((*w[:2], low, high), ()):
                if rank <= n:
                    at[w] = (least, most, rank)
                    break
                rank -= n
    return {w: float(_whole(np.array([low])).view(np.float64)[0]) for w, (low, _, _) in at.items()}


class _KernelSums:
    """Sums of normal kernels of width ``h`` around values, at evenly spaced points.

    Kernels that are narrow beside the points' distance are added to the few points they reach. For wide ones,
    values add powers of their distance from the nearest point, of which a series gives the sums at all points."""

    def __init__(self, low: float, high: float, points: int, h: float):
        self.low, self.step, self.points, self.h = low, (high - low) / (points - 1), points, h
        self.reach = math.ceil(_KERNEL_REACH * h / self.step + 0.5)
        most = _KERNEL_REACH * self.step / (2 * h)
        # Beyond it, terms of the series would cancel each other's digits.
        self.terms = next(m for m in range(1, 99) if m * math.log(most) - math.lgamma(m + 1) < -28 - most) if most <= 9 else 0
        self.sums = np.zeros((max(1, self.terms), points))

    def add(self, x: np.ndarray) -> None:
        nearest = np.rint((x - self.low) / self.step).astype(np.int64)
        off = (x - (self.low + nearest * self.step)) / self.h
        if self.terms:
            part = np.exp(-0.5 * off * off)
            for power in range(self.terms):
                self.sums[power] += np.bincount(nearest, part, self.points)
                part *= off / (power + 1)
            return
        for k in range(-self.reach, self.reach + 1):
            on = (nearest + k >= 0) & (nearest + k < self.points)
            z = k * self.step / self.h - off[on]
            self.sums[0] += np.bincount(nearest[on] + k, np.exp(-0.5 * z * z), self.points)

    def total(self) -> np.ndarray:
        if not self.terms:
            return self.sums[0]
        u = np.arange(1 - self.points, self.points) * self.step / self.h
        bell, out = np.exp(-0.5 * u * u), np.zeros(self.points)
        for part in self.sums:
            out += np.convolve(bell, part, "valid")
            bell *= u
        return np.maximum(out, 0.0)


def class_density(clean: DataFrame, cols: Sequence[str] = NUMERIC, grid: int = 512) -> DataFrame:
    """Gaussian kernel density of each column within each class, on a shared grid.

    Bandwidth is Silverman's rule, 0.9 * min(sd, iqr / 1.34) * n^(-1/5), per class. Rows are read a few times
    and never sorted or shuffled: each task adds its values' kernels onto the grid, and only the sums at grid
    points are."""
    spark = clean.sparkSession
    ranges = column_ranges(clean, cols)
    moments = clean.groupBy("class").agg(*[f(c).alias(f"{k}_{c}") for c in cols for k, f in (("n", F.count), ("sd", F.stddev_samp))])
    found = {(c, int(r["class"])): (r[f"n_{c}"], r[f"sd_{c}"]) for r in moments.collect() for c in cols if r[f"n_{c}"] >= 2}
    places = {(key, p): (n - 1) * p + 1 for key, (n, sd) in found.items() if sd for p in (0.25, 0.75)}
    ranks = {(*key, min(math.floor(h) + i, found[key][0])) for (key, _), h in places.items() for i in (0, 1)}
    value = order_statistics(clean, ranks)

    def quartile(key: tuple[str, int], p: float) -> float:
        h = places[key, p]
        low, high = (value[*key, min(math.floor(h) + i, found[key][0])] for i in (0, 1))
        return low + (h - math.floor(h)) * (high - low)

    params: dict[tuple[str, int], float | None] = {}
    for key, (n, sd) in found.items():
        iqr = quartile(key, 0.75) - quartile(key, 0.25) if sd else 0.0
        params[key] = 0.9 * (min(sd, iqr / 1.34) or sd) * n**-0.2 if sd else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {key: _KernelSums(*ranges[key[0]], grid, h) for key, h in params.items() if h}
        for name, c, x in _values_by_class(batches, cols):
            if (name, c) in sums:
                sums[name, c].add(x)
        for (name, c), part in sums.items():
            columns = [[name] * grid, np.full(grid, c, np.int32), np.arange(1, grid + 1), part.total()]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in columns], ["variable", "class", "j", "s"])

    rows = clean.select("class", *[F.col(c).cast("double").alias(c) for c in cols])
    partial = rows.mapInArrow(run, "variable string, class int, j long, s double")
    sums = partial.groupBy("variable", "class", "j").agg(F.sum("s").alias("s"))
    frame = spark.createDataFrame(
        [
            (v, c, j, float(ranges[v][0]), float(ranges[v][1]), params[(v, c)], float(found[(v, c)][0]))
            for (v, c) in params
            for j in range(1, grid + 1)
        ],
        "variable string, class int, j long, lo double, hi double, bandwidth double, n double",
    )
    x = F.col("lo") + (F.col("j") - 1) * (F.col("hi") - F.col("lo")) / F.lit(float(grid - 1))
    density = F.when(
        F.col("bandwidth").isNotNull(),
        F.coalesce(F.col("s"), F.lit(0.0)) / (F.col("n") * F.col("bandwidth") * F.lit(float(np.sqrt(2 * np.pi)))),
    )
    return frame.join(sums, ["variable", "class", "j"], "left").select(
        "variable", "class", F.col("j").cast("int").alias("j"), x.alias("x"), "bandwidth", density.alias("density")
    )


# DuckDB statements over the clean table (see cleaning.CHECKED_TRANSACTIONS_SQL).
_NUMERIC_LIST = ", ".join(NUMERIC)
_PREDICTOR_LIST = ", ".join(PREDICTORS)

LONG_CTE_SQL = f"""
long AS (SELECT txn_id, class, variable, value
         FROM (UNPIVOT clean ON {_NUMERIC_LIST} INTO NAME variable VALUE value))
"""

TABLE_SUMMARY_SQL = """
SELECT ordinal_position::INTEGER AS position, column_name AS "column",
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
                      WHEN 'VARCHAR' THEN 'string' ELSE 'timestamp' END AS data_type,
       (SELECT count(*) FROM card_txns) AS n_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'card_txns')::INTEGER AS n_columns
FROM information_schema.columns WHERE table_name = 'card_txns'
"""

CLASS_BALANCE_SQL = """
SELECT class, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM clean GROUP BY class
"""

MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS \"column\", count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR {nan_sql(f.name)}" if isinstance(f.dataType, T.DoubleType) else "")
    + ") AS n_missing, 100.0 * n_missing / count(*) AS pct_missing, count(*) AS n_rows FROM raw_distinct"
    for f in CARD_TXNS.fields
)

HISTOGRAM_SQL = """
ranges AS (SELECT variable, min(value) AS lo, max(value) AS hi FROM long GROUP BY variable),
binned AS (
  SELECT l.variable, CASE WHEN r.hi = r.lo THEN 1
                          ELSE least(30, 1 + floor(30.0::DOUBLE * (l.value - r.lo) / (r.hi - r.lo)))::INTEGER END AS bin
  FROM long l JOIN ranges r USING (variable)),
counts AS (SELECT variable, bin, count(*) AS n FROM binned GROUP BY ALL),
bins AS (SELECT r.variable, b.range::INTEGER AS bin, r.lo, r.hi FROM ranges r CROSS JOIN range(1, 31) b)
SELECT b.variable, b.bin, b.lo + (b.bin - 1) * (b.hi - b.lo) / 30.0::DOUBLE AS bin_lo,
       b.lo + b.bin * (b.hi - b.lo) / 30.0::DOUBLE AS bin_hi, coalesce(c.n, 0) AS n
FROM bins b LEFT JOIN counts c USING (variable, bin)
"""

CORRELATION_SQL = f"""
pred_long AS (SELECT txn_id, variable, value FROM (UNPIVOT clean ON {_PREDICTOR_LIST} INTO NAME variable VALUE value))
SELECT a.variable AS var_x, b.variable AS var_y,
       CASE WHEN stddev_samp(a.value) > 0 AND stddev_samp(b.value) > 0 THEN corr(a.value, b.value) END AS r
FROM pred_long a JOIN pred_long b USING (txn_id) GROUP BY ALL
"""

POINT_BISERIAL_SQL = """
SELECT variable,
       CASE WHEN stddev_samp(class::DOUBLE) > 0 AND stddev_samp(value) > 0
            THEN covar_samp(class::DOUBLE, value) / (stddev_samp(class::DOUBLE) * stddev_samp(value)) END AS r,
       count(*) AS n
FROM long GROUP BY variable
"""

QUANTILE_VALUES_SQL = f"""
SELECT variable, (i - 1)::INTEGER AS k, (i - 1) / 100.0 AS p, qs[i] AS q
FROM (SELECT variable, quantile_cont(value, [{", ".join(str(k / 100) for k in range(101))}]) AS qs
      FROM long GROUP BY variable), range(1, 102) t(i)
"""

CLASS_DENSITY_SQL = """
ranges AS (SELECT variable, min(value) AS lo, max(value) AS hi FROM long GROUP BY variable),
cls AS (
  SELECT variable, class, count(*) AS n, stddev_samp(value) AS sd,
         quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
  FROM long GROUP BY variable, class HAVING count(*) >= 2),
bw AS (
  SELECT *, CASE WHEN sd > 0 THEN 0.9 * (CASE WHEN least(sd, iqr / 1.34) = 0 THEN sd ELSE least(sd, iqr / 1.34) END)
                                  * pow(n, -0.2) END AS bandwidth
  FROM cls),
grid AS (
  SELECT b.variable, b.class, g.range + 1 AS j, r.lo + g.range * (r.hi - r.lo) / 511.0::DOUBLE AS x,
         b.bandwidth, b.n
  FROM bw b JOIN ranges r USING (variable) CROSS JOIN range(0, 512) g)
SELECT g.variable, g.class, g.j::INTEGER AS j, g.x, g.bandwidth,
       CASE WHEN g.bandwidth IS NOT NULL THEN
         sum(exp(-0.5 * ((g.x - l.value) / g.bandwidth) ^ 2)) / (g.n * g.bandwidth * sqrt(2 * pi())) END AS density
FROM grid g JOIN long l ON l.variable = g.variable AND l.class = g.class
GROUP BY g.variable, g.class, g.j, g.x, g.bandwidth, g.n
"""
