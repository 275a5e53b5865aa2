"""Exact k-nearest neighbours (Euclidean) without comparing all pairs.

The space is cut into boxes, each along the predictor in which a sample of the
references spreads most, so that every box holds about as many references. All
references are dealt to their boxes; one that holds far more (many copies of a
row) becomes several blocks. A reference in a box is at least as far from a query
as the box is, so a query needs only the boxes within its k-th distance:

1. each query is compared with a block of its own box, giving a provisional
   k-th distance;
2. it is then compared with every other block within that distance, and the
   two candidate lists are merged.

The result is exact. Boxes bound a row on several sides at once, so a query with
near neighbours reaches few of them, also where no direction dominates. With
``exact=False`` step 2 goes only as far as ``APPROXIMATE_REACH`` times that
distance: a neighbour that is missed is at least that share as far away as the
one found in its place, however many blocks there are.

Distances are computed per (block, query chunk) in an Arrow-batched
``applyInPandas``: matrix products give candidate distances, and candidates
within rounding of the k-th are recomputed exactly from differences, so ties
(duplicate rows at distance 0) break by id exactly. A block that many queries
hit is split into salted chunks, each paired with a copy of the block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.config import checkpoint_root

# Most times the space is halved; boxes hold more rows instead beyond it.
MAX_HALVINGS = 14
# References from which the cuts are learned, in all and for each box.
SAMPLE_ROWS, SAMPLE_ROWS_A_BOX = 200_000, 50
# How far an approximate search looks, as a share of the distance already reached.
APPROXIMATE_REACH = 0.75
# Queries handled against one copy of a block.
MAX_QUERIES_PER_CHUNK = 20_000

OUT_SCHEMA = "qid long, nid long, nlabel int, d2 double"


class _Boxes:
    """A tree of boxes: node i has the halves 2 i + 1 and 2 i + 2, and the last level's boxes are numbered from 0."""

    def __init__(self, sample: np.ndarray, halvings: int):
        n, d = 2 ** (halvings + 1) - 1, sample.shape[1]
        self.halvings, self.side, self.cut = halvings, np.zeros(n, int), np.zeros(n)
        self.low, self.high = np.full((n, d), -np.inf), np.full((n, d), np.inf)
        rows = {0: sample}
        for node in range(2**halvings - 1):
            part = rows.pop(node)
            if len(part):
                self.side[node] = side = int(part.var(axis=0).argmax())
                self.cut[node] = np.median(part[:, side])
            side, cut = self.side[node], self.cut[node]
            for child in (2 * node + 1, 2 * node + 2):
                self.low[child], self.high[child] = self.low[node], self.high[node]
            self.high[2 * node + 1, side] = min(cut, self.high[node, side])
            self.low[2 * node + 2, side] = max(cut, self.low[node, side])
            above = part[:, side] > cut
            rows[2 * node + 1], rows[2 * node + 2] = part[~above], part[above]

    def holding(self, x: np.ndarray) -> np.ndarray:
        """The box of each row."""
        node, rows = np.zeros(len(x), int), np.arange(len(x))
        for _ in range(self.halvings):
            node = 2 * node + 1 + (x[rows, self.side[node]] > self.cut[node])
        return node - (2**self.halvings - 1)

    def within(self, x: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, box) for every box within a row's distance."""
        found = []
        for start in range(0, len(x), 128):
            row = np.arange(start, min(start + 128, len(x)))
            node = np.zeros(len(row), int)
            for _ in range(self.halvings):
                row, node = np.repeat(row, 2), np.column_stack([2 * node + 1, 2 * node + 2]).ravel()
                gap = np.maximum(np.maximum(self.low[node] - x[row], x[row] - self.high[node]), 0)
                near = np.sqrt((gap * gap).sum(axis=1)) <= distance[row]
                row, node = row[near], node[near]
            found.append((row, node - (2**self.halvings - 1)))
        return tuple(np.concatenate(parts) for parts in zip(*found))


def _matrix(x: pd.Series) -> np.ndarray:
    return np.stack(x.to_numpy()).astype(float)


def _learned_boxes(refs: DataFrame, n_refs: int, halvings: int) -> _Boxes:
    share = min(SAMPLE_ROWS, SAMPLE_ROWS_A_BOX * 2**halvings) / n_refs
    drawn = refs.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)).select("x").toPandas()
    return _Boxes(_matrix(drawn["x"]) if len(drawn) else np.zeros((0, len(refs.first()["x"]))), halvings)


def _block_of(boxes: _Boxes, first: np.ndarray, parts: np.ndarray):
    """pandas UDF: a row's block. A box has ``parts`` blocks from ``first`` on, to which ids are dealt in turn."""

    @F.pandas_udf("int")
    def block(x: pd.Series, ids: pd.Series) -> pd.Series:
        box = boxes.holding(_matrix(x))
        return pd.Series(first[box] + ids.to_numpy() % parts[box])

    return block


def _blocks_within(boxes: _Boxes, first: np.ndarray, parts: np.ndarray):
    """pandas UDF: all blocks within a row's distance."""

    @F.pandas_udf("array<int>")
    def blocks(x: pd.Series, distance: pd.Series) -> pd.Series:
        at = _matrix(x)
        row, box = boxes.within(at, distance.to_numpy() + 1e-9 * (1.0 + np.abs(at).max(axis=1)))
        order = np.argsort(row, kind="stable")
        row, box = row[order], box[order]
        n = parts[box]
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[box], n)
        ends = np.cumsum(np.bincount(row, n, len(at)).astype(int))
        return pd.Series(np.split(number.astype("int32"), ends[:-1]))

    return blocks


def _topk_block(k: int, exclude_self: bool):
    def run(key, q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        if q.empty or r.empty:
            return pd.DataFrame({"qid": [], "nid": [], "nlabel": [], "d2": []})
        Q = np.stack(q["x"].to_numpy())
        R = np.stack(r["x"].to_numpy())
        rid = r["id"].to_numpy()
        rlab = r["label"].to_numpy()
        qid = q["id"].to_numpy()
        rn = (R * R).sum(axis=1)
        out_q, out_n, out_l, out_d = [], [], [], []
        for s in range(0, len(Q), 256):
            Qc = Q[s : s + 256]
            qn = (Qc * Qc).sum(axis=1)
            approx = qn[:, None] + rn[None, :] - 2.0 * (Qc @ R.T)
            if exclude_self:
                approx[qid[s : s + 256, None] == rid[None, :]] = np.inf
            kk = min(k, approx.shape[1])
            part = np.partition(approx, kk - 1, axis=1)[:, kk - 1]
            tol = 1e-9 * (qn + rn.max()) + 1e-12
            for i in range(len(Qc)):
                if not np.isfinite(part[i]):
                    cand = np.nonzero(np.isfinite(approx[i]))[0]
                else:
                    cand = np.nonzero(approx[i] <= part[i] + tol[i])[0]
                if cand.size == 0:
                    continue
                diff = R[cand] - Qc[i]
                exact = (diff * diff).sum(axis=1)
                order = np.lexsort((rid[cand], exact))[:k]
                pick = cand[order]
                out_q.append(np.full(len(pick), qid[s + i]))
                out_n.append(rid[pick])
                out_l.append(rlab[pick])
                out_d.append(exact[order])
        if not out_q:
            return pd.DataFrame({"qid": [], "nid": [], "nlabel": [], "d2": []})
        return pd.DataFrame(
            {
                "qid": np.concatenate(out_q).astype("int64"),
                "nid": np.concatenate(out_n).astype("int64"),
                "nlabel": np.concatenate(out_l).astype("int32"),
                "d2": np.concatenate(out_d),
            }
        )

    return run


def _search(queries: DataFrame, refs: DataFrame, k: int, exclude_self: bool) -> DataFrame:
    """Top-k candidates of each query among the references of its assigned blocks.

    ``queries`` has (id, x, _blk); ``refs`` has (id, x, label, _blk).
    """
    # Fresh column ids: queries and references may come from the same table.
    queries = queries.select(*[F.col(c).alias(c) for c in ("id", "x", "_blk")])
    refs = refs.select(*[F.col(c).alias(c) for c in ("id", "x", "label", "_blk")])
    per_block = queries.groupBy("_blk").agg(F.count(F.lit(1)).alias("_nq"))
    salts = per_block.select(
        "_blk", F.greatest(F.lit(1), F.ceil(F.col("_nq") / MAX_QUERIES_PER_CHUNK)).cast("int").alias("_ns")
    )
    q = queries.join(F.broadcast(salts), "_blk").withColumn(
        "_salt", F.pmod(F.xxhash64("id"), F.col("_ns")).cast("int")
    )
    r = refs.join(F.broadcast(salts), "_blk").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_ns") - 1))
    )
    return (
        q.select("_blk", "_salt", "id", "x")
        .groupBy("_blk", "_salt")
        .cogroup(r.select("_blk", "_salt", "id", "x", "label").groupBy("_blk", "_salt"))
        .applyInPandas(_topk_block(k, exclude_self), OUT_SCHEMA)
    )


def _best(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy("d2", "nid")
    return (
        cands.dropDuplicates(["qid", "nid"])
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
    )


def knn(
    queries: DataFrame,
    refs: DataFrame,
    k: int,
    exclude_self: bool = True,
    exact: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """k nearest references of each query: (qid, rank, nid, nlabel, distance).

    ``queries`` has columns (id, x array<double>); ``refs`` has (id, x, label).
    A reference with the query's own id is skipped when ``exclude_self``.
    Equal distances rank the smaller id first. Queries may have a column ``within``,
    a distance at which k references are known to be found; none further away is looked for.
    """
    spark = queries.sparkSession
    checkpoint_root(spark)
    n_refs = refs.count()
    if n_refs == 0 or k <= 0:
        return spark.createDataFrame([], "qid long, rank int, nid long, nlabel int, distance double")
    halvings = min(MAX_HALVINGS, math.ceil(math.log2(max(1, n_refs / block_rows))))
    if halvings == 0:
        # The one block holds every reference: the first pass is exact.
        first = _best(_search(queries.withColumn("_blk", F.lit(0)), refs.withColumn("_blk", F.lit(0)), k, exclude_self), k).checkpoint()
    else:
        boxes, one = _learned_boxes(refs, n_refs, halvings), np.ones(2**halvings, int)
        boxed = refs.withColumn("_box", _block_of(boxes, np.arange(2**halvings), one)("x", "id")).checkpoint()
        parts = one.copy()
        for r in boxed.groupBy("_box").count().collect():
            parts[r["_box"]] = math.ceil(r["count"] / (2 * block_rows))
        start = np.cumsum(parts) - parts
        block = _block_of(boxes, start, parts)("x", "id")
        R = boxed.withColumn("_blk", block)
        Q = queries.withColumn("_blk", block).checkpoint()
        first = _best(_search(Q, R, k, exclude_self), k).checkpoint()
        # Queries with fewer than k candidates search everything (infinite radius).
        reach = first.groupBy("qid").agg(F.max("d2").alias("_d2"), F.count(F.lit(1)).alias("_n"))
        k_eff = min(k, n_refs - (1 if exclude_self else 0))
        radius = F.when(F.col("_n") >= k_eff, F.sqrt("_d2")).otherwise(F.lit(float("inf")))
        q2 = Q.join(reach.select(F.col("qid").alias("id"), radius.alias("_r")), "id", "left").fillna(float("inf"), ["_r"])
        far = F.col("_r") * (1.0 if exact else APPROXIMATE_REACH)
        if "within" in queries.columns:
            far = F.least(far, "within")
        reached = F.array_remove(_blocks_within(boxes, start, parts)("x", far), F.col("_blk"))
        second = _search(q2.withColumn("_blk", F.explode(reached)), R, k, exclude_self)
        first = _best(first.drop("rank").unionByName(second), k)
    return first.select(
        "qid", F.col("rank").cast("int").alias("rank"), "nid", "nlabel", F.sqrt("d2").alias("distance")
    )


def as_points(rows: DataFrame, cols, id_col: str = "txn_id", label_col: str = "class") -> DataFrame:
    """(id, x, label) rows for ``knn`` from named predictor columns."""
    return rows.select(
        F.col(id_col).alias("id"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("x"),
        F.col(label_col).cast("int").alias("label"),
    )
