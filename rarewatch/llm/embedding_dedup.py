"""Near-duplicate embeddings by dual traversal of cover trees.

Vectors of one label are cut into blocks around centres. Each block is a cover tree: nested levels
of nodes whose radii halve. Two blocks, and then two nodes, are compared only if their centres
are near enough for any pair below them to reach the threshold; pairs at the bottom are computed
exactly, so the result has every pair and no other.

A block is one row of at most a few thousand vectors. Links are counted where they are found, and
only one link per vector and pair of blocks travels on, so large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.config import materialize
from rarewatch.llm.components import connected_components

BLOCK_ROWS = 2048
MAX_CENTRES = 4096  # of all labels together; fuller cells are cut into several blocks
_LEAF = 24
_ROUNDING = 1e-9


class CoverTree:
    """Nodes in breadth-first order: centre (a row of ``x``), radius, first and last child, first and last row."""

    def __init__(self, x: np.ndarray):
        self.order = np.arange(len(x))
        self.nodes: list[list] = []
        pending = [(0, len(x), None)]
        for start, end, parent in pending:
            rows = self.order[start:end]
            away = _distance(x[rows], x[rows[:1]])[:, 0]
            node = len(self.nodes)
            self.nodes.append([rows[0], away.max(), 0, 0, start, end])
            if parent is not None:
                self.nodes[parent][2] = self.nodes[parent][2] or node
                self.nodes[parent][3] = node + 1
            if len(rows) <= _LEAF or away.max() <= _ROUNDING:
                continue
            limit, parts, left = away.max() / 2, [], rows
            while len(left):  # the parent's centre is the first child's
                near = _distance(x[left], x[left[:1]])[:, 0] <= limit
                near[0] = True
                parts.append(left[near])
                left = left[~near]
            self.order[start:end] = np.concatenate(parts)
            for part in parts:
                pending.append((start, start + len(part), node))
                start += len(part)
        self.centre, self.radius, self.first, self.last, self.start, self.end = (np.array(c) for c in zip(*self.nodes))


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def near_pairs(x: np.ndarray, y: np.ndarray, cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of unit vectors x and y that are near enough; each pair once if both are the same block."""
    reach = np.sqrt(2 - 2 * cosine) + _ROUNDING
    a, b = CoverTree(x), CoverTree(x if same else y)
    left, right, pending = [], [], [(0, 0)]
    if _distance(x[a.centre[:1]], y[b.centre[:1]])[0, 0] > a.radius[0] + b.radius[0] + reach:
        pending = []
    while pending:
        i, j = pending.pop()
        if not a.last[i] and not b.last[j] or not a.last[i] and b.radius[j] <= _ROUNDING or not b.last[j] and a.radius[i] <= _ROUNDING:
            rows, columns = a.order[a.start[i] : a.end[i]], b.order[b.start[j] : b.end[j]]
            p, q = np.nonzero(x[rows] @ y[columns].T >= cosine)
            left.append(rows[p])
            right.append(columns[q])
            continue
        below_i = np.arange(a.first[i], a.last[i]) if a.last[i] else np.array([i])
        below_j = np.arange(b.first[j], b.last[j]) if b.last[j] else np.array([j])
        apart = _distance(x[a.centre[below_i]], y[b.centre[below_j]])
        p, q = np.nonzero(apart <= a.radius[below_i][:, None] + b.radius[below_j] + reach)
        pending += zip(below_i[p].tolist(), below_j[q].tolist())
    p, q = (np.concatenate(side) if side else np.zeros(0, np.int64) for side in (left, right))
    keep = p < q if same else slice(None)
    return p[keep], q[keep]


def _lowest(ids: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """For each position, the smallest id that it can reach by the pairs (p, q)."""
    low = ids.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, p, before[q])
        np.minimum.at(low, q, before[p])
        if (low == before).all():
            return low


def _pack(block: pd.DataFrame) -> pd.DataFrame:
    x = np.stack(block["vector"].to_numpy())
    middle = x.mean(axis=0)
    radius = float(np.sqrt(((x - middle) ** 2).sum(axis=1).max()))
    row = (*block.iloc[0][["label", "size", "block"]], block["id"].to_numpy(np.int64).tobytes(), x.tobytes(), middle.tolist(), radius)
    return pd.DataFrame([row], columns=["label", "size", "block", "ids", "vectors", "middle", "radius"])


def _compare(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, ids_a, ids_b, x, y, same = (batch.column(c)[row].as_py() for c in ("size", "ids", "ids_b", "vectors", "vectors_b", "same"))
                a, b = np.frombuffer(ids_a, np.int64), np.frombuffer(ids_b, np.int64)
                p, q = near_pairs(np.frombuffer(x).reshape(-1, size), np.frombuffer(y).reshape(-1, size), cosine, same)
                ids = a if same else np.concatenate([a, b])
                q = q if same else q + len(a)
                n = np.bincount(p, minlength=len(ids)) + np.bincount(q, minlength=len(ids))
                linked = n > 0
                low = _lowest(ids, p, q)
                yield pa.RecordBatch.from_arrays([pa.array(v[linked]) for v in (ids, n, low)], ["id", "n", "low"])

    return run


def _nearest_centre(centres: dict[tuple[int, int], np.ndarray]):
    @F.pandas_udf("int")
    def cell(label: pd.Series, size: pd.Series, vector: pd.Series) -> pd.Series:
        out = np.zeros(len(vector), np.int32)
        for key, rows in pd.DataFrame({"l": label, "s": size}).groupby(["l", "s"]).indices.items():
            out[rows] = (np.stack(vector.iloc[rows].to_numpy()) @ centres[key].T).argmax(axis=1)
        return pd.Series(out)

    return cell


def near_duplicate_vectors(
    embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.98
) -> DataFrame:
    """(id, n_links, component_id, kept) for each row of ``embeddings``.

    Vectors are compared if their labels are equal and not null, in double precision. Null and zero
    vectors, those with null or non-finite parts and rows without an id have no links; nor have
    vectors of different lengths. ``component_id`` is the smallest id that links lead to. Rows that
    share an id are one vector with several positions, whose links are added up.
    """
    v = F.col(vector_col).cast("array<double>")
    length = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    unit = embeddings.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.size(v).alias("size"), v.alias("v"), length.alias("length"), F.col(label_col).isNotNull().alias("labelled"))
    usable = F.col("labelled") & F.col("id").isNotNull() & (F.col("length") > 0) & (F.col("length") < float("inf"))
    unit = unit.filter(usable).select("id", "label", "size", F.transform("v", lambda x: x / F.col("length")).alias("vector"))
    unit = materialize(unit, "unit-vectors")

    total = unit.count()
    share = F.least(F.lit(1.0), F.lit(MAX_CENTRES * BLOCK_ROWS / max(total, 1)))
    order = Window.partitionBy("label", "size").orderBy("key", "id")
    counts = unit.groupBy("label", "size").agg(F.count(F.lit(1)).alias("rows"), F.ceil(F.count(F.lit(1)) / BLOCK_ROWS * share).alias("cells"))
    picked = (
        unit.withColumn("key", F.xxhash64("id"))
        .withColumn("n", F.row_number().over(order))
        .filter(F.col("n") <= MAX_CENTRES)
        .join(counts, ["label", "size"])
        .filter("n <= cells")
    )
    centres: dict[tuple[int, int], list] = {}
    for r in picked.select("label", "size", "vector").orderBy("label", "size", "n").toLocalIterator():
        centres.setdefault((r["label"], r["size"]), []).append(r["vector"])
    cell = _nearest_centre({k: np.array(c) for k, c in centres.items()})
    celled = materialize(unit.withColumn("cell", cell("label", "size", "vector")), "cells")
    cuts = celled.groupBy("label", "size", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("cuts"))
    block = F.xxhash64("cell", F.pmod(F.xxhash64("id"), "cuts")).alias("block")
    blocks = materialize(
        celled.join(cuts, ["label", "size", "cell"])
        .select("label", "size", block, "id", "vector")
        .groupBy("label", "size", "block")
        .applyInPandas(_pack, "label long, size int, block long, ids binary, vectors binary, middle array<double>, radius double"),
        "vector-blocks",
    )
    other = blocks.select("label", "size", *[F.col(c).alias(f"{c}_b") for c in ("block", "ids", "vectors", "middle", "radius")])
    apart = F.sqrt(F.aggregate(F.zip_with("middle", "middle_b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    reach = (2 - 2 * cosine) ** 0.5 + _ROUNDING
    pairs = (
        blocks.join(other, ["label", "size"])
        .filter((F.col("block") <= F.col("block_b")) & (apart <= F.col("radius") + F.col("radius_b") + reach))
        .select("size", "ids", "ids_b", "vectors", "vectors_b", (F.col("block") == F.col("block_b")).alias("same"))
    )
    found = materialize(pairs.repartition(4 * max(1, blocks.count())).mapInArrow(_compare(cosine), "id long, n long, low long"), "vector-links")
    groups = connected_components(found.select("id", "low"))
    links = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    component = F.coalesce("component", "id")
    return (
        embeddings.select(F.col(id_col).cast("long").alias("id"))
        .join(links, "id", "left")
        .join(groups, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
