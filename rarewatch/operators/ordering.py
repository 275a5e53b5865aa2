"""Ranks and running totals within groups, without one task per group.

A window such as ``Window.partitionBy("class").orderBy(...)`` sends every row
of a group to one task; with a rare class, 99% of the table lands there. The
operators here range-partition on (group, order) instead, so every slice holds
a bounded share of rows however skewed the groups are:

1. ``repartitionByRange`` on the group and order keys, sorted within slices;
2. per-(group, slice) row counts or sums, a table of at most
   slices + groups rows, turned into offsets by a prefix sum;
3. local positions or cumulative sums within each slice, plus the offset.

The sliced table is checkpointed so slice ids are fixed even if a task is
recomputed after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.config import checkpoint_root, num_slices

# Above this many (group, slice) rows the offsets table is joined by shuffle.
_BROADCAST_OFFSETS_LIMIT = 2_000_000


def _sliced(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    checkpoint_root(df.sparkSession)
    keys = [F.col(c) for c in group_cols] + list(order)
    return (
        df.repartitionByRange(num_slices(df.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rw_slice", F.spark_partition_id())
    )


def _join_offsets(sliced: DataFrame, offsets: DataFrame, keys: list[str]) -> DataFrame:
    if offsets.count() <= _BROADCAST_OFFSETS_LIMIT:
        offsets = F.broadcast(offsets)
    return sliced.join(offsets, keys, "inner")


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based row number within each group, in the given total order.

    ``order`` must be a total order (end it with a unique id), so the ranks
    do not depend on partitioning. Group columns must be non-null.
    """
    group_cols = list(group_cols)
    sliced = (
        _sliced(df, group_cols, order)
        .withColumn("_rw_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    stats = sliced.groupBy(*group_cols, "_rw_slice").agg(
        F.count(F.lit(1)).alias("_rw_n"), F.min("_rw_pos").alias("_rw_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_rw_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        *group_cols,
        "_rw_slice",
        "_rw_first",
        F.coalesce(F.sum("_rw_n").over(before), F.lit(0)).alias("_rw_offset"),
    )
    out = _join_offsets(sliced, offsets, group_cols + ["_rw_slice"])
    return out.withColumn(
        rank_col, (F.col("_rw_offset") + F.col("_rw_pos") - F.col("_rw_first") + F.lit(1)).cast("long")
    ).drop("_rw_slice", "_rw_pos", "_rw_first", "_rw_offset")


def _local_cumsum(group_cols: list[str], value_cols: list[str], out_cols: list[str]):
    def run(batches):
        carry_key = None
        carry = None
        for pdf in batches:
            if pdf.empty:
                for c in out_cols:
                    pdf[c] = pd.Series(dtype="int64")
                yield pdf
                continue
            local = pdf.groupby(group_cols, sort=False)[value_cols].cumsum()
            first_key = tuple(pdf.iloc[0][group_cols])
            if carry_key is not None and first_key == carry_key:
                # Groups are contiguous in a sorted slice: the rows continuing the
                # previous batch's last group are the leading run of equal keys.
                differs = (pdf[group_cols] != pdf[group_cols].iloc[0]).any(axis=1).to_numpy()
                run_end = int(differs.argmax()) if differs.any() else len(pdf)
                for v in value_cols:
                    local.iloc[:run_end, local.columns.get_loc(v)] += carry[v]
            carry_key = tuple(pdf.iloc[-1][group_cols])
            carry = {v: local.iloc[-1][v] for v in value_cols}
            for v, o in zip(value_cols, out_cols):
                pdf[o] = local[v].astype("int64")
            yield pdf

    return run


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    value_cols: Sequence[str],
    prefix: str = "cum_",
) -> DataFrame:
    """Add inclusive running sums of integer ``value_cols`` within each group.

    Rows are visited in ``order``; rows equal in the order keys must already be
    aggregated into one row (as distinct score points are), otherwise their
    running sums depend on the order among them.
    """
    group_cols = list(group_cols)
    value_cols = list(value_cols)
    out_cols = [f"{prefix}{v}" for v in value_cols]
    base = df.select(*df.columns, *[F.col(v).cast("long").alias(f"_v_{v}") for v in value_cols])
    sliced = _sliced(base, group_cols, order).checkpoint(eager=True)
    local_names = [f"_v_{v}" for v in value_cols]
    local_out = [f"_l_{v}" for v in value_cols]
    schema = T.StructType(
        sliced.schema.fields + [T.StructField(c, T.LongType()) for c in local_out]
    )
    local = sliced.mapInPandas(_local_cumsum(group_cols, local_names, local_out), schema)
    totals = sliced.groupBy(*group_cols, "_rw_slice").agg(*[F.sum(c).alias(c) for c in local_names])
    before = Window.partitionBy(*group_cols).orderBy("_rw_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_rw_slice",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_o_{v}") for c, v in zip(local_names, value_cols)],
    )
    out = _join_offsets(local, offsets, group_cols + ["_rw_slice"])
    for v, o in zip(value_cols, out_cols):
        out = out.withColumn(o, F.col(f"_o_{v}") + F.col(f"_l_{v}"))
    drop = ["_rw_slice"] + local_names + local_out + [f"_o_{v}" for v in value_cols]
    return out.drop(*drop)
