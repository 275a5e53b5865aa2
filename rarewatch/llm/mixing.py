"""Mixing of sources to target weights in fixed-length blocks of words.

Every source is one stream of words, cut into blocks of ``block_words``. The mix
is a row of slots for each source, as many as its target needs. A multinomial draw
says how many of them each output shard gets; a slot's number then goes through a
pseudorandom permutation of the source's blocks, and the slot is joined with that
block by its index. A source that is used more than once starts a new permutation
each time, so no block comes back before all others had their turn.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.config import materialize
from rarewatch.llm.text import mixed, row_key, word_count
from rarewatch.operators.ordering import running_totals

MAX_REPEATS = 3


def source_targets(sized: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Words to take per source, from a table with ``source`` and ``size``.

    Sources in order of their names (null last) weigh ``weights`` in turn and share all
    words by weight. None gets more than ``MAX_REPEATS`` times its size; what it can't
    use goes to the others by weight. Returns source, source_no, source_size and target.
    """
    everyone = Window.orderBy("source_no")
    order = Window.orderBy(F.col("source").isNull(), "source")
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    w = F.array(*[F.lit(float(x)) for x in weights])
    most = MAX_REPEATS * F.col("source_size")
    total = F.sum("source_size").over(everyone.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(order) - 1)
        .withColumn("weight", F.get(w, F.col("source_no") % len(weights)))
        .withColumn("total", total)
        # Sources fill up in order of size to weight. One is full if its share of what the fuller ones left is too much for it.
        .withColumn("used", F.coalesce(F.sum(most).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("left", F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("full", (F.col("total") - F.col("used")) * F.col("weight") >= most * F.col("left"))
    )
    every = Window.partitionBy().orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), most)).over(every), F.lit(0))
    share = F.col("weight") / F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    return sources.select(
        "source", "source_no", "source_size", F.when(F.col("full"), most.cast("double")).otherwise(rest * share).alias("target")
    )


def permuted(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0 … n-1 for each key, element by element: a Feistel
    network over the next even number of bits, repeated until the result is below n."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(n, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, x = half[todo], mask[todo], out[todo]
        left, right = x >> h, x & m
        for turn in range(4):
            left, right = right, left ^ (mixed(right + mixed(key[todo].astype(np.uint64) + np.uint64(turn))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= n[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _shard_counts(n_shards: int, seed: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for sources in batches:
            for no, slots in zip(sources["source_no"], sources["n_slots"]):
                counts = np.random.default_rng([seed, no]).multinomial(slots, np.full(n_shards, 1 / n_shards))
                ends = np.cumsum(counts)
                yield pd.DataFrame({"source_no": no, "shard": np.arange(n_shards), "first_slot": ends - counts, "end_slot": ends})

    return run


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    block_words: int = 512,
    shard_words: int = 1 << 24,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """(sized documents, mix).

    Sized documents: id, ``row`` (tells rows with equal ids apart), source, ``size`` in words,
    ``source_size`` and ``target``. The mix has one row for each document part in each slot:
    ``shard``, ``position`` in the shard, source, id, ``row``, ``first_word`` and ``n_words``.

    A null text has no words. Null sources are one source. A row that comes again with the same
    id, text and source is the same document and counts once. The same input gives the same mix,
    whatever its partitions.
    """
    spark = docs.sparkSession
    sized = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            row_key(docs, id_col, text_col, source_col).alias("row"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
        ).dropDuplicates(["row"]),
        "mix-sizes",
    )
    targets = materialize(source_targets(sized, weights), "mix-targets")
    sized = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    words = F.round("target").cast("long")
    plan = targets.filter("source_size > 0").select(
        "source_no",
        "source_size",
        F.ceil(F.col("source_size") / block_words).alias("n_blocks"),
        F.least(words, MAX_REPEATS * F.col("source_size")).alias("n_words"),
    )
    rest = F.col("n_words") % F.col("source_size")
    plan = plan.withColumn(
        "n_slots", F.floor(F.col("n_words") / F.col("source_size")) * F.col("n_blocks") + F.ceil(rest / block_words)
    )
    n_shards = 1 + int(targets.agg(F.sum("source_size")).first()[0] or 0) // shard_words
    slots = (
        plan.select("source_no", "n_slots")
        .mapInPandas(_shard_counts(n_shards, seed), "source_no int, shard int, first_slot long, end_slot long")
        .filter("end_slot > first_slot")
        .select("source_no", "shard", F.explode(F.sequence("first_slot", F.col("end_slot") - 1)).alias("slot"))
        .join(F.broadcast(plan), "source_no")
    )

    @F.pandas_udf("long")
    def shuffled(index: pd.Series, n: pd.Series, source: pd.Series, turn: pd.Series) -> pd.Series:
        key = mixed((source.to_numpy() * 1_000_003 + turn.to_numpy() + seed).astype(np.uint64))
        return pd.Series(permuted(index.to_numpy(), n.to_numpy(), key))

    turn, at = F.floor(F.col("slot") / F.col("n_blocks")), F.col("slot") % F.col("n_blocks")
    full = F.floor(F.col("source_size") / block_words)  # a shorter last block stays last in every turn
    slots = slots.select(
        "source_no",
        "shard",
        "slot",
        F.when(at < full, shuffled(F.when(at < full, at).otherwise(0), F.greatest(full, F.lit(1)), F.col("source_no"), turn))
        .otherwise(at)
        .alias("block"),
        F.least(F.lit(block_words), F.col("n_words") - turn * F.col("source_size") - at * block_words).alias("length"),
    )
    parts = running_totals(
        sized.filter("size > 0").select("source_no", "row", "doc_id", "size"),
        ["source_no"],
        [F.col("row")],
        ["size"],
        "end_",
    )
    start = F.col("end_size") - F.col("size")
    parts = parts.select(
        "source_no",
        "row",
        "doc_id",
        start.alias("start"),
        F.col("end_size").alias("end"),
        F.explode(F.sequence(F.floor(start / block_words), F.floor((F.col("end_size") - 1) / block_words))).alias("block"),
    )
    block_start = F.col("block") * block_words
    first = F.greatest("start", block_start)
    last = F.least("end", block_start + F.col("length"))
    mix = (
        slots.join(parts, ["source_no", "block"])
        .select(
            "shard",
            F.xxhash64("source_no", "slot").alias("position"),
            "source_no",
            "doc_id",
            "row",
            (first - F.col("start")).alias("first_word"),
            (last - first).alias("n_words"),
        )
        .filter("n_words > 0")
    )
    return sized, mix


def _word_starts(text: bytes) -> np.ndarray:
    """Where each word of a text starts, and where the text ends."""
    raw = np.frombuffer(text, np.uint8)
    space = np.concatenate([[True], (raw == 32) | ((raw >= 9) & (raw <= 13))])
    return np.append(np.flatnonzero(space[:-1] & ~space[1:]), len(text))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts texts into their parts, one text at a time, and hands them on in pieces of a few megabytes."""
    rows, size = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            doc, source, text, parts = (batch.column(c)[i].as_py() for c in ("doc_id", "source", "text", "parts"))
            starts = _word_starts(text)
            for part in parts:
                first, n = part["first_word"], part["n_words"]
                cut = text[starts[first] : starts[first + n]].decode()
                rows.append((part["shard"], part["position"], source, doc, first, cut))
                size += len(cut)
                if size > _CUT_CHARS:
                    yield _part_rows(rows)
                    rows, size = [], 0
    if rows:
        yield _part_rows(rows)


def _part_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f[1]) for c, f in zip(zip(*rows), _PART)], schema=pa.schema(_PART))


_CUT_CHARS = 4 << 20
_PART = [
    ("shard", pa.int32()),
    ("position", pa.int64()),
    ("source", pa.string()),
    ("doc_id", pa.int64()),
    ("first_word", pa.int64()),
    ("text", pa.string()),
]


def mixed_text(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The texts of a mix: shard, position, source, doc_id, first_word and text, one row for each
    document part. A part runs up to the next part's first word, so parts joined in order give the document."""
    parts = mix.groupBy("row").agg(F.collect_list(F.struct("shard", "position", "first_word", "n_words")).alias("parts"))
    texts = docs.select(
        row_key(docs, id_col, text_col, source_col).alias("row"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        F.col(text_col).cast("binary").alias("text"),
    ).dropDuplicates(["row"])
    return texts.join(parts, "row").mapInArrow(
        _cut, "shard int, position long, source string, doc_id long, first_word long, text string"
    )
