"""Draws the documents that look most like a target corpus (importance resampling).

Texts are counted as hashed runs of words, in an array of ``buckets`` numbers. A bucket's gain is
the log ratio of its share in the target and in the documents; a document weighs the sum of its
gains. Random (Gumbel) noise keyed by id is added, so that taking the highest scores is a draw
without replacement in proportion to weight. The last score drawn is found by quickselect over the
whole table: random pivot keys, exact counts of what lies below, at and above each, and again
between the two pivots around the wanted place. Only drawn documents are then sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.config import materialize
from rarewatch.operators.ordering import rank_within

# A-Z become a-z; all other bytes below 0x80 but digits and a-z end a word.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_PIECE = 1 << 20
_PIVOTS = 15


def _runs(text: bytes, longest: int) -> Iterator[list[bytes]]:
    """Lists of word runs, first those of one word, for a megabyte of text at a time."""
    clean, start, before = text.translate(_WORDS), 0, []
    while start < len(clean):
        end = clean.find(b" ", start + _PIECE)
        end = len(clean) if end < 0 else end
        words = clean[start:end].split()
        yield words
        for n in range(2, longest + 1):
            joined = before[-(n - 1) :] + words
            yield [b" ".join(joined[i : i + n]) for i in range(len(joined) - n + 1)]
        before = (before + words)[-longest:]
        start = end


def _buckets(runs: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found, size = np.zeros(buckets, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                for runs in _runs(text.as_py() or b"", longest):
                    found.append(_buckets(runs, buckets))
                    size += len(runs)
                if size > _PIECE:
                    total += np.bincount(np.concatenate(found), minlength=buckets)
                    found, size = [], 0
        if found:
            total += np.bincount(np.concatenate(found), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counted = texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the documents."""
    n, size, target_size = len(counts), float(counts.sum() + len(counts)), float(target.sum() + len(counts))
    ratio = [(t + 1.0) * size / ((s + 1.0) * target_size) for s, t in zip(counts.tolist(), target.tolist())]
    return np.fromiter((math.floor(1000 * math.log(r)) for r in ratio), np.int64, n)


def _scores(gains: np.ndarray, longest: int, seed: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                n_words = n_features = weight = 0
                for i, runs in enumerate(_runs(text.as_py() or b"", longest)):
                    n_words += len(runs) if i % longest == 0 else 0
                    n_features += len(runs)
                    weight += int(gains[_buckets(runs, len(gains))].sum())
                h = int(hashlib.sha256(f"{seed}:{key or ''}".encode()).hexdigest()[:8], 16)
                noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
                rows.append((n_words, n_features, weight, weight + noise))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "n_features", "weight", "score"])

    return score


def _at(key: tuple, df: DataFrame) -> Column:
    """A key's value as a literal of the key column's type."""
    fields = df.schema["key"].dataType.fields
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(key, fields)])


def kth_key(rows: DataFrame, k: int) -> Column:
    """The k-th smallest value (from 1) of the column ``key``, a struct, among at least k rows.

    Each turn takes up to 15 random keys as pivots and counts the rows before, at and after each in
    one pass. Rows between the two pivots around place k go on to the next turn."""
    turn = 0
    while True:
        order = F.xxhash64("key", F.lit(turn))
        pivots = rows.orderBy(order).limit(_PIVOTS).select("key").distinct().orderBy("key").collect()
        pivots = [_at(p["key"], rows) for p in pivots]
        passed = sum((p < F.col("key")).cast("int") for p in pivots)
        equal = sum((p == F.col("key")).cast("int") for p in pivots)
        # Place 2i holds the rows between pivots i-1 and i, place 2i+1 those equal to pivot i.
        counts = dict(rows.groupBy((2 * passed + equal).alias("place")).count().collect())
        for place in sorted(counts):
            if k <= counts[place]:
                break
            k -= counts[place]
        if place % 2:
            return pivots[place // 2]
        if place:
            rows = rows.filter(F.col("key") > pivots[place // 2 - 1])
        if place // 2 < len(pivots):
            rows = rows.filter(F.col("key") < pivots[place // 2])
        turn += 1


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    buckets: int = 10_000,
    longest_run: int = 1,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """(id, n_features, weight, score, rank) of every document; rank is null unless it is drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded down. Null and
    empty texts have no words and weigh 0. Ties go to the smaller id, null first. Repeated rows count,
    and are drawn, as documents of their own. Without documents the result is empty; without target
    texts, gains favour rare words. Other columns of ``docs`` are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, longest_run), bucket_counts(target, target_text_col, buckets, longest_run))
    ids = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast("string").alias("name"), F.col(text_col).cast("binary").alias("text"))
    id_type = ids.schema["id"].dataType.simpleString()
    scored = ids.mapInArrow(_scores(gains, longest_run, seed), f"id {id_type}, n_words long, n_features long, weight long, score long")
    key = F.struct((-F.col("score")).alias("falling"), F.col("id"))
    scored = materialize(scored.withColumn("key", key), "resampling-scores")
    long_enough = F.col("n_words") >= min_words
    k = scored.filter(long_enough).count() * percent // 100
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    if k == 0:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = long_enough & (F.col("key") <= kth_key(scored.filter(long_enough).select("key"), k))
    ranked = rank_within(scored.filter(drawn), [], [F.col("key")], "rank")
    # Rows that are equal in score and id can share the last place: the first of them get it.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return ranked.select(*columns, "rank").unionByName(scored.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
