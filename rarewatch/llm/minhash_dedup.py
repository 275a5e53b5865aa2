"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. Documents whose minima over hashed shingles agree
in all five places of one of 25 bands are candidates. Candidates get a signature of 1,024 more
minima, of which only the lowest bit is kept, 128 bytes in all. The count of equal bits of two
signatures, less those that agree by chance, estimates their similarity; pairs that may reach the
threshold are confirmed on their full shingle sets.

Documents with equal sets are merged before the search. Shingles that only one candidate has
bound its similarity to all others from above, exactly. Within a band bucket, every document that
can reach the threshold is first compared with one other, the one with the smallest share of such
shingles: the text that the copies come from, or the nearest to it. What this links is one group
and needs no more comparisons; only documents outside their bucket's main group are compared with
the rest of the bucket, where the bound allows a link. So a large group of copies costs about as
many comparisons as it has members, and no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.config import materialize
from rarewatch.llm.components import connected_components
from rarewatch.llm.text import mixed, row_key, word_hashes

BANDS, ROWS = 25, 5
PLACES = 1024  # of the one-bit signature
_SLACK = 0.08  # of the estimate: five standard errors at a similarity of 0.8
_NO_ID = -(2**63)

_random = np.random.default_rng(20)
_FACTOR = _random.integers(1, 2**63, BANDS * ROWS + PLACES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _random.integers(0, 2**63, BANDS * ROWS + PLACES, np.uint64)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; of all its words together if it has fewer than ``size``."""
    words = word_hashes((text or b"").lower().split())
    length = min(size, len(words))
    if not length:
        return words
    n = len(words) - length + 1
    hashes = np.full(n, length, np.uint64)
    for i in range(length):
        hashes = mixed(hashes ^ words[i : i + n])
    return np.unique(hashes)


def _minima(shingles: np.ndarray, places: slice) -> np.ndarray:
    factor, shift = _FACTOR[places], _SHIFT[places, None]
    lowest = np.full(len(factor), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(lowest, (np.multiply.outer(factor, shingles[i : i + 512]) + shift).min(axis=1), out=lowest)
    return mixed(lowest)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in _minima(shingles, slice(0, BANDS * ROWS)).reshape(BANDS, ROWS).T:
        keys = mixed(keys ^ column)
    return keys.view(np.int64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest bits of ``PLACES`` minima, packed into 64-bit integers."""
    return np.packbits(_minima(shingles, slice(BANDS * ROWS, None)).astype(np.uint8) & 1).view(np.int64)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, size) for text in batch.column("text").to_pylist()]
            places = [mixed(np.arange(len(s), dtype=np.uint64)) for s in sets]
            same = [int(mixed(s + p).sum(dtype=np.uint64).view(np.int64)) for s, p in zip(sets, places)]
            bands = [band_keys(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(len, sets), pa.int64()), pa.array(same, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set", "bands"],
            )

    return run


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [signature(shingle_set(text, size)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits, pa.list_(pa.int64()))], ["id", "bits"])

    return run


def _equal_bits(a: Column, b: Column) -> Column:
    return PLACES - sum(F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(PLACES // 64))


def _own_shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                found = shingle_set(text, size)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), doc)), pa.array(found.view(np.int64))], ["id", "shingle"])

    return run


def _reachable(size: Column, common: Column, other: Column, percent: int) -> Column:
    """Whether a set of ``size``, of which others can share at most ``common``, can be similar
    enough to one with at least ``other`` members."""
    return 100 * common >= percent * (size + F.greatest(other, common) - common)


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets are similar enough."""

    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            out, last, a = [], None, None
            for x, y in zip(left.to_pylist(), right.to_pylist()):
                if a is None or x != last:
                    last, a = x, shingle_set(x, size)
                b = shingle_set(y, size)
                common = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * common >= percent * (len(a) + len(b) - common) > 0)
            yield pa.array(out, pa.bool_())

    check = F.arrow_udf(similar, "boolean")
    a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").filter(check("text_b", "text_a")).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for each row of ``docs``.

    Two documents are linked if at least ``percent`` % of their joint shingles are common.
    ``component_id`` is the smallest id that links lead to; the document with that id is kept.
    Documents without words (or text) have no shingles and no links. Rows that share an id are
    one document with several texts, linked by any of them. Rows without an id can't be named as a
    partner: they have no links and are kept.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).cast("binary").alias("text"))
    sketches = materialize(
        texts.mapInArrow(_sketches(shingle_words), "id long, n_shingles long, set long, bands array<long>"), "sketches"
    )
    linkable = sketches.filter((F.col("n_shingles") > 0) & (F.col("id") != _NO_ID))
    firsts = materialize(linkable.groupBy("set", "n_shingles").agg(F.min("id").alias("first")), "equal-sets")
    single = linkable.join(firsts.withColumn("id", F.col("first")), ["id", "set", "n_shingles"], "left_semi")
    banded = single.select("id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    members = materialize(banded.join(shared.select("bucket"), "bucket", "left_semi"), "buckets")
    candidates = materialize(texts.join(members.select("id").distinct(), "id", "left_semi"), "candidate-texts")
    copies = linkable.join(firsts, ["set", "n_shingles"]).select("id", "first").filter("id <> first")

    own = (
        candidates.mapInArrow(_own_shingles(shingle_words), "id long, shingle long")
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.max("id").alias("last"))
        .filter("id = last")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("own"))
    )
    common = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    bounded = single.select("id", "n_shingles").join(own, "id", "left").select("id", "n_shingles", common.alias("common"))
    able = members.join(bounded.filter(_reachable(F.col("n_shingles"), F.col("common"), F.lit(0), percent)), "id")
    able = materialize(able, "able")
    best = F.struct(-F.col("common") / F.col("n_shingles"), "id")
    centres = able.groupBy("bucket").agg(F.min(best).alias("centre"))
    stars = able.join(centres, "bucket").groupBy("id").agg(F.min("centre")["id"].alias("b")).filter("id <> b")
    links = materialize(_confirmed(stars.withColumnRenamed("id", "a"), candidates, shingle_words, percent), "links")
    groups = connected_components(links)

    grouped = able.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    grouped = materialize(grouped, "bucket-groups")
    sizes = grouped.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.min("n_shingles").alias("smallest"))
    split = sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        F.min("smallest").alias("smallest"),
        F.count(F.lit(1)).alias("groups"),
    )
    bits = candidates.mapInArrow(_signatures(shingle_words), "id long, bits array<long>")
    split = grouped.join(split.filter("groups > 1").drop("groups"), "bucket").join(bits.dropDuplicates(["id"]), "id")
    # The smallest set in the bucket is the easiest partner.
    split = materialize(split.filter(_reachable(F.col("n_shingles"), F.col("common"), F.col("smallest"), percent)), "open-buckets")
    split = split.join(split.groupBy("id").agg(F.collect_set("bucket").alias("buckets")), "id")
    outside = split.filter("component <> main").select(
        "bucket", *[F.col(c).alias(f"{c}_a") for c in ("id", "component", "bits", "n_shingles", "common", "buckets")]
    )
    enough = PLACES * (1 + percent / 100 - _SLACK) / 2  # half of the differing places agree by chance
    most = F.least("common", "common_a")
    pairs = (
        outside.join(split, "bucket")
        .filter((F.col("component") == F.col("main")) | (F.col("component") < F.col("component_a")))
        .filter(F.col("component") != F.col("component_a"))
        .filter(100 * most >= percent * (F.col("n_shingles") + F.col("n_shingles_a") - most))
        .filter(_equal_bits(F.col("bits_a"), F.col("bits")) >= enough)
        .filter(F.array_min(F.array_intersect("buckets", "buckets_a")) == F.col("bucket"))  # once, however many buckets they share
        .select(F.greatest("id", "id_a").alias("a"), F.least("id", "id_a").alias("b"))
        .distinct()
    )
    pairs = materialize(pairs, "open-pairs")
    if not pairs.isEmpty():
        links = links.unionByName(_confirmed(pairs, candidates, shingle_words, percent))
    groups = materialize(connected_components(links.union(copies)), "groups")
    component = F.coalesce("component", "id")
    return sketches.join(groups, "id", "left").select(
        F.when(F.col("id") != _NO_ID, F.col("id")).alias(id_col),
        "n_shingles",
        F.when(component != _NO_ID, component).alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; a row that repeats exactly in id and text stays once."""
    groups = near_duplicates(docs, id_col, text_col, shingle_words, percent)
    kept = materialize(groups.filter("kept").select(F.coalesce(id_col, F.lit(_NO_ID)).alias("_rw_id")).distinct(), "kept")
    keyed = docs.withColumns({"_rw_id": F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)), "_rw_row": row_key(docs, id_col, text_col)})
    return keyed.join(kept, "_rw_id", "left_semi").dropDuplicates(["_rw_id", "_rw_row"]).drop("_rw_id", "_rw_row")
