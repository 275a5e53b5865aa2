"""Removal of lines that many documents share.

A line's key is the line without ASCII white space at its ends, ASCII letters in
lower case. Keys that are long enough and found in enough documents lose their
lines everywhere but in the document with the largest id.

The keys to drop are held in a sharded minimal perfect hash: every shard maps its
keys to 0 … n-1, the positions of compact arrays with the key's fingerprint, its
document count and the last document that holds it. Lines travel to their shard
as 16-byte hashes and probe the arrays while they stream by, so no task holds more
than one shard. Keys so frequent that they would overload a shard (more than one
in 1,024 of all lines, hence fewer than 1,024 keys) form one shard of their own,
which every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.config import materialize, num_slices
from rarewatch.llm.text import let, mixed, row_key

_KEYS_PER_SHARD = 1 << 17
_HEAVY_SHARE = 1 / 1024
_LINES = "doc long, row long, pos int, first int, hi long, lo long"
_INDEX = "shard int, slots binary, sizes binary, marks binary, counts binary, owners binary"


class PerfectHash:
    """A minimal perfect hash in levels: at each level, keys alone in their slot
    keep it and the others go on to the next; a key's index is the rank of its slot."""

    def __init__(self, taken: np.ndarray, sizes: np.ndarray):
        self.taken, self.sizes = taken, sizes
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.rank = np.cumsum(taken) - 1

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(level * 0x632BE5AB + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """``keys``: distinct unsigned 64-bit integers."""
        parts, sizes = [], []
        while len(keys):
            size = max(16, len(keys) * 2)
            slot = cls._slot(keys, len(sizes), size)
            alone = np.bincount(slot, minlength=size) == 1
            parts.append(alone)
            sizes.append(size)
            keys = keys[~alone[slot]]
        return cls(np.concatenate(parts) if parts else np.zeros(0, bool), np.array(sizes, np.int64))

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key; -1 or any position for a key that was not built in."""
        found, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = self._slot(keys[open_], level, int(size)) + self.starts[level]
            hit = self.taken[at]
            found[open_[hit]] = self.rank[at[hit]]
            open_ = open_[~hit]
        return found


class LineIndex:
    """One shard: a perfect hash over line hashes and the arrays that it indexes."""

    def __init__(self, slots: bytes, sizes: bytes, marks: bytes, counts: bytes, owners: bytes):
        sizes_ = np.frombuffer(sizes, np.int64)
        taken = np.unpackbits(np.frombuffer(slots, np.uint8), count=int(sizes_.sum())).astype(bool)
        self.hash = PerfectHash(taken, sizes_)
        self.marks = np.frombuffer(marks, np.int64)
        self.counts = np.frombuffer(counts, np.int64)
        self.owners = np.frombuffer(owners, np.int64)

    @staticmethod
    def pack(keys: pd.DataFrame) -> tuple[bytes, ...]:
        hi = keys["hi"].to_numpy(np.int64)
        made = PerfectHash.build(hi.view(np.uint64))
        order = np.empty(len(hi), np.int64)
        order[made.index(hi.view(np.uint64))] = np.arange(len(hi))
        arrays = [keys[c].to_numpy(np.int64)[order].tobytes() for c in ("lo", "n_docs", "owner")]
        return (np.packbits(made.taken).tobytes(), made.sizes.tobytes(), *arrays)

    def drops(self, hi: np.ndarray, lo: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Which lines are known here and belong to another document than the owner."""
        if not len(self.marks):
            return np.zeros(len(hi), bool)
        at = self.hash.index(hi.view(np.uint64))
        return (at >= 0) & (self.marks[at] == lo) & (self.owners[at] != doc)


def _line_hashes(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, row, pos, first, hashes = [], [], [], [], []
            for d, r, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                seen = set()
                for i, line in enumerate((text or b"").lower().split(b"\n")):
                    if len(line) < min_chars:
                        continue
                    line = line.strip()
                    if len(line) < min_chars or not line.isascii() and len(line.decode()) < min_chars:
                        continue
                    h = xxhash.xxh3_128_digest(line)
                    doc.append(d)
                    row.append(r)
                    pos.append(i)
                    first.append(h not in seen)
                    seen.add(h)
                    hashes.append(h)
            pair = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(row, pa.int64()), pa.array(pos, pa.int32()),
                 pa.array(np.array(first, np.int32)), pa.array(pair[:, 0].copy()), pa.array(pair[:, 1].copy())],
                names=["doc", "row", "pos", "first", "hi", "lo"],
            )

    return run


def _build_shard(keys: pd.DataFrame) -> pd.DataFrame:
    # Two keys may agree in the first half of their hashes; the index takes one of them, the rest go unmerged.
    keys = keys.sort_values(["hi", "lo"]).drop_duplicates("hi")
    return pd.DataFrame([(int(keys["shard"].iloc[0]), *LineIndex.pack(keys))], columns=[c.split()[0] for c in _INDEX.split(", ")])


def _probe(heavy: tuple[bytes, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heavy_index, shard, index = LineIndex(*heavy), None, None
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            is_index = batch.column("slots").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(shards) != 0) + 1
            starts = np.unique(np.concatenate([[0], cuts, np.flatnonzero(is_index), np.flatnonzero(is_index) + 1]))
            starts = starts[starts < len(shards)]
            doc, hi, lo = (batch.column(c).fill_null(0).to_numpy() for c in ("doc", "hi", "lo"))
            drop = heavy_index.drops(hi, lo, doc) & ~is_index
            for a, b in zip(starts, [*starts[1:], len(shards)]):
                if is_index[a]:
                    shard = shards[a]
                    index = LineIndex(*(batch.column(c)[int(a)].as_py() for c in ("slots", "sizes", "marks", "counts", "owners")))
                elif shards[a] == shard:
                    drop[a:b] |= index.drops(hi[a:b], lo[a:b], doc[a:b])
            yield batch.select(["doc", "row", "pos"]).filter(pa.array(drop))

    return run


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """``docs`` with shared lines taken out of the text, plus ``n_lines`` (before) and ``n_dropped``.

    Every row counts as one document; lines stay in all rows with the largest id that
    holds them. A null text stays null and counts as one empty line, a null id ranks
    lowest. Rows equal in id and text get equal results. Other columns pass through;
    ones named ``n_lines`` or ``n_dropped`` are replaced.
    """
    spark = docs.sparkSession
    key = row_key(docs, id_col, text_col)
    lowest = F.lit(-(2**63)).cast("long")
    lines = docs.select(
        F.coalesce(F.col(id_col).cast("long"), lowest).alias("doc"), key.alias("row"), F.col(text_col).cast("binary")
    ).mapInArrow(_line_hashes(min_chars), _LINES)
    counted = lines.groupBy("hi", "lo").agg(
        F.sum("first").alias("n_docs"), F.count(F.lit(1)).alias("n"), F.max("doc").alias("owner")
    )
    counted = materialize(counted.filter(F.col("n_docs") >= min_docs), "shared-lines")
    total = docs.select(F.sum(F.length(text_col))).first()[0] or 0
    heavy_rows = max(total / min_chars * _HEAVY_SHARE, 1)  # no text has more lines of min_chars
    n_keys = counted.count()
    frequent = counted.filter(F.col("n") > heavy_rows).toPandas().drop_duplicates("hi")
    heavy = LineIndex.pack(frequent)
    n_shards = max(8 * num_slices(spark), -(-n_keys // _KEYS_PER_SHARD))
    shard = F.pmod("hi", F.lit(n_shards)).cast("int").alias("shard")
    index = counted.filter(F.col("n") <= heavy_rows).select(shard, "*").groupBy("shard").applyInPandas(_build_shard, _INDEX)
    # Every task can tell frequent lines, so these are spread evenly.
    spread = F.when(F.col("hi").isin(frequent["hi"].tolist()), F.pmod("row", F.lit(n_shards)).cast("int")).otherwise(shard)
    routed = index.unionByName(lines.select(spread.alias("shard"), "doc", "row", "pos", "hi", "lo"), allowMissingColumns=True)
    dropped = (
        routed.repartition(num_slices(spark), "shard")
        .sortWithinPartitions("shard", F.col("slots").isNull())
        .mapInArrow(_probe(heavy), "doc long, row long, pos int")
        .groupBy("row", "doc")
        .agg(F.collect_set("pos").alias("_rw_drop"))
        .select(F.col("row").alias("_rw_row"), F.col("doc").alias("_rw_doc"), "_rw_drop")
    )
    text = F.col(text_col)
    kept = let(
        F.split(text, "\n"),
        lambda all_: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(all_) - 1), F.col("_rw_drop")), lambda i: F.get(all_, i)), "\n"
        ),
    )
    keyed = docs.withColumns({"_rw_row": key, "_rw_doc": F.coalesce(F.col(id_col).cast("long"), lowest)})
    return (
        keyed.join(dropped, ["_rw_row", "_rw_doc"], "left")
        .withColumns(
            {
                "n_lines": F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1, F.lit(1)).cast("long"),
                "n_dropped": F.coalesce(F.size("_rw_drop"), F.lit(0)).cast("long"),
                text_col: F.when(F.col("_rw_drop").isNull(), text).otherwise(kept),
            }
        )
        .drop("_rw_row", "_rw_doc", "_rw_drop")
    )
