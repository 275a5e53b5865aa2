"""Search for benchmark questions and answers inside documents.

Benchmark items and documents are normalised to words of ASCII letters (lower
case), digits and all other non-ASCII characters. Every run of ``window`` words of
an item is a pattern of one Aho-Corasick automaton over word numbers, which scans
each document once and finds all overlapping occurrences. Hits are mapped back to
character offsets of the original text.

The automaton is built in every Python worker from a broadcast list of at most
``patterns_per_pass`` patterns. A larger benchmark takes several passes, each with
its own list, so memory stays bounded and nothing is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.config import materialize

_KEEP = set(range(0x30, 0x3A)) | set(range(0x61, 0x7B)) | set(range(0x80, 0x100))
_NORMAL = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in _KEEP else 0x20 for b in range(256))
_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("passages", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64())]))),
    ]
)
_FOUND_SQL = (
    "struct<n_words: bigint, items: array<string>, "
    "passages: array<struct<start: bigint, end: bigint, first_word: bigint, last_word: bigint>>>"
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_NORMAL).split()


def _windows(text: bytes | None, window: int) -> set[tuple[bytes, ...]]:
    words = words_of(text)
    return {tuple(words[i : i + window]) for i in range(max(1, len(words) - window + 1))} - {()}


def _passes(benchmark: DataFrame, item_col: str, text_col: str, window: int, limit: int) -> Iterator[dict]:
    """The benchmark's patterns, at most ``limit`` at a time (plus those of one item)."""
    patterns: dict[tuple[bytes, ...], set[str]] = {}
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), F.col(text_col).cast("binary"))
    for item, text in items.toLocalIterator():
        for pattern in _windows(None if text is None else bytes(text), window):
            patterns.setdefault(pattern, set()).add(item)
        if len(patterns) >= limit:
            yield patterns
            patterns = {}
    yield patterns


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def _passages(text: bytes, runs: list[tuple[int, int]]) -> list[dict]:
    """Word runs with their offsets in the original text, in code points, end exclusive."""
    spans = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_NORMAL))]
    starts_char = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    at = np.concatenate([[0], np.cumsum(starts_char)])
    return [{"start": int(at[spans[a][0]]), "end": int(at[spans[b][1]]), "first_word": a, "last_word": b} for a, b in runs]


def _scan(patterns):
    """A function over Arrow batches of (text, earlier findings) for the broadcast patterns."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        number: dict[bytes, int] = {}
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        automaton.add_word((2**32 - 1,), (1, ()))  # no word has this number; an automaton can't be empty
        for pattern, items in patterns.value.items():
            automaton.add_word(tuple(number.setdefault(w, len(number) + 1) for w in pattern), (len(pattern), items))
        automaton.make_automaton()
        for texts, before in batches:
            out = []
            for text, old in zip(texts.to_pylist(), before.to_pylist()):
                words = words_of(text)
                items, runs = set(old["items"]) if old else set(), []
                for end, (length, found) in automaton.iter(tuple(map(number.get, words, repeat(0)))) if words else ():
                    items.update(found)
                    runs.append((end - length + 1, end))
                if old:
                    runs += [(p["first_word"], p["last_word"]) for p in old["passages"]]
                out.append({"n_words": len(words), "items": sorted(items), "passages": _passages(text, _merged(runs)) if runs else []})
            yield pa.array(out, _FOUND)

    return run


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    one_in: int = 20,
    patterns_per_pass: int = 200_000,
) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit``, ``items`` (ids as sorted strings), ``passages``
    (character offsets and word numbers) and ``contaminated``: some word is hit, and at
    least one in ``one_in`` of them is.

    An item with fewer than ``window`` words is one pattern; one without words is never
    found. A null text has no words. Repeated items count by their id. With an empty
    benchmark nothing is hit. Columns of ``docs`` with the names above are replaced.
    """
    spark = docs.sparkSession
    found = docs.withColumn("_rw_found", F.lit(None).cast(_FOUND_SQL))
    for i, patterns in enumerate(_passes(benchmark, item_col, item_text_col, window, patterns_per_pass)):
        if i:
            found = materialize(found, "benchmark-pass")
        scan = F.arrow_udf(_scan(spark.sparkContext.broadcast(patterns)), _FOUND_SQL)
        found = found.withColumn("_rw_found", scan(F.col(text_col).cast("binary"), F.col("_rw_found")))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last_word"] - p["first_word"] + 1)
    return (
        found.withColumns({c: F.col(f"_rw_found.{c}") for c in ("n_words", "items", "passages")})
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
        .drop("_rw_found")
    )

