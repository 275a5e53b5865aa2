"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six ASCII white-space characters; bytes.split() and bytes.strip() use the same set.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space (0 for null)."""
    flat = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", " "))
    return F.when(flat == "", F.lit(0)).otherwise(F.length(flat) - F.length(F.replace(flat, F.lit(" "))) + 1).cast("long")


def row_key(df: DataFrame, *columns: str) -> Column:
    """A 64-bit key of a row's content, to find the row again after a shuffle.
    Rows that are equal in ``columns`` share it, and so share the operator's result."""
    return F.xxhash64(*[df[c] for c in columns])


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (multiply, shift, xor)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
