"""Column expressions shared by many operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as decimals so totals do not depend on summation order.
MONEY = "decimal(18,2)"


def portable_hash(id_col: Column | str, tag: str) -> Column:
    """h(id, tag): the integer of the first 12 hex digits of md5("<id>:<tag>").

    The same value is easy to compute in any engine, so splits and samples
    can be reproduced outside Spark. Dividing by 2**48 gives a uniform draw.
    """
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    text = F.concat(col.cast("string"), F.lit(f":{tag}"))
    return F.conv(F.substring(F.md5(text), 1, 12), 16, 10).cast("bigint")


def uniform_draw(id_col: Column | str, tag: str) -> Column:
    """A reproducible uniform draw in [0, 1) from the portable hash."""
    return portable_hash(id_col, tag).cast("double") / F.lit(float(2**48))


def money(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def is_missing(col: str, numeric: bool) -> Column:
    c = F.col(col)
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def label_as_int(col: str = "class") -> Column:
    """The fraud label as an integer, failing the job on any value outside {0, 1}
    (nulls pass through; cleaning decides what to do with them)."""
    c = F.col(col)
    bad = c.isNotNull() & ~c.cast("int").isin(0, 1)
    return F.when(bad, F.raise_error(F.concat(F.lit(f"{col} must be 0 or 1, got "), c.cast("string")))).otherwise(
        c.cast("int")
    )
