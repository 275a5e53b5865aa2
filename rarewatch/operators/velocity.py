"""How much a card was used shortly before each of its transactions.

A sliding window per card would send all rows of a busy card to one task. Here the sum over a
window is the difference of two running totals: what the card had spent before the transaction,
less what it had spent before the window began. Both moments are points on the card's time line,
and the running totals are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.operators.ordering import running_totals
from rarewatch.operators.thresholds import cents

WINDOWS = {"10m": 600, "1h": 3_600, "24h": 86_400}  # seconds

# Follows a common table expression ``clean``.
CARD_VELOCITY_SQL = "SELECT txn_id, " + ", ".join(
    f"""count(*) OVER w{name} AS n_{name}, coalesce(sum(amount) OVER w{name}, 0) AS amount_{name}""" for name in WINDOWS
) + " FROM clean WINDOW " + ", ".join(
    f"""w{name} AS (PARTITION BY card_id ORDER BY event_ts
      RANGE BETWEEN INTERVAL {seconds} SECONDS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""
    for name, seconds in WINDOWS.items()
)


def card_velocity(clean: DataFrame, windows: Mapping[str, int] = WINDOWS) -> DataFrame:
    """(txn_id, n_<window>, amount_<window>, ...): the card's transactions before each transaction.

    A window reaches back from the transaction's ``event_ts`` by its number of seconds, that
    moment included; transactions at the same instant don't count. Rows without a card or a time
    have empty windows.
    """
    rows = clean.select("txn_id", "card_id", F.unix_micros("event_ts").alias("at"), cents("amount").alias("cents"))
    instants = rows.dropna(subset=["card_id", "at"]).groupBy("card_id", "at").agg(F.count(F.lit(1)).alias("n"), F.sum("cents").alias("cents"))

    # Bit 0 of ``use`` marks the instant of a transaction, the others the beginnings of its windows.
    back = [0, *(seconds * 1_000_000 for seconds in windows.values())]
    none = F.lit(0).cast("long")
    marks = [
        F.struct((F.col("at") - b).alias("at"), F.lit(1 << i).alias("use"), *[(none if i else F.col(c)).alias(c) for c in ("n", "cents")])
        for i, b in enumerate(back)
    ]
    points = (
        instants.select("card_id", F.inline(F.array(*marks)))
        .groupBy("card_id", "at")
        .agg(F.bit_or("use").alias("use"), F.sum("n").alias("n"), F.sum("cents").alias("cents"))
    )
    totals = running_totals(points, ["card_id"], [F.col("at")], ["n", "cents"])
    before = {"n": F.col("cum_n") - F.col("n"), "cents": F.col("cum_cents") - F.col("cents")}
    uses = [
        F.when(F.col("use").bitwiseAND(F.lit(1 << i)) != 0, F.struct((F.col("at") + b).alias("at"), F.lit(i).alias("mark")))
        for i, b in enumerate(back)
    ]
    found = totals.select("card_id", *[v.alias(c) for c, v in before.items()], F.inline(F.array_compact(F.array(*uses))))
    at_mark = {(c, i): F.max(F.when(F.col("mark") == i, F.col(c))) for c in before for i in range(len(back))}
    sums = found.groupBy("card_id", "at").agg(
        *[(at_mark[c, 0] - at_mark[c, i]).alias(f"{c}_{name}") for i, name in enumerate(windows, 1) for c in before]
    )
    zero = F.lit(0).cast("long")
    return rows.join(sums, ["card_id", "at"], "left").select(
        "txn_id",
        *[
            column
            for name in windows
            for column in (
                F.coalesce(f"n_{name}", zero).alias(f"n_{name}"),
                (F.coalesce(f"cents_{name}", zero) / 100).alias(f"amount_{name}"),
            )
        ],
    )
