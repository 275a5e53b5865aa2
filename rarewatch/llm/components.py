"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.config import materialize


def _follow(pointers: DataFrame) -> DataFrame:
    """Let every node point to the end of its chain of pointers."""
    while True:
        ahead = pointers.select(F.col("id").alias("to"), F.col("to").alias("further"))
        pointers = materialize(
            pointers.select("id", "to")
            .join(ahead, "to", "left")
            .select("id", F.coalesce("further", "to").alias("to"), F.col("further").isNotNull().alias("moved")),
            "pointers",
        )
        if pointers.filter("moved").isEmpty():
            return pointers.select("id", "to")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node that can reach a smaller one; component is the smallest.
    Nodes that are missing from the result are their own component.

    ``links`` has two columns of ids. In each round, every node points to its smallest smaller
    neighbour, chains of pointers are followed to their end, and the links are carried over to
    the ends. Rounds grow with the logarithm of the graph; links never pass through the driver.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialize(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high > low").distinct(), "links")
    labels = None
    while not links.isEmpty():
        pointers = _follow(materialize(links.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("to")), "pointers"))
        if labels is None:
            labels = pointers
        else:
            moved = pointers.select(F.col("id").alias("to"), F.col("to").alias("further"))
            labels = labels.join(moved, "to", "left").select("id", F.coalesce("further", "to").alias("to")).unionByName(pointers)
            labels = materialize(labels, "labels")
        ends = [pointers.select(F.col("id").alias(side), F.col("to").alias(f"{side}_end")) for side in ("high", "low")]
        at = {side: F.coalesce(f"{side}_end", side) for side in ("high", "low")}
        carried = links.join(ends[0], "high", "left").select("low", at["high"].alias("high"))
        carried = carried.join(ends[1], "low", "left").select("high", at["low"].alias("low"))
        links = materialize(
            carried.filter("high <> low").select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct(),
            "links",
        )
    if labels is None:
        labels = links.select(F.col("high").alias("id"), F.col("low").alias("to"))
    return labels.select("id", F.col("to").alias("component"))
