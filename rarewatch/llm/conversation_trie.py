"""The prefix trie of conversations, by fixed-length block hashing.

Conversations are cut into blocks of eight turns and grouped by the digests of their successive
blocks. Where all of a group go on with the same block, one of them stands for all inside it. Only
in blocks where siblings diverge are prefixes compared turn by turn.

A prefix is known by the exclusive or of hashes of (depth, role, text), 128 bits in all, so that
prefixes of long conversations are put together from those of their parts. Sums over subtrees need
no walk through the tree: every node belongs to its smallest conversation, so a subtree's total is
the sum of what its conversations own, less what its first one owns further up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.config import materialize
from rarewatch.operators.ordering import rank_within, running_totals

_NODE = ["depth", "x", "y"]
_GROUP = ["block", "from_x", "from_y"]
_IDS_A_PIECE = 1 << 16


def _xor(name: str, window: Window | None = None) -> Column:
    return F.coalesce(F.bit_xor(name).over(window) if window else F.bit_xor(name), F.lit(0))


def _join_sized(rows: DataFrame, table: DataFrame, keys: list[str], size: str) -> DataFrame:
    """An inner join with a table that has one row a key and says how many rows match it. Keys of more
    than a thousandth of the rows, so a thousand at most, are broadcast; no task gets all rows of one."""
    limit = rows.count() // 1000
    large = F.broadcast(table.filter(F.col(size) > limit))
    rest = rows.join(large.select(*keys), keys, "left_anti")
    return rows.join(large, keys).unionByName(rest.join(table.filter(F.col(size) <= limit), keys))


def _hashed_turns(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, depth, x, y, bytes): turns numbered from 1, their hashes and the size of their texts."""
    said = [F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))]
    rows = turns.select(
        F.col(conv).alias("conv"),
        F.col(turn).alias("turn"),
        F.xxhash64(*said).alias("a"),
        F.xxhash64(F.lit(1), *said[::-1]).alias("b"),
        F.octet_length(said[1]).cast("long").alias("bytes"),
    )
    ranked = rank_within(rows, ["conv"], [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], "depth")
    return ranked.select("conv", "depth", F.xxhash64("depth", "a", "b").alias("x"), F.xxhash64("b", "depth", "a").alias("y"), "bytes")


def _blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """(conv, block, x, y, from_x, from_y): digests of each block and of all turns before it."""
    block = F.floor((F.col("depth") - 1) / block_turns).alias("block")
    blocks = turns.groupBy("conv", block).agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    # Spans of a thousand blocks are added up first, so that no task reads all of a long conversation.
    blocks = blocks.withColumn("span", F.floor(F.col("block") / 1000))
    earlier = Window.partitionBy("conv").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv", "span").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    spans = blocks.groupBy("conv", "span").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    spans = spans.select("conv", "span", _xor("x", earlier).alias("span_x"), _xor("y", earlier).alias("span_y"))
    return blocks.join(spans, ["conv", "span"]).select(
        "conv",
        "block",
        "x",
        "y",
        F.col("span_x").bitwiseXOR(_xor("x", within)).alias("from_x"),
        F.col("span_y").bitwiseXOR(_xor("y", within)).alias("from_y"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which follow one another."""
    node = digest = None
    for batch in batches:
        out = []
        for *key, text in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "text"))):
            if key == node:
                digest.update(b"," + text.encode())
                continue
            if node:
                out.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(text.encode())
        yield _digest_rows(out)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [*_NODE, "ends_sha256"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def _ends(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(depth, x, y, ends_sha256) of the nodes at which conversations end."""
    ends = turns.groupBy("conv").agg(F.max("depth").alias("depth"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    ends = ids.join(ends, "conv", "left").select("conv", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _NODE])
    placed = rank_within(ends, _NODE, [F.col("conv")], "place").withColumn("piece", F.floor(F.col("place") / _IDS_A_PIECE))
    pieces = placed.groupBy(*_NODE, "piece").agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("text"))
    in_order = pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "piece")
    return in_order.mapInArrow(_digests, "depth long, x long, y long, ends_sha256 string")


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    block_turns: int = 8,
) -> DataFrame:
    """One row for each distinct sequence of a conversation's first turns, from the empty one.

    Columns: ``conv_id``, the smallest conversation that starts so, and ``depth`` name the node;
    ``parent_conv_id`` and depth - 1 its parent (null at the root); ``n_convs`` and ``n_children``;
    ``n_leaves``, childless nodes in its subtree, itself included; ``saved_tokens``, the bytes of text
    that the subtree's nodes would repeat if each conversation were stored on its own; and
    ``ends_sha256``, the digest of the comma-joined ids of conversations that end at the node.

    ``conversations`` may name all conversations, to count those without turns. Turns are ordered by
    number, null first; those with equal numbers by a hash. Null roles and texts are empty, and
    repeated rows are turns of their own. Conversation ids must not be null. Without conversations
    the result is empty. Other columns are not read.
    """
    turns = materialize(_hashed_turns(turns, conv_col, turn_col, role_col, text_col), "trie-turns")
    ids = turns.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.select(conv_col))
    ids = materialize(ids.distinct(), "trie-conversations")
    blocks = materialize(_blocks(turns, block_turns), "trie-blocks")
    alike = (F.min("x") == F.max("x")) & (F.min("y") == F.max("y"))
    groups = blocks.groupBy(*_GROUP).agg(F.count("*").alias("n"), F.min("conv").alias("conv"), alike.alias("alike"))
    groups = materialize(groups, "trie-groups")

    # One conversation stands for a group that stays together in a block, each for itself where it divides.
    alone = _join_sized(blocks.select("conv", *_GROUP), groups.filter("not alike").select(*_GROUP, "n"), _GROUP, "n")
    compared = groups.filter("alike").drop("alike").unionByName(alone.withColumn("n", F.lit(1).cast("long")))
    so_far = Window.partitionBy("conv", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    steps = (
        turns.withColumn("block", F.floor((F.col("depth") - 1) / block_turns))
        .join(compared, ["conv", "block"])
        .withColumns({p: F.col(f"from_{p[-1]}").bitwiseXOR(_xor(p[-1], so_far)) for p in ("to_x", "to_y")})
        .withColumns({f"parent_{p}": F.col(f"to_{p}").bitwiseXOR(F.col(p)) for p in "xy"})
        .select("conv", *_GROUP, "n", "depth", "bytes", F.col("to_x").alias("x"), F.col("to_y").alias("y"), "parent_x", "parent_y")
    )
    steps = materialize(steps, "trie-steps")
    nodes = steps.groupBy(*_NODE).agg(
        F.sum("n").alias("n_convs"), F.min("conv").alias("conv"), *[F.max(c).alias(c) for c in ("bytes", "parent_x", "parent_y")]
    )
    parent = [(F.col("depth") - 1).alias("depth"), F.col("parent_x").alias("x"), F.col("parent_y").alias("y")]
    nodes = materialize(nodes, "trie-nodes")
    nodes = nodes.join(nodes.groupBy(*parent).agg(F.count("*").alias("n_children")), _NODE, "left").fillna(0, ["n_children"])
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes"))
    nodes = materialize(running_totals(nodes, ["conv"], [F.col("depth")], ["saved"], "upto_"), "trie-owned")

    # What each conversation owns, added up over the conversations of every node.
    owned = nodes.groupBy("conv").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    owned = materialize(owned, "trie-owners")
    sums = [F.sum("saved").alias("below"), F.sum("leaves").alias("n_leaves")]
    shared = blocks.select("conv", *_GROUP).join(owned, "conv").groupBy(*_GROUP).agg(*sums)
    together = steps.join(groups.filter("alike").select(*_GROUP), _GROUP).join(shared, _GROUP).select(*_NODE, "below", "n_leaves")
    divided = groups.filter("not alike").select(*_GROUP, (F.col("n") * block_turns).alias("rows"))
    apart = _join_sized(steps, divided, _GROUP, "rows").join(owned, "conv").groupBy(*_NODE).agg(*sums)
    below = together.unionByName(apart)

    totals = nodes.agg(
        F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"), F.count_if(F.col("depth") == 1).alias("top")
    ).first()
    root = ids.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    zero = F.lit(0).cast("long")
    root = root.select(
        *[zero.alias(c) for c in _NODE],
        "conv",
        "n_convs",
        F.lit(totals["top"]).alias("n_children"),
        F.lit(max(totals["leaves"], 1)).cast("long").alias("n_leaves"),
        F.lit(totals["saved"] or 0).cast("long").alias("saved_tokens"),
    )
    parents = nodes.select(*_NODE, "conv", "n_children").unionByName(root.select(*_NODE, "conv", "n_children"))
    parents = parents.filter("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"),
        F.col("x").alias("parent_x"),
        F.col("y").alias("parent_y"),
        F.col("conv").alias("parent_conv_id"),
        F.col("n_children").alias("siblings"),
    )
    inner = _join_sized(nodes, parents, ["depth", "parent_x", "parent_y"], "siblings").join(below, _NODE)
    saved = F.col("below") - F.col("upto_saved") + F.col("saved")
    columns = [*_NODE, "conv", "n_convs", "n_children", "n_leaves", "saved_tokens", "parent_conv_id"]
    found = inner.withColumn("saved_tokens", saved).select(*columns)
    found = found.unionByName(root.withColumn("parent_conv_id", F.lit(None).cast(ids.schema["conv"].dataType)).select(*columns))
    return found.join(_ends(turns, ids), _NODE, "left").select(
        F.col("conv").alias("conv_id"),
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
