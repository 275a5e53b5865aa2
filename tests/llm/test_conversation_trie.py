import random
from collections import defaultdict

import pytest
from brute_force import sha

from rarewatch.llm import conversation_trie as module
from rarewatch.llm.conversation_trie import conversation_trie


def expected(conversations):
    """The nodes of {id: [(role, text), …]}, each computed from all prefixes below it."""
    members = defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        childless = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = sha(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)))
        children = sum(len(m) == len(node) + 1 for m in below)
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), children, len(childless), saved, ends))
    return sorted(out)


def rows_of(conversations):
    return [(c, i, r, t) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]


SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("block", [1, 3, 8])
def test_equals_all_prefixes(spark, block, monkeypatch):
    monkeypatch.setattr(module, "_IDS_A_PIECE", 7)
    draw = random.Random(block)
    conversations = {}
    for c in range(150):
        start = conversations[draw.randrange(c)] if c and draw.random() < 0.8 else []
        more = [("user", draw.choice("aäb") * draw.randint(0, 3)) for _ in range(draw.choice([0, 0, 1, 2, 9]))]
        conversations[c] = start[: draw.randint(0, len(start) + 2)] + more
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA)
    assert sorted(map(tuple, conversation_trie(turns, ids, block_turns=block).collect())) == expected(conversations)


def test_odd_turns_and_empty_tables(spark):
    rows = [(2, None, None, "first", 0), (2, 5, "user", None, 0), (2, 5, "user", None, 0), (1, 0, "", "first", 0), (1, 1, "user", "", 1)]
    turns = spark.createDataFrame(rows, SCHEMA + ", depth long")
    conversations = {1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", ""), ("user", "")]}
    assert sorted(map(tuple, conversation_trie(turns).collect())) == expected(conversations)
    assert conversation_trie(turns.limit(0)).collect() == []
    alone = conversation_trie(turns.limit(0), spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert list(map(tuple, alone)) == expected({3: [], 4: []})


def test_a_long_conversation_and_its_copy(spark):
    long = [("user", f"turn {i % 7}") for i in range(9000)]
    turns = spark.createDataFrame(rows_of({1: long, 2: long, 3: long[:8500] + [("user", "x")]}), SCHEMA)
    found = {(r.conv_id, r.depth): r for r in conversation_trie(turns).collect()}
    assert len(found) == 9002 and found[3, 8501].parent_conv_id == 1
    assert found[1, 8500].n_convs == 3 and found[1, 8500].n_children == 2 and found[1, 1].n_leaves == 2
    assert found[1, 0].saved_tokens == 6 * (2 * 8500 + 500) and found[1, 8999].saved_tokens == 12
