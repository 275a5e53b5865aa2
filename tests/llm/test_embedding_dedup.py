import os

import numpy as np
from brute_force import components

from rarewatch.llm.embedding_dedup import near_duplicate_vectors, near_pairs


def expected(rows, cosine=0.98):
    """{id: (links, smallest reachable id)}, comparing all pairs of a label."""
    links, groups = [], {}
    for r in rows:
        v = np.array([np.nan if x is None else x for x in r.embedding], float) if r.embedding is not None else np.zeros(0)
        if r.label is not None and len(v) and np.isfinite(v).all() and v.any():
            groups.setdefault((r.label, len(v)), []).append((r.vec_id, v / np.linalg.norm(v)))
    for members in groups.values():
        ids, x = np.array([i for i, _ in members]), np.stack([v for _, v in members])
        p, q = np.nonzero(np.triu(x @ x.T >= cosine, 1))
        links += list(zip(ids[p].tolist(), ids[q].tolist()))
    found = components([r.vec_id for r in rows], links)
    return {r.vec_id: (sum(r.vec_id in pair for pair in links), found[r.vec_id]) for r in rows}


def check(frame):
    want = expected(frame.collect())
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(frame).collect()} == want
    return sum(n for n, _ in want.values())


def test_same_as_all_pairs(spark, sf001):
    check(spark.read.parquet(os.path.join(sf001, "embeddings.parquet")))


def test_blocks_and_groups(spark, monkeypatch):
    monkeypatch.setattr("rarewatch.llm.embedding_dedup.BLOCK_ROWS", 150)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(40, 8))[rng.integers(0, 40, 1200)] + rng.normal(size=(1200, 8)) * 0.15
    frame = spark.createDataFrame([(i, v.tolist(), int(i % 3 == 0)) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    assert check(frame) > 1000


def test_traversal():
    x = np.random.default_rng(7).normal(size=(900, 3))
    x /= np.linalg.norm(x, axis=1)[:, None]
    p, q = near_pairs(x, x, 0.98, True)
    assert sorted(zip(p, q)) == sorted(zip(*np.nonzero(np.triu(x @ x.T >= 0.98, 1))))


def test_odd_rows(spark):
    one = [1.0, 2.0]
    vectors = [one, [2.0, 4.0], [0.0, 0.0], None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 0.0]]
    rows = [(i, v, 1, 5) for i, v in enumerate(vectors)] + [(20, one, None, 5), (21, one, 2, 5)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links int")
    assert check(frame) == 2
    assert near_duplicate_vectors(frame.limit(0)).collect() == []
