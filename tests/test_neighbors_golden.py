"""Neighbour search and samplers on fourteen points on a line."""

import functools
import random

import numpy as np

from rarewatch.operators import neighbors, rebalancing
from rarewatch.operators.neighbors import as_points, knn

MINORITY = {1: 0.0, 2: 1.0, 3: 2.5, 4: 4.5, 5: 7.0, 6: 20.0}
MAJORITY = {7: 7.5, 8: 9.25, 9: 12.0, 10: 16.0, 11: 19.0, 12: 22.0, 13: 26.0, 14: 31.0}


def _rows(spark):
    data = [(i, x, 1) for i, x in MINORITY.items()] + [(i, x, 0) for i, x in MAJORITY.items()]
    return spark.createDataFrame(data, "txn_id long, x1 double, class int")


def test_knn_within_minority(spark):
    rows = _rows(spark)
    pts = as_points(rows.filter("class = 1"), ["x1"])
    nn = knn(pts, pts, 3).collect()
    got = {}
    for r in nn:
        got.setdefault(r["qid"], {})[r["rank"]] = r["nid"]
    assert got[1] == {1: 2, 2: 3, 3: 4}
    assert got[3] == {1: 2, 2: 4, 3: 1}
    assert got[6] == {1: 5, 2: 4, 3: 3}


def test_majority_share_and_border(spark):
    rows = _rows(spark)
    m = {r["txn_id"]: r["m"] for r in rebalancing.majority_share(rows, ["x1"], 3).collect()}
    assert m == {1: 0, 2: 0, 3: 0, 4: 1, 5: 2, 6: 3}


def test_tomek_links(spark):
    rows = _rows(spark)
    removed = {r["txn_id"] for r in rebalancing.tomek_removals(rows, ["x1"]).collect()}
    assert removed == {7, 11}


def test_smote_rows_lie_between_parents(spark):
    rows = _rows(spark)
    # over_ratio 1 on 8 majority and 6 minority rows adds two rows.
    synth = rebalancing.smote(rows, ["x1"], k=3, over_ratio=1.0, seed=123).collect()
    assert len(synth) == 2
    for s in synth:
        p, n = MINORITY[s["parent_id"]], MINORITY[s["neighbor_id"]]
        assert 0 <= s["u"] < 1
        assert abs(s["x1"] - (p + s["u"] * (n - p))) < 1e-9


def test_borderline_seeds_only_border_rows(spark):
    rows = _rows(spark)
    synth = rebalancing.borderline_smote(rows, ["x1"], k=3, over_ratio=1.0, seed=135).collect()
    assert len(synth) == 2 and {s["parent_id"] for s in synth} == {5}
    assert rebalancing.borderline_smote(rows, ["x1"], k=3, over_ratio=0.5, seed=135).count() == 0


def test_exact_search_equals_brute_force(spark):
    rng = random.Random(11)
    data = [(i, [rng.gauss(0, 1) for _ in range(4)], i % 2) for i in range(600)]
    df = spark.createDataFrame(data, "id long, x array<double>, label int")
    got = {(r["qid"], r["rank"]): r["nid"] for r in knn(df, df, 3, block_rows=64).collect()}
    for qid, x, _ in data[::37]:
        d = sorted((sum((a - b) ** 2 for a, b in zip(x, y)), j) for j, y, _ in data if j != qid)
        assert [got[(qid, k)] for k in (1, 2, 3)] == [j for _, j in d[:3]]


def _clusters(n):
    """Rows around few centres, so that many nearest pairs hold both classes."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        centre = rng.randrange(40)
        rows.append((i, *[centre * (j + 1) % 7 + rng.gauss(0, 1) for j in range(4)], int(rng.random() < 0.2)))
    return rows


def test_tomek_removals_equal_brute_force_over_many_blocks(spark, monkeypatch):
    data = _clusters(1600)
    x = np.array([r[1:5] for r in data])
    distance = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    np.fill_diagonal(distance, np.inf)
    nearest = distance.argmin(axis=1)
    expected = {i for i, j in enumerate(nearest) if nearest[j] == i and data[i][5] == 0 and data[j][5] == 1}
    rows = spark.createDataFrame(data, "txn_id long, a double, b double, c double, d double, class int")
    for exact, block_rows in ((True, 200), (False, 16)):
        monkeypatch.setattr(rebalancing, "knn", functools.partial(knn, block_rows=block_rows))
        found = {r["txn_id"] for r in rebalancing.tomek_removals(rows, ["a", "b", "c", "d"], exact=exact).collect()}
        if exact:
            assert found == expected
        else:
            assert len(found & expected) >= 0.9 * len(expected) and len(found) <= 1.1 * len(expected)


def test_large_quotas_are_cut_into_ranges(spark, monkeypatch):
    whole = rebalancing.borderline_smote(_rows(spark), ["x1"], k=3, over_ratio=4.0, seed=135).collect()
    monkeypatch.setattr(rebalancing, "DRAWS_PER_RANGE", 4)
    cut = rebalancing.borderline_smote(_rows(spark), ["x1"], k=3, over_ratio=4.0, seed=135).collect()
    assert len(whole) == 26 and sorted(whole) == sorted(cut)
    assert len({r["synthetic_id"] for r in cut}) == 26


def test_near_rows_reach_few_boxes_where_no_direction_dominates():
    rows = np.random.default_rng(4).normal(size=(8000, 12))
    boxes = neighbors._Boxes(rows[::4], 7)
    box, queries = boxes.holding(rows), rows[:200] + 0.02
    row, reached = boxes.within(queries, np.full(200, 1.5))
    found = set(zip(row.tolist(), reached.tolist()))
    distance = np.sqrt(((queries[:, None] - rows) ** 2).sum(axis=2))
    assert all((q, box[r]) in found for q, r in np.argwhere(distance <= 1.5))
    row, _ = boxes.within(queries, np.full(200, 0.1))
    assert len(row) < 200 * 128 / 20
