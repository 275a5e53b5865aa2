"""Trees grown from counts: exact whatever is counted, and little is counted after the root."""

import numpy as np
import pytest

from rarewatch.plans import counted_trees
from rarewatch.plans.counted_trees import Binned, grow, root, voting
from rarewatch.plans.predictors import predict

SETTINGS = {"mtry": 2, "min_n": 5, "tree_depth": 100, "min_gain": 0.0}
EDGES = np.arange(63.0)[:, None].repeat(3, axis=1)


@pytest.fixture(scope="module")
def rare():
    draw = np.random.default_rng(4)
    codes = draw.integers(0, 64, (20_000, 3)).astype(np.uint8)
    y = ((codes[:, 0] > 60) & (draw.random(len(codes)) < 0.5)).astype(float)
    return Binned(codes), np.bincount(draw.integers(0, len(y), len(y)), minlength=len(y)), y


@pytest.fixture
def counted(monkeypatch):
    sizes, sums = [], Binned.sums
    monkeypatch.setattr(Binned, "sums", lambda self, rows, weight: sizes.append(len(rows)) or sums(self, rows, weight))
    return sizes


def test_only_smaller_halves_are_counted(rare, counted, monkeypatch):
    tree = grow(root(*rare), EDGES, SETTINGS, np.random.default_rng(1))
    n = tree[4]
    assert len(n) > 10 and sum(counted[1:]) < counted[0]
    monkeypatch.setattr(counted_trees, "LARGE", 10**9)
    assert all(np.array_equal(a, b) for a, b in zip(tree, grow(root(*rare), EDGES, SETTINGS, np.random.default_rng(1))))


def test_trees_of_the_same_rows_share_their_counts(rare, counted):
    start = root(*rare)
    grow(start, EDGES, SETTINGS, np.random.default_rng(1))
    before = len(counted)
    grow(start, EDGES, SETTINGS | {"tree_depth": 4}, np.random.default_rng(1))
    assert before and len(counted) == before


def test_rows_reach_the_leaf_that_they_were_grown_in(rare):
    binned, _, y = rare
    feature, cut, left, share, n, _ = grow(root(binned, np.ones(len(y)), y), EDGES, SETTINGS, np.random.default_rng(1))
    x = binned.codes.astype(float)
    x[:9, 0] = np.nan  # a missing value goes below every cut
    trees = {"kind": "votes", "roots": np.zeros(1, np.int32), "feature": feature, "cut": cut, "left": left, "value": np.arange(len(left), dtype=float)}

    def walked(row):
        at = 0
        while left[at] != at:
            at = left[at] + (row[feature[at]] > cut[at])
        return at

    assert predict(trees, x[:300]).tolist() == [walked(row) for row in x[:300]]
    leaves, sizes = np.unique(predict(trees, binned.codes.astype(float)).astype(int), return_counts=True)
    assert np.array_equal(n[leaves], sizes)


def test_a_voting_tree_leaves_out_what_no_vote_depends_on(rare):
    binned, _, y = rare
    x, start = binned.codes.astype(float), root(binned, np.ones(len(y)), y)
    for min_n in (5, 60, 2 * int(y.sum())):
        # All predictors are tried, so both trees have the same splits where both split.
        settings = SETTINGS | {"mtry": 3, "min_n": min_n}
        whole, decided = (grow(start, EDGES, settings, np.random.default_rng(1), votes=votes) for votes in (False, True))
        feature, cut, left, vote = voting(*decided[:4])
        assert all(np.array_equal(a, b) for a, b in zip(voting(*whole[:4]), (feature, cut, left, vote)))
        votes = [
            predict({"kind": "votes", "roots": np.zeros(1, np.int32), "feature": f, "cut": c, "left": n, "value": v}, x)
            for f, c, n, v in ((*whole[:3], (whole[3] > 0.5).astype(float)), (feature, cut, left, vote))
        ]
        assert np.array_equal(*votes) and len(left) <= len(decided[0]) <= len(whole[0]) and len(left) < len(whole[0])
        splits = np.flatnonzero(left != np.arange(len(left)))
        low = left[splits]
        assert not ((left[low] == low) & (left[low + 1] == low + 1) & (vote[low] == vote[low + 1])).any()
    assert len(decided[0]) == 1 < len(whole[0]) and vote.tolist() == [0.0]  # fraud can't win a leaf of so many rows
