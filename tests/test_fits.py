"""Models fitted side by side: each fold's fit, what is stored, and the laws of each family."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rarewatch.plans import fold_rows, gradient_fits, models, tree_fits
from rarewatch.plans.predictors import ScoringModel, _as_votes, kernel_features, kernel_margins, kernel_sums, predict, read_model, sigmoid, stack, write_models
from rarewatch.plans.side_by_side import fit_models, score_rows

COLUMNS = ["a", "b", "c"]


def table(n=400, seed=3):
    draw = np.random.default_rng(seed)
    x = draw.normal(size=(n, 3)) * [1, 5, 0.1] + [0, 100, 0]
    y = (x[:, 0] + (x[:, 1] - 100) / 5 + draw.normal(size=n) > 1.5).astype(int)
    return x, y


@pytest.fixture(scope="module")
def train(spark):
    x, y = table()
    rows = [(i, int(y[i]), i % 3 + 1, *map(float, x[i])) for i in range(len(y))]
    return spark.createDataFrame(rows, "txn_id long, class int, fold int, a double, b double, c double")


@pytest.fixture(scope="module")
def laid(train):
    return fold_rows.fold_rows(train, COLUMNS)


def test_linear_fits_are_minima_of_their_own_rows(laid):
    x, y = table()
    fold = np.arange(len(y)) % 3 + 1
    (ridge, lasso) = gradient_fits.fit_linear(laid, [{"penalty": 0.01, "mixture": 0.0}, {"penalty": 0.3, "mixture": 1.0}])
    for f in range(4):
        used = fold != f
        sd = x[used].std(axis=0, ddof=1)
        error = sigmoid(x[used] @ ridge[f]["weights"] + ridge[f]["bias"]) - y[used]
        slope = ((x[used] - x[used].mean(axis=0)) / sd * error[:, None]).mean(axis=0) + 0.01 * ridge[f]["weights"] * sd
        assert abs(error.mean()) < 1e-5 and np.abs(slope).max() < 1e-5
        assert (lasso[f]["weights"] == 0).any() and abs(predict(lasso[f], x[used]).mean() - y[used].mean()) < 1e-4


def test_scans_read_whole_batches_of_rows(laid):
    x, y = table()
    n, by_class = fold_rows.summed(laid, 2, lambda rows: np.array([[len(rows["x"]), (rows["fits"] > 0).sum()], [rows["class"].sum(), rows["x"][:, 1].sum()]]))
    assert n == pytest.approx([len(x), len(x)]) and by_class == pytest.approx([y.sum(), x[:, 1].sum()])
    assert laid.shared["packed"].count() <= laid.rows.rdd.getNumPartitions()


def test_a_larger_penalty_gives_smaller_weights(laid):
    settings = [{"hidden_units": 2, "penalty": p, "epochs": 40} for p in (0.0, 1.0)]
    free, bound = gradient_fits.fit_neural(laid, settings)
    again = gradient_fits.fit_neural(laid, settings[1:])[0]
    x, _ = table()
    for f in range(4):
        assert (bound[f]["out"] ** 2).sum() < (free[f]["out"] ** 2).sum()
        assert np.abs(predict(bound[f], x) - predict(again[f], x)).max() < 1e-9


def test_forest_scores_are_shares_of_votes(laid):
    x, _ = table()
    small, large = tree_fits.fit_trees(laid, [("random_forest", {"mtry": 2, "trees": n, "min_n": 5}) for n in (60, 110)])
    for f in range(4):
        assert len(small[f]["roots"]) == 60 and len(large[f]["roots"]) == 110
        p = predict(small[f], x)
        assert np.abs(p * 60 - np.rint(p * 60)).max() < 1e-9
        one_by_one = [predict(small[f] | {"roots": small[f]["roots"][t : t + 1]}, x) for t in range(60)]
        assert np.allclose(np.mean(one_by_one, axis=0), p) and set(np.unique(one_by_one)) == {0.0, 1.0}
        shared = {**large[f], "roots": large[f]["roots"][:60]}
        assert np.array_equal(predict(shared, x), p)


def test_a_forest_takes_a_number_a_node(laid):
    forest = tree_fits.fit_trees(laid, [("random_forest", {"mtry": 2, "trees": 70, "min_n": 5})])[0][1]
    assert sum(v.nbytes for v in forest.values() if isinstance(v, np.ndarray)) == 4 * 70 + 4 * len(forest["nodes"]) + 63 * 3 * 8
    trees = _as_votes(forest)
    # Every node but the roots is the child of one split.
    splits = trees["left"][trees["left"] != np.arange(len(trees["left"]))]
    assert len(splits) > 70 and sorted([*trees["roots"], *splits, *(splits + 1)]) == list(range(len(forest["nodes"])))
    ends = [*trees["roots"][1:], len(forest["nodes"])]
    for start, end in zip(trees["roots"], ends):
        assert ((start <= trees["left"][start:end]) & (trees["left"][start:end] < end)).all()


def test_trees_have_enough_rows_and_beat_chance(laid):
    x, y = table()
    boosted, tree = tree_fits.fit_trees(
        laid,
        [
            ("boosted_trees", {"mtry": 3, "trees": 30, "tree_depth": 3, "learn_rate": 0.2, "min_n": 5, "loss_reduction": 1e-10}),
            ("decision_tree", {"tree_depth": 4, "min_n": 20, "cost_complexity": 0.0}),
        ],
    )
    held = np.arange(len(y)) % 3 == 0
    p = predict(boosted[1], x[held])
    assert p[y[held] == 1].mean() > 3 * p[y[held] == 0].mean()
    shares, sizes = np.unique(predict(tree[0], x), return_counts=True)
    assert len(shares) > 2 and sizes.min() >= 20


def test_rows_are_not_copied_for_every_model():
    blocks = [(("random_forest", m, 5, 9), {}, fold, first, 50) for m in range(50) for fold in (0, 1) for first in range(0, 2000, 50)]
    tasks = tree_fits._tasks(blocks, 3)
    assert len(tasks) <= tree_fits.TASKS + 6
    assert sorted(i for _, _, numbers in tasks for i in numbers) == list(range(len(blocks)))
    assert all(blocks[i][2] == fold and blocks[i][3] // 50 % 3 == draw for fold, draw, numbers in tasks for i in numbers)


def test_forests_of_more_rows_than_a_task_holds(laid):
    x, y = table()
    settings = [("random_forest", {"mtry": 2, "trees": 200, "min_n": 5})]
    forest, again = (tree_fits.fit_trees(laid, settings, max_rows=150)[0][0] for _ in range(2))
    p = predict(forest, x)
    assert np.array_equal(predict(again, x), p) and p[y == 1].mean() > 3 * p[y == 0].mean()


def test_models_keep_their_types_and_older_ones_are_read(spark, tmp_path):
    model = {"kind": "votes", "left": np.arange(6, dtype=np.int32), "cut": np.array([[0.5, np.inf]])}
    write_models(spark, str(tmp_path / "models"), {"m": model})
    read = read_model(spark, str(tmp_path / "models"), "m")
    assert read["kind"] == "votes" and read["left"].dtype == np.int32 and np.array_equal(read["cut"], model["cut"])
    older = spark.createDataFrame([("m", "cut", None, [1, 2], [0.5, 2.0])], "model_id string, name string, text string, shape array<int>, values array<double>")
    older.write.parquet(str(tmp_path / "older"))
    assert read_model(spark, str(tmp_path / "older"), "m")["cut"].tolist() == [[0.5, 2.0]]


def test_kernel_features_multiply_to_the_kernel():
    x, y = np.random.default_rng(1).normal(size=(2, 6, 4))
    for degree in (1, 2, 3):
        products = (kernel_features(x, degree, 0.3) * kernel_features(y, degree, 0.3)).sum(axis=1)
        assert np.allclose(products, (0.3 * (x * y).sum(axis=1) + 1) ** degree)


def test_kernel_margins_and_sums_are_those_of_its_features():
    draw = np.random.default_rng(2)
    x, shares = draw.normal(size=(7, 4)), draw.normal(size=7)
    for degree in (1, 2, 3):
        features = kernel_features(x, degree, 0.3)
        weights = draw.normal(size=features.shape[1])
        assert np.allclose(kernel_margins(x, weights, degree, 0.3), features @ weights)
        assert np.allclose(kernel_sums(x, shares, degree, 0.3), shares @ features)


def test_weakest_links_go_first():
    # Root (10 errors) -> left leaf (0), right node (4) -> leaves (1) and (2). The lower split saves 1
    # error for a leaf; the whole tree saves 7 for two.
    def cut(complexity):
        left = np.array([1, 1, 3, 3, 4])
        tree = np.zeros(5, int), np.array([0.5, np.inf, 0.5, np.inf, np.inf]), left, np.zeros(5)
        return tree_fits._weakest_links_cut(tree, None, np.array([10.0, 0, 4, 1, 2]), complexity)[2].tolist()

    assert cut(0.5) == [1, 1, 3, 3, 4]
    assert cut(2.0) == [1, 1, 2, 3, 4]
    assert cut(6.5) == [0, 1, 2, 3, 4]


def test_a_stored_stack_scores_alike(spark, train, laid, tmp_path):
    drawn = [("logistic_regression", {"penalty": 0.01, "mixture": 0.5}), ("random_forest", {"mtry": 2, "trees": 20, "min_n": 5})]
    whole = stack([fits[0] for fits in fit_models(laid, drawn)], np.array([1.5, 2.0]), -1.0)
    PipelineModel([ScoringModel(whole, COLUMNS)]).save(str(tmp_path / "stack"))
    loaded = PipelineModel.load(str(tmp_path / "stack"))
    scores = dict(models.probability_of_fraud(loaded, train).select("txn_id", "p1").collect())
    direct = {r.txn_id: r.p1 for r in score_rows(train, COLUMNS, {"s": whole}, ("txn_id",)).collect()}
    x, _ = table()
    assert scores.keys() == direct.keys()
    assert max(abs(scores[i] - p) + abs(direct[i] - p) for i, p in enumerate(predict(whole, x))) < 1e-9


def test_no_fit_sees_its_own_fold(train, laid):
    second = F.col("fold") == 2
    other = {"class": F.when(second, 1 - F.col("class")).otherwise(F.col("class")), "a": F.when(second, F.col("a") * 9).otherwise(F.col("a"))}
    changed = fold_rows.fold_rows(train.withColumns(other), COLUMNS)
    drawn = [
        ("logistic_regression", {"penalty": 0.01, "mixture": 0.5}),
        ("neural_network", {"hidden_units": 2, "penalty": 0.1, "epochs": 10}),
        ("boosted_trees", {"mtry": 2, "trees": 5, "tree_depth": 3, "learn_rate": 0.2, "min_n": 5, "loss_reduction": 1e-10}),
    ]
    x, _ = table()
    for before, after in zip(fit_models(laid, drawn), fit_models(changed, drawn)):
        assert np.abs(predict(before[2], x) - predict(after[2], x)).max() < 1e-9
        assert np.abs(predict(before[1], x) - predict(after[1], x)).max() > 1e-3
