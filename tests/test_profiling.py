import numpy as np
import pandas as pd
import pytest

from rarewatch.operators import profiling


@pytest.mark.parametrize("h", [0.001, 0.01, 0.05, 0.3, 4.0])
def test_kernel_sums_equal_those_of_every_value_at_every_point(h):
    x = np.append(np.random.default_rng(1).normal(0, 0.4, 500).clip(-3, 5), [-3.0, 5.0])
    points = np.linspace(-3, 5, 512)
    sums = profiling._KernelSums(-3.0, 5.0, 512, h)
    sums.add(x[:200])
    sums.add(x[200:])
    z = (points[:, None] - x) / h
    np.testing.assert_allclose(sums.total(), np.exp(-0.5 * z * z).sum(axis=1), rtol=1e-7, atol=1e-300)


def test_order_statistics_equal_sorted_values(spark):
    rng = np.random.default_rng(2)
    a = np.concatenate([rng.normal(0, 1e-3, 700), rng.normal(0, 1e6, 700), np.zeros(300), [-np.inf, np.inf]])
    rows = pd.DataFrame({"class": np.arange(len(a)) % 2, "a": a, "b": np.round(rng.exponential(3, len(a)), 1)})
    sizes = rows.groupby("class").size()
    wanted = {(name, c, int(r)) for name in "ab" for c in (0, 1) for r in (1, 2, sizes[c] // 4, sizes[c] // 2, sizes[c])}
    found = profiling.order_statistics(spark.createDataFrame(rows), wanted)
    assert found == {(name, c, r): np.sort(rows.loc[rows["class"] == c, name])[r - 1] for name, c, r in wanted}

