import math

import pytest

from rarewatch.functions import distributions as D


def test_normal_quantile():
    assert D.normal_quantile(0.975) == pytest.approx(1.959963984540054, abs=1e-12)
    assert D.normal_quantile(0.5) == pytest.approx(0.0, abs=1e-12)
    assert D.normal_quantile(0.0) is None


def test_student_t_matches_known_correlation_test():
    r, n = 0.436051, 10
    t = r * math.sqrt((n - 2) / (1 - r * r))
    assert t == pytest.approx(1.370497, abs=1e-5)
    assert D.student_t_two_sided(t, n - 2) == pytest.approx(0.207751, abs=1e-5)


def test_binomial_tail_and_interval():
    # P(X >= 8) for Binomial(10, 0.5) = 56 / 1024.
    assert D.binomial_upper_tail(8, 10, 0.5) == pytest.approx(56 / 1024, abs=1e-12)
    lo, hi = D.clopper_pearson(5, 10)
    assert lo == pytest.approx(0.187086, abs=1e-6) and hi == pytest.approx(0.812914, abs=1e-6)


def test_chi_square_tail():
    assert D.chi_square_1df_upper_tail(3.841458820694124) == pytest.approx(0.05, abs=1e-9)
