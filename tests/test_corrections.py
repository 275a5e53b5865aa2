"""Cases in which a plain computation gives a wrong or no result."""

from pyspark.sql import Row

from rarewatch.functions.distributions import betainc
from rarewatch.operators import metrics, profiling
from rarewatch.sources import tables


def test_constant_column_has_no_correlation(spark):
    rows = spark.createDataFrame([(float(i), 3.0, float(i * i)) for i in range(9)], "a double, b double, c double")
    found = {(r.var_x, r.var_y): r.r for r in profiling.correlation_matrix(rows, ["a", "b", "c"]).collect()}
    assert found["a", "a"] == 1 and 0.9 < found["a", "c"] < 1
    assert [found[p] for p in (("b", "b"), ("a", "b"), ("b", "c"))] == [None] * 3


def test_statistics_of_billions_of_rows(spark, monkeypatch):
    counts = spark.createDataFrame([Row(model_name="m", tp=3_000_000_000, fp=10**9, fn=10**9, tn=5_000_000_000)])
    monkeypatch.setattr(metrics, "confusion_counts", lambda *_: counts)
    found = metrics.confusion_statistics(counts, group_cols=["model_name"]).first()
    assert found.accuracy == 0.8 and 0.58 < found.kappa < 0.6


def test_csv_keeps_blanks_quotes_and_line_breaks(spark, tmp_path):
    values = ["  outer blanks ", 'a "quoted" word', "two\nlines", "back\\slash", "é,;"]
    tables.write_csv(spark.createDataFrame([(v,) for v in values], "v string"), str(tmp_path / "out"))
    assert sorted(r.v for r in tables.read_csv(spark, str(tmp_path / "out"), "v string").collect()) == sorted(values)


def test_incomplete_beta_over_its_range():
    assert abs(betainc(2, 3, 0.4) - 0.5248) < 1e-12
    assert abs(betainc(0.5, 0.5, 0.5) - 0.5) < 1e-12
    assert abs(betainc(1, 10**9, 1e-9) - 0.6321205588) < 1e-6
    assert betainc(500, 500, 0.1) < 1e-200
