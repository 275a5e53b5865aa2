"""The near-zero-variance filter decides alike whether or not all values are counted."""

from pyspark.sql import functions as F

from rarewatch.operators import features


def test_only_doubtful_predictors_are_counted_in_full(spark, monkeypatch):
    rows = spark.range(3000).select(
        F.col("id").cast("double").alias("all_differ"),
        F.when(F.col("id") % 40 == 0, F.col("id") % 3 + 1).otherwise(0).cast("double").alias("mostly_zero"),
        (F.col("id") % 7).cast("double").alias("even"),
        F.lit(2.0).alias("constant"),
    )
    found = {r.variable: r for r in features.near_zero_variance(rows, rows.columns).collect()}
    assert [c for c in rows.columns if found[c].dropped] == ["mostly_zero", "constant"]
    assert found["mostly_zero"].freq_ratio == 2925 / 25
    assert (found["even"].n_distinct, found["constant"].freq_ratio, found["all_differ"].freq_ratio) == (7, None, 1.0)
    counted, whole = [], features.near_zero_variance
    monkeypatch.setattr(features, "near_zero_variance", lambda train, cols: counted.extend(cols) or whole(train, cols))
    assert features.dropped_predictors(rows, rows.columns) == ["constant", "mostly_zero"]
    assert counted == ["mostly_zero", "even", "constant"]
