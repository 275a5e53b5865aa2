"""Each query against its DuckDB statement, on the smallest scale and on the
table copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from helpers import assert_frames_match, data_root, duck
from rarewatch.plans import queries as q
from rarewatch.plans import queries_sql as s

# Queries whose cost grows with pairs of rows run on the smallest scale only.
PAIRWISE = {"nearest_neighbors", "tomek_links", "roc_feature_select", "class_density"}


def test_quantile_values_match_statement(spark):
    d = os.path.join(data_root(), "sf0.001")
    actual = q.feature_quantiles(spark, d).drop("z").toPandas()
    assert_frames_match(actual, duck(d, s.CLEAN_QUANTILE_VALUES), ["variable", "k"], rel=1e-9, abs_=1e-9)
