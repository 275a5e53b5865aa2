import math
import os

import duckdb
import pandas as pd


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("card_txns", "alert_scores", "score_history", "tuning_trials", "search_space"):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys, rel=1e-9, abs_=1e-9):
    assert set(actual.columns) == set(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    a = actual[cols].sort_values(keys).reset_index(drop=True)
    e = expected[cols].sort_values(keys).reset_index(drop=True)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for c in cols:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            x, y = _norm(x), _norm(y)
            if x is None or y is None:
                assert x is None and y is None, f"{c} row {i}: {x!r} vs {y!r} keys={a.loc[i, keys].to_dict()}"
            elif isinstance(x, float) or isinstance(y, float):
                if math.isinf(float(x)) or math.isinf(float(y)):
                    assert float(x) == float(y), f"{c} row {i}: {x} vs {y}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (
                        f"{c} row {i}: {x} vs {y} keys={a.loc[i, keys].to_dict()}"
                    )
            else:
                if isinstance(x, pd.Timestamp) or isinstance(y, pd.Timestamp):
                    x, y = pd.Timestamp(x), pd.Timestamp(y)
                    x = x.tz_localize(None) if x.tzinfo else x
                    y = y.tz_localize(None) if y.tzinfo else y
                assert x == y, f"{c} row {i}: {x!r} vs {y!r}"
