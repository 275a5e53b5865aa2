import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
from brute_force import lower_ascii
from pyspark.sql import functions as F

from rarewatch.llm.importance_resampling import kth_key, resample


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(docs, target, percent, longest=1):
    """Sorted (id, n_features, weight, score, rank) by plain sorting."""
    found = [(d, *features(t, longest)) for d, t in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for x in target for b in features(x, longest)[1])
    size, target_size = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * target_size))) for b in s}
    rows = []
    for d, n_words, f in found:
        h = int(hashlib.sha256(f"2024:{d}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append([d, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for i, r in enumerate(able[: len(able) * percent // 100]):
        r[4] = i + 1
    return sorted(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_plain_sorting(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs, target = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    found = sorted(resample(docs, target).collect(), key=lambda r: r[:4])
    want = expected(rows, [r.text for r in target.collect()], 10)
    assert [tuple(r)[:4] for r in found] == [r[:4] for r in want]
    assert sorted(r.rank for r in found if r.rank) == sorted(r[4] for r in want if r[4])
    if folder != "odd":
        assert [tuple(r) for r in found] == want


def test_runs_of_words_odd_texts_and_extra_columns(spark):
    long_text = "long words Über 7 " * 90_000  # more than one piece
    docs = [(1, None, 5), (2, "", 5), (3, "--- !", 5), (4, long_text, None), (5, "a b c " * 10, 1), (6, "x Y z " * 7, 2)]
    table = spark.createDataFrame(docs, "doc_id int, text string, score int")
    target = ["a b c", "words über", None]
    found = resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=70, longest_run=3)
    assert sorted(tuple(r) for r in found.collect()) == expected([d[:2] for d in docs], target, 70, 3)
    assert resample(table.limit(0), table).collect() == []
    assert all(r.rank is None for r in resample(table.limit(2), table.limit(0)).collect())


def test_repeated_rows_share_the_last_place(spark):
    docs = spark.createDataFrame([("same", "w " * 30)] * 10, "doc_id string, text string")
    assert sorted(r.rank or 0 for r in resample(docs, docs, percent=30).collect()) == [0] * 7 + [1, 2, 3]


def test_kth_key(spark):
    rows = spark.range(3000).select(F.struct((F.col("id") * 7 % 500).alias("a"), F.lit("x").alias("b")).alias("key"))
    for k in (1, 6, 7, 1500, 3000):
        assert spark.range(1).select(kth_key(rows, k)["a"]).first()[0] == (k - 1) // 6
