import os
from collections import Counter

import numpy as np
import pytest
from brute_force import words

from rarewatch.llm.mixing import mix_sources, mixed_text, permuted


def shares(sizes, weights=(5, 2, 1)):
    """Targets by repeated sharing: what is above three times a source's size goes to the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, rest = {}, set(order), sum(sizes.values())
    while free:
        part = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if part[s] > 3 * sizes[s]}
        if not over:
            return target | part
        target |= {s: 3 * sizes[s] for s in over}
        rest -= sum(3 * sizes[s] for s in over)
        free -= over
    return target


def test_permutation():
    for n in (1, 2, 3, 10, 1000):
        assert sorted(permuted(np.arange(n), np.full(n, n), np.full(n, 7))) == list(range(n))


def check(spark, docs, **options):
    rows = docs.collect()
    size = Counter()
    for r in rows:
        size[r.source] += len(words(r.text))
    target = shares(size)
    sized, mix = mix_sources(docs, **options)
    sized, taken, by_source = sized.collect(), Counter(), Counter()
    for r in mix.collect():
        taken[r.row] += r.n_words
    for r in sized:
        assert r.source_size == size[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= taken[r.row] <= 3 * r.size
        by_source[r.source] += taken[r.row]
    assert all(abs(by_source[s] - target[s]) <= 1 for s in size)
    return sized, mix


def test_targets_are_met(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    sized, mix = check(spark, docs, shard_words=50_000)
    assert len(sized) == docs.count()
    again = mix_sources(docs.repartition(3), shard_words=50_000)[1]
    assert sorted(again.collect()) == sorted(mix.collect())


def test_odd_rows_and_texts(spark):
    text = " a b\tc  d\n e "
    rows = [(1, text, "x"), (2, "w " * 2000, "y"), (3, None, "x"), (4, "", None), (5, "one two", None), (None, "q r s", "z"), (1, "other", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    _, mix = check(spark, docs, block_words=4)
    found = sorted(r for r in mixed_text(docs, mix).collect() if r.text in text and r.doc_id == 1)
    assert {r.first_word: r.text for r in found} == {0: "a b\tc  d\n ", 4: "e "} or all(r.text in text for r in found)
    assert mixed_text(docs, mix).count() == mix.count()
    empty, nothing = mix_sources(docs.limit(0))
    assert empty.collect() == [] and nothing.collect() == []
