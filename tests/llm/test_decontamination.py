import os

from brute_force import benchmark_hits, sha

from rarewatch.llm import queries
from rarewatch.llm.decontamination import find_benchmark_passages


def test_same_as_brute_force(spark, sf001):
    read = lambda name, key: {r[key]: r.text for r in spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).collect()}
    expected = {
        d: (n, hit, len(items), sha(",".join(items)), hit > 0 and 20 * hit >= n)
        for d, (n, hit, items) in benchmark_hits(read("documents", "doc_id"), read("benchmark", "item_id")).items()
    }
    found = {r[0]: tuple(r)[1:] for r in queries.benchmark_contamination(spark, sf001).collect()}
    assert found == expected
    assert any(x[4] for x in expected.values())


def test_offsets_passes_and_odd_rows(spark):
    items = [("b", "Two WORDS"), ("a", "two-words"), ("c", None), ("d", "..."), (None, "öl und"), ("b", "one more")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = spark.createDataFrame(
        [(1, "É, two  words\nÖl öl UND one more", 5), (2, None, 5), (3, "", 5), (4, "two word", 5), (4, "two word", 5)],
        "doc_id long, text string, n_hit long",
    )
    for limit in (100, 1):
        found = sorted(find_benchmark_passages(docs, benchmark, patterns_per_pass=limit).collect(), key=lambda r: r.doc_id)
        first = found[0]
        assert first.items == ["", "a", "b"] and first.n_words == 8 and first.n_hit == 6 and first.contaminated
        assert [first.text[p.start : p.end] for p in first.passages] == ["two  words", "öl UND one more"]
        assert [(r.n_words, r.n_hit, r.contaminated) for r in found[1:]] == [(0, 0, False), (0, 0, False), (2, 0, False), (2, 0, False)]
    assert [r.n_hit for r in find_benchmark_passages(docs, benchmark.limit(0)).collect()] == [0] * 5
    assert find_benchmark_passages(docs.limit(0), benchmark).collect() == []
