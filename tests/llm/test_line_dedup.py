import os

import numpy as np
from brute_force import sha, without_shared_lines

from rarewatch.llm import queries
from rarewatch.llm.line_dedup import PerfectHash, drop_shared_lines


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000, np.uint64))
    made = PerfectHash.build(keys)
    assert sorted(made.index(keys)) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).index(keys[:5])) == 5


def test_same_as_brute_force(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    expected = {d: (n, k, sha(t)) for d, (n, k, t) in without_shared_lines(docs).items()}
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.documents_without_shared_lines(spark, sf001).collect()}
    assert found == expected
    assert sum(x[1] for x in expected.values()) > 100


def test_odd_rows(spark):
    line = "This sentence was made up for the test and is long."
    texts = [None, "", line, f"  {line.upper()}\t", f"{line}\n{line}\nown", f"a\r\n{line}", f"{line}\né", "x" * 39, "é" * 20]
    rows = [(i, t, i * 2, "kept") for i, t in enumerate(texts)] + [(None, line, 0, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines long, row string")
    found = {r.doc_id: r for r in drop_shared_lines(docs).collect()}
    expected = without_shared_lines(dict(enumerate(texts)))
    assert {d: (r.n_lines, r.n_dropped, r.text or "") for d, r in found.items() if d is not None} == expected
    assert found[0].text is None and found[None].text == "" and {r.row for r in found.values()} == {"kept"}
    assert drop_shared_lines(docs.limit(0)).collect() == []
    repeated = docs.filter("doc_id = 4").union(docs.filter("doc_id = 4"))
    assert [r.n_dropped for r in drop_shared_lines(repeated, min_docs=2).collect()] == [0, 0]
