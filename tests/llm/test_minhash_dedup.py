import os
import random

from brute_force import components, near_duplicate_components

from rarewatch.llm import queries
from rarewatch.llm.components import connected_components
from rarewatch.llm.minhash_dedup import drop_near_duplicates, near_duplicates


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(100), rng.randrange(100)) for _ in range(60)] + [(5, 5)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = components({x for link in links for x in link}, links)
    assert {n: found.get(n, n) for n in expected} == expected


def test_same_as_brute_force(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    expected = near_duplicate_components(docs, 3, 85)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicate_documents(spark, sf001).collect()}
    assert found == expected


def test_groups_around_the_threshold(spark):
    """Texts made up for the test: copies that differ more and more, so that only some pairs are links."""
    rng, docs = random.Random(4), {}
    for group in range(12):
        base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
        for copy in range(25):
            changed = list(base)
            for _ in range(rng.randrange(0, 9)):
                changed[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
            docs[group * 100 + copy] = " ".join(changed)
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame, shingle_words=3, percent=85).collect()}
    assert found == near_duplicate_components(docs, 3, 85)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "one two"), (4, "One\tTWO"), (5, "one two three"), (5, "one two three"), (None, "one two"), (7, " ")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame).collect()), key=str)
    assert found == [(0, 1, None, True), (1, 0, 1, True), (2, 0, 2, True), (3, 1, 3, True), (4, 1, 3, False), (5, 1, 5, True), (5, 1, 5, True), (7, 0, 7, True)]
    assert near_duplicates(frame.limit(0)).collect() == []
    assert sorted(str(r.doc_id) for r in drop_near_duplicates(frame).collect()) == ["1", "2", "3", "5", "7", "None"]
