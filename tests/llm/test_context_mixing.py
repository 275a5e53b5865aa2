import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from brute_force import words
from pyspark.sql import functions as F

from rarewatch.llm import queries
from rarewatch.llm.context_mixing import Mixer, score_texts


def base_scores(docs, train):
    counts = Counter(t for d in train for t in [*words(docs[d]), None])
    n, v = sum(counts.values()), len(counts)
    out = {}
    for d, text in docs.items():
        tokens = [*words(text), None]
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens)
        out[d] = (len(tokens), sum(counts[t] > 0 for t in tokens), n, pytest.approx(base, abs=1e-6))
    return out


def test_counts_and_held_out_score(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    expected = base_scores(docs, [d for d in docs if zlib.crc32(str(d).encode()) % 10])
    found = queries.document_scores(spark, sf001).collect()
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found} == expected
    held_out = [r for r in found if r.held_out]
    assert all(r.score < 0 for r in found) and len(held_out) > 50
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(8)
    mixer = Mixer(rng.random(1 << 16) * 9, rng.integers(0, 5, 3 << 20))
    start = rng.integers(0, 2**63, 300, np.uint64)
    last = [mixer.log_probability(np.append(start, np.uint64(top << 56))) for top in range(256)]
    assert np.exp(np.array(last) - mixer.log_probability(start)).sum() == pytest.approx(1)


def test_short_texts_use_learned_weights(spark):
    """Made up for the test: after each first word comes its own second word, so the context tells much of it."""
    rng = random.Random(5)
    texts = [" ".join(f"first{k} second{k}" for k in (rng.randrange(200) for _ in range(5))) for _ in range(3000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = score_texts(frame, F.col("doc_id") % 10 > 0).filter("doc_id % 10 = 0")
    score, base = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.65 * base  # with fixed weights about 0.69


def test_side_by_side_scores_equal_single_ones():
    rng = np.random.default_rng(3)
    mixer = Mixer(rng.random(1 << 16) * 9, rng.integers(0, 5, 3 << 20))
    lengths = np.array([5, 1, 40, 16, 17, 300, 32])
    words = rng.integers(0, 2**63, lengths.sum(), np.uint64)
    single = [mixer.log_probability(t)[0] for t in np.split(words, np.cumsum(lengths)[:-1])]
    assert mixer.log_probability(words, lengths) == pytest.approx(single)


def test_odd_rows(spark):
    docs = {1: "A b a", 2: None, 3: "", 4: "unseen words", 5: "b " * 30_000}
    frame = spark.createDataFrame([(d, t, 7) for d, t in docs.items()], "doc_id long, text string, score int")
    for train in ([1, 2], []):
        found = score_texts(frame, F.col("doc_id").isin(train)).collect()
        assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found} == base_scores(docs, train)
    assert score_texts(frame.limit(0), F.lit(True)).collect() == []
