import os
import random
import re

from brute_force import sha

from rarewatch.llm import queries
from rarewatch.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def by_patterns(text):
    found = [(m.start(), i, m.end()) for i, (k, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if valid(k, m[0])]
    return [(list(PATTERNS)[k], a, b) for a, k, b in sorted(found)]


def check(frame):
    n = 0
    for r in find_personal_data(frame).collect():
        base = [(s.kind, s.start, s.end) for s in r.personal_data if s.kind in PATTERNS]
        assert base == by_patterns(r.text), r.text
        n += len(base)
    return n


def test_same_as_patterns(spark, sf001):
    assert check(spark.read.parquet(os.path.join(sf001, "documents.parquet"))) > 50


def test_random_texts_from_the_alphabet_of_the_patterns(spark):
    """Texts made up for the test, dense with pieces of addresses and numbers."""
    rng = random.Random(5)
    pieces = ["@", ".", "-", " ", "+", "a", "é", "b.c", "12", "4111 1111 1111 1111", "1.2.3.4", "255", "256", "0", "(", "x@y.z", "007"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(3000)]
    assert check(spark.createDataFrame([(t,) for t in [*texts, None, "", "1" * 50_000, "a@" * 20_000]], "text string")) > 500


def test_added_kinds(spark):
    text = "See https://example.com/a?b=1, IBAN: DE89370400440532013000. Account 123"  # made up for the test
    found = find_personal_data(spark.createDataFrame([(text, 1)], "text string, personal_data int")).first().personal_data
    assert [(s.kind, text[s.start : s.end]) for s in found] == [("address", "https://example.com/a?b=1"), ("account", "DE89370400440532013000")]


def test_report(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    found = queries.document_personal_data(spark, sf001).collect()
    assert len(found) == len(texts)
    for r in found:
        base = by_patterns(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in base) for kind in PATTERNS]
        assert r.base_sha256 == sha(",".join(f"{k}:{a}:{b}" for k, a, b in base))
        assert set(f"{k}:{a}:{b}" for k, a, b in base) <= set(r.spans.split(","))
