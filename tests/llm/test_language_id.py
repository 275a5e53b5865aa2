import os

from rarewatch.llm import queries
from rarewatch.llm.language_id import fit_dictionaries, identify_language


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    found = queries.document_languages(spark, sf001).collect()
    assert len(found) == len(labels)
    held_out = [r for r in found if r.held_out and r.lang_pred != "und"]
    assert len(held_out) > 100
    assert sum(r.lang_pred == labels[r.doc_id] for r in held_out) / len(held_out) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    texts = [("the cat and the dog are here " * 9, "en"), ("der Hund und die Katze sind da " * 9, "de"), (None, "en"), ("words", None)]
    known = fit_dictionaries(spark.createDataFrame(texts, "text string, lang string"))
    assert sorted(known) == ["de", "en"]
    docs = spark.createDataFrame([(None,), ("",), ("12 + 3",), ("the dog and the cat are here",), ("die Katze und der Hund " * 5000,)], "text string")
    found = identify_language(docs.withColumn("score", docs["text"]), known).collect()
    assert [r.language for r in found] == ["und", "und", "und", "en", "de"]
    assert [r.rejected for r in found] == [True, True, True, False, False]
    assert {r.language for r in identify_language(docs, {}).collect()} == {"und"}
    assert identify_language(docs.limit(0), known).collect() == []
