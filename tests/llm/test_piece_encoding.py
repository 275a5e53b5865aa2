import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from rarewatch.llm import piece_encoding
from rarewatch.llm.piece_encoding import encode_texts


def library(texts):
    pieces = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = pieces.encode(texts, add_bos=True, add_eos=True)
    return [(i, pieces.decode(i)) for i in ids]


def check(docs):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    want = sorted((str(d), ids, text) for (d, _), (ids, text) in zip(rows, library([t or "" for _, t in rows])))
    found = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in encode_texts(docs).collect())
    assert found == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_the_library(spark, folder):
    check(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet")))


def test_odd_texts(spark):
    draw = random.Random(5)
    # Made-up strings of characters and tokens that models treat in special ways.
    parts = [" ", "  ", "   ", "▁", "\n", "\t", "\x00", "é", "é", "ﬁ", " ", "　", "漢字", "🙂", "a", "the", "<s>", "</s>", "<0x0A>", "<unk>", "﻿", "�"]
    texts = [None, "", " ", "  ", "▁", "a ", " a", "x" * 3000, "long  text " * 150_000] + ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(500)]
    check(spark.createDataFrame([(i % 400, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string"))


def test_text_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(f"d{i}", "some words " * i) for i in range(30)], "doc_id string, text string").coalesce(1)
    check(docs)
    assert encode_texts(docs.limit(0)).collect() == []
    assert encode_texts(docs.filter("text = ''"), begin=False, end=False).first().ids == b""


def test_parts_of_long_texts_end_between_words(monkeypatch):
    text = "ab  cd   e f".encode() * 20 + b"   "
    _, pattern = piece_encoding._load(None)
    whole = list(piece_encoding._marked_words(text, pattern))
    monkeypatch.setattr(piece_encoding, "_PIECE", 5)
    parts = list(piece_encoding._marked_words(text, pattern))
    assert len(whole) == 1 and len(parts) > 20 and sum(parts, []) == whole[0]
