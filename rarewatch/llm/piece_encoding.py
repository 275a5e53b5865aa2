"""SentencePiece encoding and decoding through tables of distinct words.

Where no piece of a model crosses from a word into the white space after it, every word with the
white-space markers before it can be segmented on its own. Texts are taken in groups of a few
megabytes. A group's table lists its distinct marked words; each is segmented, and its ids are
decoded, once, and the results are joined back to the texts by position.

There is a table for each group, not one for all texts: to look up words in a shared table, they
and their ids would have to be shuffled, which costs far more than to segment a word again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARKER = "▁"
_GROUP_BYTES = 8 << 20
_PIECE = 1 << 20
_PROBE = " a  b\tﬁ é "


def _load(model_file: str | None) -> tuple[bytes, re.Pattern]:
    """The model, and a pattern for the parts of a text that it segments on their own."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = f.read()
    pieces = SentencePieceProcessor(model_proto=model)
    if pieces.decode(pieces.encode(_PROBE)) != _PROBE:
        raise ValueError(f"{path} changes characters before it segments a text; only models that keep them are supported")
    crossing = any(MARKER in pieces.id_to_piece(i).lstrip(MARKER) for i in range(pieces.get_piece_size()))
    return model, re.compile(rb"(?s).+" if crossing else rb" +[^ ]*")


def _marked_words(text: bytes, pattern: re.Pattern) -> Iterator[list[bytes]]:
    """The words of a text, each with the spaces before it, for a megabyte of text at a time."""
    marked = b" " + text.replace(MARKER.encode(), b" ") if text else b""
    start = 0
    while start < len(marked):
        # A part ends where a word ends.
        space = marked.find(b" ", start + _PIECE) if pattern.pattern.startswith(b" ") else -1
        while space > 0 and marked[space - 1] == 32:
            space = marked.find(b" ", space + 1)
        end = len(marked) if space < 0 else space
        yield pattern.findall(marked, start, end)
        start = end


def _segmented(pieces: SentencePieceProcessor, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids, as little-endian 32-bit integers, and decoded text of each word."""
    # The model puts a marker before each text, which stands for the word's first space.
    ids = [found or [pieces.piece_to_id(MARKER)] for found in pieces.encode([w[1:].decode() for w in words], num_threads=1)]
    packed, texts = np.empty(len(words), object), np.empty(len(words), object)
    packed[:] = [np.array(i, "<u4").tobytes() for i in ids]
    texts[:] = [b" " + t.encode() for t in pieces.decode(ids, num_threads=1)] if ids else []
    return packed, texts


def _encode(model: bytes, pattern: re.Pattern, first: bytes, last: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                table, places, size, end = {}, [], 0, start
                while end < batch.num_rows and size < _GROUP_BYTES:
                    text = batch.column(1)[end].as_py() or b""
                    found = [
                        np.fromiter((table.setdefault(w, len(table)) for w in words), np.uint32, len(words))
                        for words in _marked_words(text, pattern)
                    ]
                    places.append(np.concatenate(found) if found else np.empty(0, np.uint32))
                    size, end = size + len(text), end + 1
                packed, texts = _segmented(pieces, list(table))
                columns = [
                    batch.column(0).slice(start, end - start),
                    pa.array([first + b"".join(packed[p]) + last for p in places], pa.binary()),
                    pa.array([b"".join(texts[p])[1:].decode() for p in places], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"])
                start = end

    return run


def encode_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_file: str | None = None, begin: bool = True, end: bool = True
) -> DataFrame:
    """(id, ids, decoded) of every row: the ids of its text as little-endian 32-bit integers, the form
    in which token files hold them, and the text that the ids stand for.

    Ids equal those of the sentencepiece library for the whole text. ``model_file`` defaults to
    ``$TOKENIZER_DIR/piece_bpe_32k.model``; it is read once, where the job is started. Null and empty
    texts have only the begin and end ids. Repeated rows each have their row in the result. Other
    columns are not read.
    """
    model, pattern = _load(model_file)
    pieces = SentencePieceProcessor(model_proto=model)
    first = np.array([pieces.bos_id()] * begin, "<u4").tobytes()
    last = np.array([pieces.eos_id()] * end, "<u4").tobytes()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary"))
    id_type = texts.schema["id"].dataType.simpleString()
    encoded = texts.mapInArrow(_encode(model, pattern, first, last), f"id {id_type}, ids binary, decoded string")
    return encoded.withColumnRenamed("id", id_col)
