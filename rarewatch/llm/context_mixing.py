"""Text scores by logistic context mixing.

A word is coded by 16 bits of its hash and its count among the words with the same bits. The bits
are predicted one by one. For each of the first eight, four predictors (the word alone, and the
word given a hashed one, two or three places before it) are combined in the logistic domain. Their
weights come from a set that a gate chooses by the bit's place and by whether the predictors agree,
and a map from predicted to seen frequencies refines the result. Weights and map are fitted to all
training texts. Every text starts from them, and after every 16 words they follow what was seen. The
rest of the word follows from counts. The sum is the text's probability, from which its bits per byte
follow.

All training words are counted. Tasks exchange counts, never texts: a chunk of documents asks once
for each distinct word, and the predictors are tables of fixed size that every task adds up.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.config import materialize, num_slices
from rarewatch.llm.text import word_hashes

_CHUNK_BYTES = 4 << 20
_END = 0x9E3779B97F4A7C15  # stands for the end of a text
_CODES = 1 << 16
_CLASSES, _BACK = 1 << 12, (1, 2, 3)
_PARTS = 64  # of the predictors' tables, for adding them up
_BLOCK = 16  # words between two updates
_TOGETHER = 256  # texts scored side by side
_UNSEEN = 0.1  # added to every count
_RATE = np.float32(0.002)
_PLACES = np.arange(8)
_WEIGHTS = np.repeat([1.0, 0.7, 0.5, 0.4], 16).reshape(4, 16)  # where fitting starts, by predictor and gate
_STEPS = 2  # of Newton's method
_CELLS = 8 * 33  # of the map: by place and rounded prediction
_CENTRES = np.tile(np.arange(-16, 17) / 2, 8)
_FIRM = 400.0  # observations that a start value counts for

_CHUNK = (
    "chunk long, ids array<long>, n_bytes array<long>, train array<boolean>, n_tokens array<long>, words binary, places binary, n_train binary"
)


def _squeezed(values: np.ndarray) -> bytes:
    """Small non-negative integers, compressed with their bytes in order of weight."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _unsqueezed(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4")[:, 0]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in chunks, their words as places in the chunk's list of distinct words."""
    number, docs, size = TaskContext.get().partitionId() << 32, [], 0

    def packed() -> pa.RecordBatch:
        ids, n_bytes, train, tokens = zip(*docs)
        lengths = np.array([len(t) for t in tokens])
        words, places, n = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")  # frequent words get small numbers, which compress well
        words, places = words[order], np.argsort(order)[places]
        n_train = np.bincount(places[np.repeat(np.array(train), lengths)], minlength=len(words))
        row = [number, ids, n_bytes, train, lengths, words.tobytes(), _squeezed(places), n_train.astype(np.int64).tobytes()]
        types = [pa.int64(), *map(pa.list_, (pa.int64(), pa.int64(), pa.bool_(), pa.int64())), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], [c.split()[0] for c in _CHUNK.split(", ")])

    for batch in batches:
        for doc, text, train in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "train"))):
            text = text or b""
            docs.append((doc, len(text), train, np.append(word_hashes(text.lower().split()), np.uint64(_END))))
            size += len(text) + 64
            if size >= _CHUNK_BYTES:
                yield packed()
                number, docs, size = number + 1, [], 0
    if docs:
        yield packed()


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, words, n in zip(*(batch.column(c).to_pylist() for c in ("chunk", "words", "n_train"))):
            word = np.frombuffer(words, np.int64)
            arrays = [np.full(len(word), chunk), np.arange(len(word), dtype=np.int32), word, np.frombuffer(n, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["chunk", "place", "word", "n"])


def _contexts(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """For each distance, the class of the word so far back in the same text; 0 before its start."""
    classes = (words >> np.uint64(20)).astype(np.int64) & (_CLASSES - 1)
    position = np.arange(len(words)) - np.repeat(starts, lengths)
    out = []
    for back in _BACK:
        before = np.zeros(len(words), np.int64)
        before[back:] = classes[:-back]
        before[position < back] = 0
        out.append(before)
    return out


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the first eight bits of a word follow each class, summed over the task."""
    counts = np.zeros((len(_BACK), _CLASSES * 256), np.int64)
    for batch in batches:
        for words, places, lengths, train in zip(*(batch.column(c).to_pylist() for c in ("words", "places", "n_tokens", "train"))):
            tokens, lengths = np.frombuffer(words, np.uint64)[_unsqueezed(places)], np.array(lengths)
            learn = np.repeat(np.array(train), lengths)
            top = (tokens >> np.uint64(56)).astype(np.int64)
            for total, context in zip(counts, _contexts(tokens, np.cumsum(lengths) - lengths, lengths)):
                total += np.bincount((context * 256 + top)[learn], minlength=counts.shape[1])
    parts = [_squeezed(p) for p in counts.reshape(_PARTS, -1)]  # a task has far fewer than 2**32 words
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(_PARTS, dtype=np.int32)), pa.array(parts, pa.binary())], ["part", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            sums[part] = sums.get(part, 0) + _unsqueezed(counts).astype(np.int64)
    arrays = [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())]
    yield pa.RecordBatch.from_arrays(arrays, ["part", "counts"])


def _stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _one_bits(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node of the tree over 256 leaves: the weight below it, and below its right branch."""
    nodes = np.zeros((*leaves.shape[:-1], 512))
    nodes[..., 256:] = leaves
    for node in range(255, 0, -1):
        nodes[..., node] = nodes[..., 2 * node] + nodes[..., 2 * node + 1]
    return nodes[..., :256], nodes[..., 1::2]


def _path(top: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that lead to each leaf, and the bit that comes at each; eight for each leaf."""
    return ((top[:, None] + 256) >> (8 - _PLACES)).ravel(), ((top[:, None] >> (7 - _PLACES)) & 1).ravel()


def _cells(mixed: np.ndarray, place: np.ndarray | int) -> np.ndarray:
    return place * 33 + 16 + np.rint(mixed * 2).clip(-16, 16).astype(np.int64)


class Mixer:
    """The trained tables, and the scoring of texts with them."""

    def __init__(self, code_weights: np.ndarray, contexts: np.ndarray):
        """``code_weights``: smoothed counts of the 16-bit codes; ``contexts``: counts by distance, class and first eight bits."""
        self.code_weights = code_weights
        top = code_weights.reshape(256, 256).sum(axis=1)
        self.log_top = np.log(top)
        all_, ones = _one_bits(top)
        alone = np.clip(ones / np.maximum(all_, 1e-9), 1e-6, 1 - 1e-6)
        self.alone = _stretch(alone).astype(np.float32)

        def given(all_: np.ndarray, ones: np.ndarray) -> np.ndarray:
            return (_stretch(np.clip((ones + 8 * alone) / (all_ + 8), 1e-6, 1 - 1e-6)) - self.alone).astype(np.float32)

        all_, ones = _one_bits(contexts.reshape(len(_BACK), _CLASSES, 256))
        self.given = given(all_, ones)
        # What the predictors say of a training word's bit, 0 or 1, when that word itself isn't counted.
        self.given_others = np.stack([given(all_ - 1, ones - bit) for bit in range(2)], axis=1)
        self.weights, self.frequencies = _WEIGHTS, _squash(_CENTRES)

    def training_sums(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Slope and curvature of the log-probability by gate, and what the map sees, summed over training texts."""
        top = (words >> np.uint64(56)).astype(np.int64)
        contexts = [c * 256 for c in _contexts(words, np.cumsum(lengths) - lengths, lengths)]
        slope, curve, seen, hits = np.zeros((16, 4)), np.zeros((16, 4, 4)), np.zeros(_CELLS), np.zeros(_CELLS)
        weights, inputs = self.weights.astype(np.float32), np.empty((4, len(words)), np.float32)
        for place in range(8):
            node, bit = (top + 256) >> (8 - place), (top >> (7 - place)) & 1
            self.alone.take(node, out=inputs[0], mode="clip")
            node += bit * (_CLASSES * 256)
            for table, context, x in zip(self.given_others, contexts, inputs[1:]):
                table.take(context + node, out=x, mode="clip")
            agree = (inputs[1] > 0) == (inputs[2] > 0)
            mixed = np.where(agree, weights[:, 2 * place + 1] @ inputs, weights[:, 2 * place] @ inputs).clip(-12, 12)
            p = _squash(mixed)
            for gate, chosen in ((2 * place, ~agree), (2 * place + 1, agree)):
                slope[gate] = inputs @ ((bit - p) * chosen).astype(np.float32)
                curve[gate] = (inputs * (p * (1 - p) * chosen)) @ inputs.T
            cell = _cells(mixed, place)
            seen += np.bincount(cell, minlength=_CELLS)
            hits += np.bincount(cell[bit > 0], minlength=_CELLS)
        return np.concatenate([slope.ravel(), curve.ravel(), seen, hits])

    def step(self, sums: np.ndarray) -> None:
        """One step of Newton's method; where little was seen, the weights stay near their start."""
        slope, curve = sums[:64].reshape(16, 4), sums[64:320].reshape(16, 4, 4)
        pull = slope - (self.weights - _WEIGHTS).T * _FIRM
        self.weights = self.weights + np.linalg.solve(curve + _FIRM * np.eye(4), pull[..., None])[..., 0].T

    def refine(self, sums: np.ndarray) -> None:
        seen, hits = sums[320:].reshape(2, _CELLS)
        self.frequencies = (hits + _FIRM * _squash(_CENTRES)) / (seen + _FIRM)

    def log_probability(self, words: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
        """For each text, the natural logarithm of the probability of the first eight bits of each word in turn.

        The texts follow each other in ``words``; without ``lengths`` they are one text."""
        lengths = np.array([len(words)]) if lengths is None else lengths
        starts = np.cumsum(lengths) - lengths
        top = (words >> np.uint64(56)).astype(np.int64)
        contexts = _contexts(words, starts, lengths)
        out, longest = np.zeros(len(lengths)), np.argsort(-lengths, kind="stable")
        for first in range(0, len(lengths), _TOGETHER):
            texts = longest[first : first + _TOGETHER]
            out[texts] = self._side_by_side(top, contexts, starts[texts], lengths[texts])
        return out

    def _side_by_side(self, top: np.ndarray, contexts: list[np.ndarray], starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """``log_probability`` of texts from the longest to the shortest, each with weights and a map of its own."""
        weights = [np.tile(w, len(lengths)) for w in self.weights.astype(np.float32)]
        seen, hits = np.full(len(lengths) * _CELLS, _FIRM), np.tile(_FIRM * self.frequencies, len(lengths))
        total = np.zeros(len(lengths))
        for start in range(0, lengths[0], _BLOCK):
            n = np.minimum(lengths[: np.count_nonzero(lengths > start)] - start, _BLOCK)
            text = np.repeat(np.arange(len(n)), n)
            at = np.arange(len(text)) + np.repeat(starts[: len(n)] + start - (np.cumsum(n) - n), n)
            node, bit = _path(top[at])
            inputs = [self.alone.take(node)]
            inputs += [table.take(np.repeat(context[at] * 256, 8) + node) for table, context in zip(self.given, contexts)]
            gate = (text[:, None] * 16 + _PLACES * 2).ravel() + ((inputs[1] > 0) == (inputs[2] > 0))
            mixed = sum(x * w.take(gate) for x, w in zip(inputs, weights)).clip(-12, 12)
            cell = _cells(mixed, (text[:, None] * 8 + _PLACES).ravel())
            centre = np.rint(mixed * 2).clip(-16, 16) / 2
            refined = mixed + ((_stretch(hits.take(cell) / seen.take(cell)) - centre) / 2).astype(np.float32)
            sign = (2 * bit - 1).astype(np.float32)
            right = _squash(sign * refined)  # the probability of the bit that comes
            total[: len(n)] += np.bincount(text, np.log(right.reshape(-1, 8).prod(axis=1, dtype=float)), len(n))
            going = np.count_nonzero(lengths > start + _BLOCK)
            if not going:
                break  # nothing comes that could be learned for
            last = 8 * _BLOCK * going  # texts that go on have a full block, and come first
            gate, cell, error = gate[:last], cell[:last], (_RATE * sign * (1 - right))[:last]
            for x, w in zip(inputs, weights):
                w[: going * 16] += np.bincount(gate, error * x[:last], going * 16).astype(np.float32)
            seen[: going * _CELLS] += np.bincount(cell, minlength=going * _CELLS)
            hits[: going * _CELLS] += np.bincount(cell, bit[:last], going * _CELLS)
        return total


def _training_sums(model, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, sums = copy(model.value), 0
        mixer.weights = weights
        for batch in batches:
            for words, places, lengths, train in zip(*(batch.column(c).to_pylist() for c in ("words", "places", "n_tokens", "train"))):
                lengths, train = np.array(lengths), np.array(train)
                tokens = np.frombuffer(words, np.uint64)[_unsqueezed(places)][np.repeat(train, lengths)]
                if len(tokens):
                    sums = sums + mixer.training_sums(tokens, lengths[train])
        if np.ndim(sums):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)], ["part", "sum"])

    return run


def _fit(mixer: Mixer, chunks: DataFrame) -> None:
    """Fit the mixer's weights, then its map, to all training texts."""
    model = chunks.sparkSession.sparkContext.broadcast(mixer)
    for step in range(_STEPS + 1):
        found = chunks.mapInArrow(_training_sums(model, mixer.weights), "part int, sum double").groupBy("part").agg(F.sum("sum").alias("sum")).toPandas()
        sums = np.zeros(320 + 2 * _CELLS)
        sums[found["part"]] = found["sum"]
        mixer.step(sums) if step < _STEPS else mixer.refine(sums)
    model.destroy()
    del mixer.given_others


def _score(model, n_train: int, n_distinct: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = model.value
        for batch in batches:
            for row in range(batch.num_rows):
                ids, n_bytes, lengths, words, places = (batch.column(c)[row].as_py() for c in ("ids", "n_bytes", "n_tokens", "words", "places"))
                words, places = np.frombuffer(words, np.uint64), _unsqueezed(places)
                count = np.zeros(len(words))
                found = batch.column("found")[row].values
                if found is not None:
                    count[found.field("place").to_numpy(zero_copy_only=False)] = found.field("n").to_numpy(zero_copy_only=False)
                code = (words >> np.uint64(48)).astype(np.int64)
                own = np.log(count + _UNSEEN)
                after_top = own - mixer.log_top[code >> 8]  # of a word, given its first eight bits
                ends = np.cumsum(lengths)
                per_doc = lambda value: np.add.reduceat(value[places], ends - lengths)
                base = (per_doc(own) - np.array(lengths) * np.log(n_train + _UNSEEN * (n_distinct + 1))) / np.log(10)
                top = mixer.log_probability(words[places], np.array(lengths))
                score = (top + per_doc(after_top)) / np.log(10)
                bits = -score / np.log10(2) / np.maximum(1, n_bytes)
                columns = [ids, lengths, per_doc((count > 0).astype(np.int64)), base, score, bits]
                names = ["id", "n_tokens", "n_known", "base_score", "score", "bits_per_byte"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64() if i > 2 else pa.int64()) for i, c in enumerate(columns)], names)

    return run


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) for each row of ``docs``.

    The model learns from the rows where ``train`` holds. Tokens are words between ASCII white space,
    ASCII letters in lower case, and one end of text. ``base_score`` is the log10 probability by smoothed
    word counts alone, ``score`` by the mixed model. A null text is empty: its only token is the end.
    Without training rows every word is unseen. Repeated rows are texts of their own.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    chunks = materialize(rows.mapInArrow(_chunks, _CHUNK), "text-chunks")
    asked = chunks.select("chunk", "words", "n_train").mapInArrow(_distinct_words, "chunk long, place int, word long, n long")
    counts = materialize(asked.filter("n > 0").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")

    code = F.shiftrightunsigned("word", 48).cast("int").alias("code")
    by_code = counts.groupBy(code).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).toPandas()  # at most 65,536 rows
    weights = np.full(_CODES, _UNSEEN)
    weights[by_code["code"]] += by_code["n"] + _UNSEEN * by_code["distinct"]
    n_train, n_distinct = int(by_code["n"].sum()), int(by_code["distinct"].sum())
    texts = chunks.select("words", "places", "n_tokens", "train")
    tables = (
        texts.mapInArrow(_count_contexts, "part int, counts binary")
        .repartition(min(_PARTS, num_slices(spark)), "part")
        .mapInArrow(_add_up, "part int, counts binary")
    )
    parts = {r["part"]: np.frombuffer(r["counts"], np.int64) for r in tables.toLocalIterator()}
    contexts = np.concatenate([parts[i] for i in range(_PARTS)]) if parts else np.zeros(len(_BACK) * _CLASSES * 256)
    mixer = Mixer(weights, contexts)
    _fit(mixer, texts)
    model = spark.sparkContext.broadcast(mixer)

    answers = asked.select("chunk", "place", "word").join(counts, "word").groupBy("chunk").agg(F.collect_list(F.struct("place", "n")).alias("found"))
    scored = chunks.drop("train", "n_train").join(answers, "chunk", "left")
    schema = "id long, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
    return scored.mapInArrow(_score(model, n_train, n_distinct), schema).select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte"
    )
