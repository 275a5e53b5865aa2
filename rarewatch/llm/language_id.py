"""Language identification by compression.

Each language has a raw-content dictionary for zstandard: excerpts of labelled
texts in that language. A text is compressed once with every dictionary, and the
one that makes it smallest names the language. Where the best two sizes are too
close, the text is rejected.

The dictionaries are fitted on a bounded sample, ``docs_per_language`` documents
with ``excerpt_bytes`` each, and are the only thing that passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# ASCII letters in lower case; other ASCII becomes a space, so that digits, markup and case don't matter.
_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
_BLOCK = 4096  # each block starts from the dictionary alone, so a long text can't become its own dictionary
_GUESS = "struct<language: string, score: double, margin: double>"


def _plain(text: bytes) -> bytes:
    return b" ".join(text.translate(_LETTERS).split())


def fit_dictionaries(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 400,
    excerpt_bytes: int = 250,
) -> dict[str, bytes]:
    """A dictionary per language found in ``labelled``, the most frequent language first; rows
    without text, letters or label are left out. The sample is fixed by a hash of the text, so reruns and repartitioned tables give the same dictionaries."""
    usable = labelled.filter(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text")
    )
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return {}
    # About twice the documents needed, so that a frequent language isn't sorted as a whole.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 2 * docs_per_language / n))])
    order = Window.partitionBy("lang").orderBy("key")
    texts = (
        usable.filter(F.pmod("key", F.lit(1 << 32)) < F.element_at(share, F.col("lang")) * (1 << 32))
        .withColumn("n", F.row_number().over(order))
        .filter(F.col("n") <= docs_per_language)
        .select("lang", "key", F.substring("text", 1, excerpt_bytes).cast("binary").alias("text"))
    )
    parts: dict[str, list[bytes]] = {}
    for row in texts.orderBy("lang", "key").toLocalIterator():
        parts.setdefault(row["lang"], []).append(_plain(bytes(row["text"])))
    return {lang: b" ".join(parts[lang]) for lang in sorted(parts, key=lambda x: (-counts[x], x))}


def _guess(dictionaries: dict[str, bytes], level: int):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = list(dictionaries)
        compressors = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            compressors.append(
                zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False)
            )
        for texts in batches:
            out = []
            for text in texts.to_pylist():
                if text is None or not names:
                    out.append(None)
                    continue
                plain = _plain(text)
                blocks = [plain[i : i + _BLOCK] for i in range(0, max(1, len(plain)), _BLOCK)]
                sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors], float)
                order = np.argsort(sizes, kind="stable")
                best, second = sizes[order[0]], sizes[order[1]] if len(order) > 1 else np.inf
                out.append(
                    {
                        "language": names[order[0]],
                        "score": float(1 / np.exp2(best - sizes).sum()),
                        "margin": float((second - best) / second) if np.isfinite(second) else 1.0,
                    }
                )
            yield pa.array(out, pa.struct([("language", pa.string()), ("score", pa.float64()), ("margin", pa.float64())]))

    return run


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", min_margin: float = 0.005, level: int = 5
) -> DataFrame:
    """``docs`` plus ``language``, ``score`` (0 to 1; each byte saved doubles the odds),
    ``margin`` (share of its size that the best dictionary saves against the next) and ``rejected``.

    A text that is null or without letters is ``und`` with score 0, and so is every text if
    there are no dictionaries. Equal sizes go to the more frequent language and are rejected.
    Columns of ``docs`` with these names are replaced.
    """
    guess = F.arrow_udf(_guess(dictionaries, level), _GUESS)
    text = F.col(text_col)
    return (
        docs.withColumn("_rw_guess", guess(F.when(text.rlike(r"\p{L}"), text).cast("binary")))
        .withColumns(
            {
                "language": F.coalesce("_rw_guess.language", F.lit("und")),
                "score": F.coalesce("_rw_guess.score", F.lit(0.0)),
                "margin": F.coalesce("_rw_guess.margin", F.lit(0.0)),
            }
        )
        .withColumn("rejected", F.col("margin") < min_margin)
        .drop("_rw_guess")
    )
