"""Personal data by anchor expansion.

An Aho-Corasick automaton finds anchors: at-signs, plus signs, digits, web schemes and words that
announce an account. A small parser for each kind expands an anchor to the full span and checks it.
Every parser moves forward only, so the time is linear in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "address", "account")
_SCHEMES = ("http://", "https://", "ftp://")
_CUES = ("iban", "account", "acct", "passport", "ssn")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9.]+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"[^\s<>\"']+")
_ACCOUNT = re.compile(r"[ \t:#=.-]{1,4}([A-Za-z]{0,4}[0-9][A-Za-z0-9-]{4,33})")


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in digits]
    return sum(values[-1::-2] + [v * 2 - 9 * (v > 4) for v in values[-2::-2]]) % 10 == 0


def _ips(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Groups of four numbers between single dots, from left to right."""
    group: list[tuple[int, int]] = []
    for number in text[start:end].split("."):
        group = [*group, (start, start + len(number))] if number else []
        start += len(number) + 1
        if len(group) == 4:
            if all(b - a <= 3 or len(text[a:b].lstrip("0")) <= 3 for a, b in group) and all(int(text[a:b][-3:]) <= 255 for a, b in group):
                yield group[0][0], group[3][1]
            group = []


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) in order; spans of one kind don't overlap."""
    found, done = [], dict.fromkeys(("email", "ip", "card", "phone", "address"), 0)
    for last, anchor in anchors.iter(text):
        if anchor == "0":
            if last >= done["ip"]:
                done["ip"] = _DOTTED.match(text, last).end()
                found += [(a, 1, b) for a, b in _ips(text, last, done["ip"])]
            if last >= done["card"] and (m := _DIGITS.match(text, last)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                    found.append((last, 2, m.end()))
        elif anchor == "@":
            start = last
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                done["email"] = m.end()
                found.append((start, 0, m.end()))
        elif anchor == "+":
            if last >= done["phone"] and (m := _PHONE.match(text, last)):
                done["phone"] = m.end()
                if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                    found.append((last, 3, m.end()))
        elif anchor in _SCHEMES:
            start = last + 1 - len(anchor)
            if start >= done["address"] and (m := _ADDRESS.match(text, last + 1)):
                end = last + 1 + len(m[0].rstrip(".,;:!?)]}"))
                done["address"] = m.end()
                if end > last + 1:
                    found.append((start, 4, end))
        elif (m := _ACCOUNT.match(text, last + 1)) and sum(map(str.isdigit, m[1])) >= 4:
            found.append((m.start(1), 5, m.end(1)))
    return sorted(set(found))


def _scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, "0")
    for word in ("@", "+", *_SCHEMES, *(form for cue in _CUES for form in (cue, cue.upper(), cue.title()))):
        anchors.add_word(word, word)
    anchors.make_automaton()
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for texts in batches:
        spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t, anchors)] if t else [] for t in texts.to_pylist()]
        yield pa.array(spans, pa.list_(kind))


def find_personal_data(docs: DataFrame, text_col: str = "text", output_col: str = "personal_data") -> DataFrame:
    """``docs`` plus an array of (kind, start, end) in code points, end exclusive, ordered by start.

    Kinds are those of ``KINDS``. A null or empty text has none. A column named ``output_col`` is replaced.
    """
    scan = F.arrow_udf(_scan, "array<struct<kind: string, start: bigint, end: bigint>>")
    return docs.withColumn(output_col, scan(F.col(text_col)))
