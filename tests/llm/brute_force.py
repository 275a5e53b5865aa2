"""Plain-Python versions of the text operators, to compare results with."""

import hashlib
import re
from collections import defaultdict

SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def without_shared_lines(docs, min_chars=40, min_docs=5):
    """{id: (lines, dropped, kept text)} for {id: text}."""
    holders = defaultdict(set)
    key = lambda line: lower_ascii(line).strip(SPACE)
    for doc, text in docs.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    out = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(holders[key(x)]) < min_docs or doc == max(holders[key(x)])]
        out[doc] = (len(lines), len(lines) - len(stay), "\n".join(stay))
    return out


def benchmark_hits(docs, items, window=13):
    """{id: (words, hit words, item ids)}."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))
    patterns = defaultdict(set)
    for item, text in items.items():
        found = split(text)
        for i in range(max(1, len(found) - window + 1)) if found else ():
            patterns[tuple(found[i : i + window])].add(str(item))
    out = {}
    for doc, text in docs.items():
        all_, hit, of = split(text), set(), set()
        for length in {len(p) for p in patterns}:
            for i in range(len(all_) - length + 1):
                if found := patterns.get(tuple(all_[i : i + length])):
                    of |= found
                    hit.update(range(i, i + length))
        out[doc] = (len(all_), len(hit), sorted(of))
    return out


def shingles(text, size):
    w = words(text)
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} - {()}


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def near_duplicate_components(docs, size, percent):
    """{id: (shingles, smallest id of its group)}, comparing all pairs that share a shingle."""
    sets = {d: shingles(t, size) for d, t in docs.items()}
    holders = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    common = defaultdict(int)
    for group in holders.values():
        for i, a in enumerate(group):
            for b in group[:i]:
                common[a, b] += 1
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    found = components(docs, links)
    return {d: (len(sets[d]), found[d]) for d in docs}
