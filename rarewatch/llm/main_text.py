"""Main text of web pages by wrapper induction.

A page is a tree of containers (sections, lists, tables and the like) that hold text. Pages of the
same host are aligned two by two with simple tree matching: what stays the same is template, what
differs is a slot. The text of all slots of a host is its pages' main text, without lists of links
and the parts that serve other ends (menus, forms, adverts, comments and so on).

The pages of a host are brought together and each is aligned with the next; those of a large host
form many groups, so a host may have any number of pages.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.config import materialize

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|select|button|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_CONTAINERS = frozenset("html head body main article section div nav header footer aside form ul ol table figure dialog details".split())
_INLINE = frozenset("a abbr b bdi bdo cite code del em font i ins kbd mark q s samp small span strike strong sub sup u var wbr".split())
_OTHER_TAGS = frozenset("head nav footer aside form dialog".split())
# Words in the class, id or role of a container that serves another end than the article.
_OTHER_NAMES = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie
    cookies disqus footer header masthead menu nav navbar navigation newsletter notice pagination popup promo recommended related
    reply replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_LARGE_HOST, _GROUP = 1_000, 100  # pages


class Container:
    __slots__ = ("name", "path", "other", "parts", "children", "link_chars", "chars")

    def __init__(self, name: str, path: str, other: bool):
        self.name, self.path, self.other = name, path, other
        self.parts: list = []  # texts and containers in page order
        self.children: list[Container] = []
        self.chars = self.link_chars = 0

    def own_text(self) -> str:
        return "".join(p for p in self.parts if isinstance(p, str))


def parse(page: str) -> Container:
    """The page's containers. Missing end tags are closed by their parent's; stray end tags are ignored."""
    root = Container("", "", False)
    open_, links, at = [root], 0, 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            _add(open_[-1], page[at : token.start()], links)
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            links = 0 if token[2] else 1
        if tag not in _CONTAINERS:
            if tag not in _INLINE and (tag or token[1]):
                open_[-1].parts.append(" ")
            continue
        links = 0
        if token[2]:
            if any(c.name.partition(".")[0] == tag for c in open_[1:]):
                while open_.pop().name.partition(".")[0] != tag:
                    pass
                open_[-1].parts.append(" ")
            continue
        words = [w for m in _NAMES.finditer(token[4]) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()) if w]
        parent = open_[-1]
        name = ".".join([tag, *words])
        in_article = any(c.name.partition(".")[0] in ("article", "main") for c in open_)
        other = parent.other or tag in _OTHER_TAGS or tag == "header" and not in_article or not _OTHER_NAMES.isdisjoint(words)
        made = Container(name, f"{parent.path}/{name}", other)
        parent.parts += [" ", made]
        parent.children.append(made)
        if not token[4].endswith("/"):
            open_.append(made)
    if at < len(page):
        _add(open_[-1], page[at:], links)
    return root


def _add(to: Container, text: str, links: int) -> None:
    to.parts.append(text)
    n = len(text.strip())
    to.chars += n
    to.link_chars += n if links else 0


def match(a: Container, b: Container) -> tuple[int, list[tuple[Container, Container]]]:
    """Simple tree matching: the most pairs of equally named containers that keep order and ancestry."""
    if a.name != b.name:
        return 0, []
    best: list[tuple[int, list]] = [(0, [])] * (len(b.children) + 1)
    for x in a.children:
        row = [(0, [])]
        for j, y in enumerate(b.children):
            options = [row[-1], best[j + 1]]
            if x.name == y.name:
                size, pairs = match(x, y)
                options.append((best[j][0] + size, best[j][1] + pairs))
            row.append(max(options, key=lambda o: o[0]))
        best = row
    return best[-1][0] + 1, [*best[-1][1], (a, b)]


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By host and container: characters outside links, and how much more often its text differs from the next page's than not.

    Pages come sorted by group. Repeated pages tell nothing, nor does a page alone in its group."""
    group, last, last_page, first = None, None, None, True
    for batch in batches:
        sums: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0])
        for host, part, page in zip(*(batch.column(c).to_pylist() for c in ("host", "part", "html"))):
            if (host, part) != group:
                group, last, last_page, first = (host, part), parse(page), page, True
                continue
            if page == last_page:
                continue
            tree = parse(page)
            pairs = match(last, tree)[1]
            sides = [(tree, {id(new): old for old, new in pairs})]
            if first:
                sides.append((last, {id(old): new for old, new in pairs}))
            for side, partners in sides:
                for c in _all(side):
                    if c.path and c.chars and not c.other:
                        partner = partners.get(id(c))
                        found = sums[host, c.path]
                        found[0] += c.chars - 2 * c.link_chars
                        # A container that only one of the pages has may be of either kind.
                        found[1] += 0 if partner is None else 1 if partner.own_text() != c.own_text() else -1
            last, last_page, first = tree, page, False
        columns = [[k[0] for k in sums], [k[1] for k in sums], [v[0] for v in sums.values()], [v[1] for v in sums.values()]]
        types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["host", "path", "chars", "differs"])


def _all(tree: Container) -> Iterator[Container]:
    yield tree
    for child in tree.children:
        yield from _all(child)


def _text(container: Container, slots: frozenset[str] | None = None) -> str:
    """Text of the container and those in it, as far as they are ``slots``."""
    own = slots is None or container.path in slots
    return "".join((p if own else " ") if isinstance(p, str) else "" if p.other else _text(p, slots) for p in container.parts)


def _without_template(tree: Container) -> str:
    """Text of the article around the page's fullest container, or else of that container."""
    fullest = max((c for c in _all(tree) if not c.other), key=lambda c: c.chars - 2 * c.link_chars)
    around = [c for c in _all(tree) if c.name.partition(".")[0] in ("article", "main") and any(x is fullest for x in _all(c))]
    return _text(around[0] if around else fullest)


def _extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    last, slots = None, frozenset()
    for pages, paths in batches:
        out = []
        for page, joined in zip(pages.to_pylist(), paths.to_pylist()):
            if joined != last:
                last, slots = joined, frozenset((joined or "").split("\n")) - {""}
            tree = parse(page or "")
            text = _text(tree, slots)
            if not text.strip():  # a page without a neighbour, or of another make than its host's
                text = _without_template(tree)
            out.append(" ".join(html.unescape(text).split()))
        yield pa.array(out, pa.string())


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", output_col: str = "text") -> DataFrame:
    """``pages`` plus the main text: character references decoded, white space runs as one space.

    A null or empty page has an empty text. Pages without a host in their address are one host.
    A column named ``output_col`` is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    texts = pages.select(host.alias("host"), F.coalesce(html_col, F.lit("")).alias("html"), F.xxhash64(url_col, html_col).alias("key"))
    large = texts.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / _GROUP).alias("parts")).filter(F.col("parts") > _LARGE_HOST // _GROUP)
    grouped = texts.join(F.broadcast(large), "host", "left").withColumn("part", F.pmod("key", F.coalesce("parts", F.lit(1))))
    slots = (
        grouped.repartition("host", "part")
        .sortWithinPartitions("host", "part", "key")
        .select("host", "part", "html")
        .mapInArrow(_slots, "host string, path string, chars long, differs long")
        .groupBy("host", "path")
        .agg(F.sum("chars").alias("chars"), F.sum("differs").alias("differs"))
        .filter("chars > 0 and differs >= 0")
    )
    paths = F.array_join(F.sort_array(F.collect_list("path")), "\n")
    wrappers = materialize(slots.groupBy(F.col("host").alias("_rw_host")).agg(paths.alias("_rw_paths")), "wrappers")
    extract = F.arrow_udf(_extract, "string")
    return (
        pages.withColumn("_rw_host", host)
        .join(wrappers, "_rw_host", "left")
        .withColumn(output_col, extract(F.col(html_col), F.col("_rw_paths")))
        .drop("_rw_host", "_rw_paths")
    )
