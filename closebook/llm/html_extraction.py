"""Main text of web pages by wrapper induction over the pages of a host.

1. Every page is parsed into a tree of its block elements.  Scripts, styles, menus,
   forms, notices, adverts and comments, known by their tag, class or id, are left
   out of it.
2. The tree is aligned with those of a few other pages of the same host by *simple tree
   matching*.  Pages of another layout hardly align and have no say.  Aligned text that is the same on both pages belongs to the template;
   text that varies is content.
3. The votes are summed per host and path of the tree.  They give the host's content
   region, the article that holds nearly all text that varies or else the smallest
   element around all such text, and the paths outside an article that hold only template.
4. Every page's text is read from its host's region.

What is shuffled are hashes and lengths of blocks and sums per host and path; the
pages themselves are only read.  Pages of a busy host are aligned one by one with
the same reference pages, so no task needs a host's pages together.

White space inside a block becomes one space; blocks are joined by a line break.

Defined cases: a null or empty page has an empty text; a page whose host has no
other page, or none that differs, is read by the tags alone; a null or malformed
address counts as a host without other pages; repeated rows are read each on its own.
"""

from __future__ import annotations

import hashlib
import html
import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.common import materialise, read

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
RAW = frozenset("script style noscript template textarea title svg math iframe object canvas audio video".split())
SKIPPED = frozenset("nav footer aside form menu dialog head button select option label".split())
VOID = frozenset("hr br img input meta link area base col embed source track wbr".split())
ARTICLE = frozenset(["article", "main"])
#: Words in a class, id or role that mark parts around an article.
MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert popup "
    "modal overlay newsletter subscribe subscription signup login comment comments disqus reply replies respond sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs pagination pager share sharing social related recommended footer header masthead toolbar search widget".split()
)
#: Elements that end at the start of another element of the given kinds.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*+"|'[^']*+'|[^'">])*+(?=>)|[^>]*+)>""", re.S)
MARKED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
SPACE = re.compile(r"\s+")
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)"
#: Elements nested deeper than this belong to the last one above it; their text stays.
DEEPEST = 200
#: Pages of a host that each of its pages is aligned with.
REFERENCES = 3
#: Up to this many hosts' regions (about 100 bytes each) are sent to the pages; more are joined by a shuffle.
SENT_HOSTS = 1_000_000

Block = tuple[str, str]


def blocks(page: str | None) -> list[Block]:
    """(path, text) of every block that is not known to stand around the article."""
    page = page or ""
    out: list[Block] = []
    held: list[str] = []
    stack: list[tuple[str, str, bool]] = [("", "", False)]
    opened: Counter[str] = Counter()
    at, last = 0, page.rfind(">") + 1

    def flush() -> None:
        if held:
            text = SPACE.sub(" ", html.unescape("".join(held))).strip()
            held.clear()
            if text and not stack[-1][2]:
                out.append((stack[-1][1], text))

    while True:
        tag = TAG.search(page, at, last)
        if not stack[-1][2]:
            held.append(page[at : tag.start() if tag else len(page)])
        if tag is None:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in RAW and not tag[1]:
            if not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            held.append(" ")
        elif name == "br":
            held.append(" ")
        elif name in BLOCKS or name in SKIPPED:
            if name in BLOCKS:
                flush()
            if tag[1]:
                if opened[name]:
                    flush()
                    while stack[-1][0] != name:
                        opened[stack.pop()[0]] -= 1
                    opened[stack.pop()[0]] -= 1
            elif name not in VOID:
                if stack[-1][0] == "p" and name in BLOCKS:
                    opened[stack.pop()[0]] -= 1
                if name in CLOSED_BY.get(stack[-1][0], ()):
                    opened[stack.pop()[0]] -= 1
                marks = " ".join(a or b or c for a, b, c in MARKED.findall(tag[3])).lower() if tag[3] else ""
                inside = any(part in stack[-1][1].split("/") for part in ARTICLE)
                skipped = stack[-1][2] or name in SKIPPED or (name == "header" and not inside)
                if marks and name not in ARTICLE and name != "body":
                    words = set(re.split(r"[^a-z]+", marks))
                    skipped = skipped or bool(words & (MARKS - {"header"} if inside else MARKS))
                label = name if not marks or name in ARTICLE else f"{name}.{re.sub('[^a-z]+', '-', marks)[:30]}"
                flush()
                stack.append((name, f"{stack[-1][1]}/{label}" if len(stack) < DEEPEST else stack[-1][1], skipped))
                opened[name] += 1
    flush()
    return out


Node = list  # [label, children, hash of its text or else of its shape, length]


def tree(paths: list[str], prints: list[int], sizes: list[int]) -> Node:
    """The tree of a page's blocks; each block is a leaf under its path."""
    root: Node = ["", [], 0, 0]
    open_nodes, before = [root], [""]
    for path, mark, size in zip(paths, prints, sizes, strict=True):
        parts = path.split("/")
        same = 0
        while same < min(len(parts), len(before)) - 1 and parts[same] == before[same]:
            same += 1
        same = max(same, 1)
        del open_nodes[same:]
        for part in parts[same:]:
            node: Node = [part, [], 0, 0]
            open_nodes[-1][1].append(node)
            open_nodes.append(node)
        open_nodes[-1][1].append(["#", [], mark, size, path])
        before = parts
    _shape(root)
    return root


def _shape(node: Node) -> int:
    """A hash of a node's labels without its texts, kept in the nodes that have children."""
    if not node[1]:
        return 0
    node[2] = hash((node[0], *map(_shape, node[1])))
    return node[2]


def aligned(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: size of the largest order-preserving match below two equal labels, and its leaves."""
    sizes: dict[tuple[int, int], int] = {}
    return _overlap(a, b, sizes), _leaves(a, b, sizes)


def _kind(node: Node) -> int:
    return node[2] if node[1] else 0


def _same_start(ours: list[Node], theirs: list[Node]) -> int:
    """How many children in front have the same shapes; matching these with each other is never worse than another match."""
    return next((i for i, (x, y) in enumerate(zip(ours, theirs)) if x[0] != y[0] or _kind(x) != _kind(y)), min(len(ours), len(theirs)))


def _overlap(a: Node, b: Node, sizes: dict[tuple[int, int], int]) -> int:
    """The size of the match, which depends on shapes alone and is kept in ``sizes``."""
    if a[0] != b[0]:
        return 0
    if not a[1] or not b[1]:
        return 1
    key = (a[2], b[2])
    if key not in sizes:
        start = _same_start(a[1], b[1])
        rest = a[1][start:], b[1][start:]
        sizes[key] = 1 + sum(_overlap(x, y, sizes) for x, y in zip(a[1][:start], b[1])) + (_Table(*rest, sizes).total if all(rest) else 0)
    return sizes[key]


def _leaves(a: Node, b: Node, sizes: dict[tuple[int, int], int]) -> list[tuple[Node, Node]]:
    if a[0] != b[0]:
        return []
    if not a[1] and not b[1]:
        return [(a, b)]
    start = _same_start(a[1], b[1])
    rest = a[1][start:], b[1][start:]
    pairs = [*zip(a[1][:start], b[1]), *(_Table(*rest, sizes).pairs() if all(rest) else ())]
    return [leaf for x, y in pairs for leaf in _leaves(x, y, sizes)]


class _Table:
    """The best order-preserving match of two lists of nodes.

    Of the table of sizes, every few rows are kept and the others are made again when the
    match is read from it, so that memory grows with a list's length to the power of 1.5.
    """

    def __init__(self, ours: list[Node], theirs: list[Node], sizes: dict[tuple[int, int], int]) -> None:
        self.ours, self.theirs = ours, theirs
        rows, columns = ({(x[0], _kind(x)): x for x in nodes} for nodes in (ours, theirs))
        place = {kind: i for i, kind in enumerate(columns)}
        at = [place[y[0], _kind(y)] for y in theirs]
        # Arrays are faster for long rows and lists for short ones; the numbers are the same.
        self.long = len(theirs) > 100
        self.gains = {}
        for kind, x in rows.items():
            gain = [_overlap(x, y, sizes) if x[0] == y[0] else 0 for y in columns.values()]
            self.gains[kind] = np.array(gain)[at] if self.long else [gain[i] for i in at]
        self.step = math.isqrt(len(ours)) + 1
        self.kept = [np.zeros(len(theirs) + 1, np.int64) if self.long else [0] * (len(theirs) + 1)]
        row = self.kept[0]
        for i in range(len(ours)):
            row = self._next(i, row)
            if (i + 1) % self.step == 0:
                self.kept.append(row)
        self.total = int(row[-1])

    def _next(self, i: int, above: np.ndarray | list[int]) -> np.ndarray | list[int]:
        gain = self.gains[self.ours[i][0], _kind(self.ours[i])]
        if not self.long:
            return [0, *accumulate(map(max, above[1:], map(add, above, gain)), max)]
        row = np.zeros_like(above)
        np.maximum.accumulate(np.maximum(above[1:], above[:-1] + gain), out=row[1:])
        return row

    def pairs(self) -> list[tuple[Node, Node]]:
        found, j, end = [], len(self.theirs), len(self.ours)
        for block in range((end - 1) // self.step, -1, -1):
            first = block * self.step
            rows = [self.kept[block]]
            for i in range(first, end):
                rows.append(self._next(i, rows[-1]))
            i = end - first
            while i and j:
                here, up, left = rows[i][j], rows[i - 1][j], rows[i][j - 1]
                if here > max(up, left):
                    i, j = i - 1, j - 1
                    found.append((self.ours[first + i], self.theirs[j]))
                elif up >= left:
                    i -= 1
                else:
                    j -= 1
            end = first
        return found[::-1]


def outlines(pages: DataFrame) -> DataFrame:
    """Per page with a host: paths, text hashes and lengths of its blocks."""

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [blocks(p) for p in batch["html"]]
            yield pd.DataFrame(
                {
                    "page_id": batch["page_id"],
                    "host": batch["host"],
                    "paths": [[p for p, _ in x] for x in found],
                    "prints": [[int.from_bytes(hashlib.blake2b(t.encode(errors="replace"), digest_size=7).digest(), "big") for _, t in x] for x in found],
                    "sizes": [[len(t) for _, t in x] for x in found],
                }
            )

    return pages.where("host != ''").select("page_id", "host", "html").mapInPandas(
        made, "page_id long, host string, paths array<string>, prints array<long>, sizes array<int>"
    )


def votes(rows: DataFrame) -> DataFrame:
    """``host``, ``path``, and the characters there that are the same (``fixed``) or not (``free``) on two pages."""
    outline = F.struct("paths", "prints", "sizes")
    page = F.struct("page_id", outline.alias("o"))
    drawn = [F.min_by(page, F.xxhash64(F.lit(f"draw {i}"), "page_id")).alias(f"ref{i}") for i in range(REFERENCES)]
    reference = rows.where(F.size("paths") > 0).groupBy("host").agg(*drawn)

    def voted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for host, paths, prints, sizes, *ref, shared in batch.itertuples(index=False):
                pairs = aligned(tree(paths, prints, sizes), tree(*ref))[1]
                common = set(shared)
                own = sum(size for mark, size in zip(prints, sizes, strict=True) if mark not in common)
                same = sum(x[3] for x, y in pairs if x[2] == y[2] and x[2] not in common)
                alike = 2 * len(pairs) >= min(len(paths), len(ref[0]))
                # A page that repeats the other's own text is a copy and says nothing about the template.
                if alike and 2 * same <= own and own:
                    matched = {id(x): x[2] == y[2] for x, y in pairs}
                    fixed = {x[4]: 0 for x, _ in pairs if len(x) > 4}
                    free = dict.fromkeys(paths, 0)
                    for x, _ in pairs:
                        if len(x) > 4 and matched[id(x)]:
                            fixed[x[4]] += x[3]
                    for path, size in zip(paths, sizes, strict=True):
                        free[path] += size
                    out += [(host, path, fixed.get(path, 0), n - fixed.get(path, 0)) for path, n in free.items()]
            yield pd.DataFrame(out, columns=["host", "path", "fixed", "free"])

    pages = F.array_distinct(F.array(*[f"ref{i}" for i in range(REFERENCES)]))
    # Text on all of a host's references, which are different pages, is the template's.
    texts = [F.col(f"ref{i}.o.prints") for i in range(REFERENCES)]
    unlike = F.size(F.array_distinct(F.array(*texts))) > 1
    shared = F.when(unlike, reduce(F.array_intersect, texts)).otherwise(F.array().cast("array<long>"))
    reference = reference.select("host", pages.alias("refs"), shared.alias("shared"))
    pairs = rows.join(reference, "host").select(*rows.columns, F.explode("refs").alias("ref"), "shared").where(F.col("page_id") != F.col("ref.page_id"))
    flat = pairs.select(
        "host", "paths", "prints", "sizes", F.col("ref.o.paths").alias("rp"), F.col("ref.o.prints").alias("rh"), F.col("ref.o.sizes").alias("rs"), "shared"
    )
    found = flat.mapInPandas(voted, "host string, path string, fixed long, free long")
    return found.groupBy("host", "path").agg(F.sum("fixed").alias("fixed"), F.sum("free").alias("free"))


def region(paths: list[str], fixed: list[int], free: list[int]) -> tuple[str, frozenset[str]]:
    """The article with nearly all varying text or else the common parent of all such text, and the paths outside articles with template text only."""
    total, inside = sum(free), {}
    for path, n in zip(paths, free, strict=True):
        parts = path.split("/")
        for depth in range(1, len(parts) + 1):
            key = "/".join(parts[:depth])
            inside[key] = inside.get(key, 0) + n
    best = max((p for p, n in inside.items() if n >= 0.95 * total), key=lambda p: p.count("/"), default="")
    template = frozenset(
        p for p, same, other in zip(paths, fixed, free, strict=True) if same > 9 * other and not ARTICLE & set(p.split("/"))
    )
    parts = best.split("/")
    for depth, part in enumerate(parts):
        if part in ARTICLE:
            best = "/".join(parts[: depth + 1])
            break
    else:
        parts = os.path.commonprefix([p.split("/") for p in paths if p not in template])
        if parts and parts[-1].split(".")[0] not in ("div", "section", "body", ""):
            parts = parts[:-1]
        best = "/".join(parts)
    return best, template


def main_text(found: list[Block], wrapper: tuple[str, frozenset[str]] | None) -> str:
    """The blocks in the host's region; those in the page's articles, or else all, where it has none."""
    if wrapper:
        place, template = wrapper
        kept = [t for p, t in found if (p == place or p.startswith(place + "/")) and p not in template]
        if kept:
            return "\n".join(kept)
    articles = [t for p, t in found if ARTICLE & set(p.split("/"))]
    return "\n".join(articles or [t for _, t in found])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = materialise(
        votes(outlines(pages)).groupBy("host").agg(F.collect_list("path").alias("paths"), F.collect_list("fixed").alias("fixed"), F.collect_list("free").alias("free"))
    )
    few = wrappers.count() <= SENT_HOSTS

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for page, paths, fixed, free in zip(batch["html"], batch["paths"], batch["fixed"], batch["free"], strict=True):
                texts.append(main_text(blocks(page), region(list(paths), list(fixed), list(free)) if paths is not None else None))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.join(F.broadcast(wrappers) if few else wrappers, "host", "left").mapInPandas(made, "page_id long, url string, text string, n_chars long")


def run_html_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(read(spark, tables_dir, "pages"))
