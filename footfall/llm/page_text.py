"""Main text of web pages by wrapper induction.

Pages of one host share a template. Their DOM trees are aligned by simple tree matching,
pairwise into one tree per host: nodes whose text is the same on every page are template,
slots whose text varies hold content. A page's text is that of its main region without
template nodes and without menus, adverts, forms, comments and the like.

Pages of a host with the same text count once, so that copies of a page don't make its text
template. Trees are aligned inside each task first, so a host's pages reduce to a few small
trees before they meet, however many there are.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.storage import read_table, slices, texts_of

DEPTH = 150  # elements nested deeper dissolve into what surrounds them, unless they decide what is text
ENOUGH_PAGES = 3  # pages that must agree before a constant node counts as template

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
# A start tag ends open elements of these names, up to the element that holds the list or table.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDERS = {"ul", "ol", "dl", "table", "article", "main", "section", "div", "body", "td"}
_BOILERPLATE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
_BOILERPLATE_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notice|"
    r"popup|promo\w*|related|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|widget|complementary|contentinfo)"
)
# A whole class, id or role: such a word, perhaps with where it stands and what kind of box it is; "no-sidebar" describes a page's layout.
_BOILERPLATE_NAME = re.compile(
    rf"(?<!\S)(?:(?:site|page|main|global|top|post|article|entry|blog)[_-]+)?{_BOILERPLATE_WORD}"
    rf"(?:[_-]+(?:{_BOILERPLATE_WORD}|area|articles|bar|block|body|box|buttons?|container|form|icons|inner|items?|links?|list|panel|posts|section|slot|"
    r"text|title|unit|wrap|wrapper))*[_-]*(?!\S)", re.I
)


@dataclass
class Node:
    tag: str
    name: str = ""
    children: list[Node | str] = field(default_factory=list)
    holds_main: bool = False  # the page's first article or main element is inside
    depth: int = 0
    into: Node | None = None  # where text and elements inside this one go; itself but for dissolved ones

    @property
    def key(self) -> str:
        return f"{self.tag}.{self.name}" if self.name else self.tag

    def dropped(self, inside_main: bool) -> bool:
        # a heading block inside the article belongs to it; the page's own header doesn't
        if self.tag in _BOILERPLATE or (self.tag == "header" and not inside_main):
            return True
        # names of what surrounds the text tell of the page; later articles may be comments or teasers, whose box is dropped
        named = self.name and not self.holds_main and self.tag not in ("html", "body", "main", "article")
        return bool(named and _BOILERPLATE_NAME.search(self.name))


def parse(source: str) -> Node:
    """The page's DOM tree; unclosed and stray tags are put right as browsers do for common cases."""
    root = Node("#root")
    root.into = root
    stack, at = [root], 0
    awaited = {"article", "main"}

    def add_text(text: str) -> None:
        if text:
            stack[-1].into.children.append(html.unescape(text))

    for m in _MARKUP.finditer(source):
        add_text(source[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            if any(n.tag == tag for n in stack[1:]):
                while stack.pop().tag != tag:
                    pass
                if tag not in _INLINE:
                    stack[-1].into.children.append(" ")
            continue
        if tag not in _INLINE and tag not in _VOID:
            if any(n.tag == "p" for n in stack):  # a block ends an open paragraph, and what it holds open
                while stack.pop().tag != "p":
                    pass
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in _ENDS.get(tag, ()):
                del stack[k:]
                break
            if stack[k].tag in _HOLDERS:
                break
        names = " ".join(sorted(filter(None, (a or b or c for a, b, c in _NAMES.findall(m[4]))))) if m[4] else ""
        node = Node(tag, re.sub(r"\d+", "", names))
        around = stack[-1].into
        if around.depth < DEPTH or around.depth < 2 * DEPTH and (tag in ("article", "main") or node.dropped(False)):
            node.into, node.depth = node, around.depth + 1
            around.children.append(node)
        else:
            node.into = around
            around.children += [] if tag in _INLINE else [" "]
        if tag in awaited:
            awaited.remove(tag)
            for around in stack:
                around.holds_main = True
        if tag not in _VOID:
            stack.append(node)
    add_text(source[at:])
    return root


# Checksums of template texts by the path of the elements that hold them.
Template = dict[str, set[int]]


def _runs(node: Node) -> list[list[Node]]:
    """The block elements of a node; neighbours of one kind are a single slot, as lists and paragraphs vary in length."""
    runs: list[list[Node]] = []
    for child in node.children:
        if isinstance(child, Node) and child.tag not in _INLINE and child.tag not in _VOID:
            if runs and runs[-1][0].key == child.key:
                runs[-1].append(child)
            else:
                runs.append([child])
    return runs


def _checksum(run: list[Node]) -> int:
    return crc32(" ".join(_text(n, inside_main=True) for n in run).encode("utf-8", "replace"))


def _template_nodes(node: Node, template: Template, path: str) -> set[int]:
    """Ids of the children that hold a template text of their path, alone or as a whole run."""
    found = set()
    for run in _runs(node) if template else ():
        if texts := template.get(f"{path}/{run[0].key}"):
            found.update(id(n) for n in run if _checksum(run) in texts or _checksum([n]) in texts)
    return found


def _pieces(node: Node, template: Template, path: str, inside_main: bool, out: list[str]) -> None:
    skip = _template_nodes(node, template, path)
    for child in node.children:
        if isinstance(child, str):
            out.append(child)
        elif not child.dropped(inside_main) and id(child) not in skip:
            apart = child.tag not in _INLINE
            if apart:
                out.append(" ")
            _pieces(child, template, f"{path}/{child.key}", inside_main or child.tag in ("article", "main"), out)
            if apart:
                out.append(" ")


def _text(node: Node, template: Template | None = None, path: str = "", inside_main: bool = False) -> str:
    out: list[str] = []
    _pieces(node, template or {}, path, inside_main, out)
    return " ".join("".join(out).split())


# An aligned tree is [key, checksum of its text or null where it varies, pages, children].
Tree = list


def skeleton(node: Node) -> Tree:
    """The tree of a page's block elements."""
    children = [skeleton(r[0]) if len(r) == 1 else [r[0].key, _checksum(r), 1, []] for r in _runs(node)]
    return [node.key, _checksum([node]), 1, children]


def match(a: Tree, b: Tree) -> tuple[int, list]:
    """Simple tree matching: the most nodes that correspond in order, and the pairs of children that do."""
    if a[0] != b[0]:
        return 0, []
    rows, columns = a[3], b[3]
    best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    inner = {}
    for i, x in enumerate(rows):
        for j, y in enumerate(columns):
            inner[i, j] = found = match(x, y)
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + found[0])
    pairs, i, j = [], len(rows), len(columns)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j, inner[i, j][1]))
    return 1 + best[len(rows)][len(columns)], pairs[::-1]


def align(a: Tree, b: Tree, pairs: list | None = None) -> Tree:
    """One tree of both: corresponding nodes merge, others stand beside them."""
    pairs = match(a, b)[1] if pairs is None else pairs
    children, i, j = [], 0, 0
    for x, y, below in [*pairs, (len(a[3]), len(b[3]), None)]:
        children += a[3][i:x] + b[3][j:y]
        if below is not None:
            children.append(align(a[3][x], b[3][y], below))
        i, j = x + 1, y + 1
    return [a[0], a[1] if a[1] == b[1] else None, a[2] + b[2], children]


def template_texts(tree: Tree, path: str = "") -> list[tuple[str, int]]:
    """Path and checksum of nodes that are the same on all of a host's pages, where text beside them varies."""
    if tree[1] is not None:
        return []
    found = []
    varies = any(c[1] is None for c in tree[3])
    for child in tree[3]:
        below = f"{path}/{child[0]}"
        if varies and child[1] is not None and child[2] >= max(ENOUGH_PAGES, tree[2] // 2):
            found.append((below, child[1]))
        found += template_texts(child, below)
    return found


def _main(node: Node, path: str = "") -> Iterator[tuple[Node, str]]:
    for child in node.children:
        if isinstance(child, Node) and not child.dropped(False):
            below = f"{path}/{child.key}"
            if child.tag in ("article", "main") or re.search(r"\bmain\b", child.name):
                yield child, below
            else:
                yield from _main(child, below)


def main_text(source: str | None, template: Template | None = None) -> str:
    """The page's article: its main regions, or else the whole body, without template and boilerplate."""
    root = parse(source or "")
    texts = [_text(node, template, path, True) for node, path in _main(root)]
    return " ".join(filter(None, texts)) or _text(root, template)


def host_templates(pages: DataFrame) -> DataFrame:
    """host and ``template``: path and checksum of the texts that its pages share."""

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [skeleton(root) for root in map(parse, texts_of(batch, "html"))]
            columns = [batch.column("host"), pa.array([t[1] for t in found], pa.int64()), pa.array(map(json.dumps, found), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "content", "tree"])

    def align_distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One tree for each host from rows in order of host and content."""
        host, content, tree = None, None, None
        for batch in batches:
            done = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("host", "content", "tree"))):
                if row[0] != host:
                    done += [(host, json.dumps(tree))] if tree else []
                    tree = json.loads(row[2])
                elif row[1] != content:
                    tree = align(tree, json.loads(row[2]))
                host, content = row[:2]
            yield as_batch(done)
        yield as_batch([(host, json.dumps(tree))] if tree else [])

    def as_batch(rows: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], names=["host", "tree"])

    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        tree, *rest = map(json.loads, sorted(group["tree"]))
        for other in rest:
            tree = align(tree, other)
        return pd.DataFrame({"host": [key[0]], "template": [[{"path": p, "checksum": c} for p, c in template_texts(tree)]]})

    each = pages.select("host", "html").mapInArrow(trees, "host string, content long, tree string")
    each = each.repartition("host", "content").sortWithinPartitions("host", "content", "tree")
    return each.mapInArrow(align_distinct, "host string, tree string").groupBy("host").applyInPandas(join, "host string, template array<struct<path:string,checksum:long>>")


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text``, the main text of each page; null or empty html gives an empty text.

    Pages without a url form a host of their own. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def by_path(template: Iterable[dict]) -> Template:
        found: Template = {}
        for text in template:
            found.setdefault(text["path"], set()).add(text["checksum"])
        return found

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "html")):
            rows = zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())
            texts = pa.array([main_text(source, by_path(template or ())) for source, template in rows], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    schema = pages.select("page_id", "url").schema.add("text", "string")
    return pages.join(host_templates(pages), "host", "left").select("page_id", "url", "html", "template").mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages and its length."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
