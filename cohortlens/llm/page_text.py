"""Main text of web pages, through wrappers inferred for each host.

Pages of one host follow a few templates.  Aligning all pages of a template, one
after the other, gives a regular expression without alternatives: a tag that all
pages have is a constant, one that some lack is optional, neighbours of one form
are a repeated group, and texts that differ are slots.  The wrapper says which
element holds the article: the one around the text that changes from page to
page.  It also tells a form or a widget around the article from one beside it.

Every task aligns the pages that it reads, and the partial wrappers are aligned
with each other, so pages aren't moved and a large host is shared by all tasks.
"""

from __future__ import annotations

import html
import json
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import reduce

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import map_rows, settled

#: Share of the changing text that counts as most of it.
MOST = 0.8
#: Partial wrappers that a task holds before it passes them on, and groups that partial wrappers of a template are aligned in first.
HELD_WRAPPERS = 1_000
MERGE_GROUPS = 64
#: Wrappers list up to so many different parts of an element and so many levels; what goes beyond is counted in a common part or in the level above.
_WIDTH, _DEPTH = 32, 60
#: Wrappers are sent to all executors up to this number, about a kilobyte each; beyond it pages and wrappers are joined by host.
BROADCAST_WRAPPERS = 20_000

#: Elements whose content is no text of the page.
_OPAQUE = "script|style|noscript|template|textarea|svg|iframe|object|select"
_ATTRIBUTES = r"""(?:[^'">]|"[^"]*"|'[^']*')*"""
_TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<(?:{_OPAQUE})\b{_ATTRIBUTES}(?<![=/])/>|<({_OPAQUE})\b.*?(?:</\1\s*>|\Z)"""
                    rf"""|<(/?)([a-zA-Z][\w:-]*)({_ATTRIBUTES})>|<[/!?a-zA-Z][^>]*(?:>|\Z)|[^<]+|<""", re.S | re.I)
_NAME = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr img br".split())
#: An element that ends with its start tag, unless the slash belongs to an attribute without quotes.
_CLOSED = re.compile(r"""(?:^|[\s"']|(?:^|\s)[^\s"'=]+)/\Z""")
#: Elements that a new one of their kind closes.
_CLOSES = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
#: Elements whose id is an anchor to link to and says nothing about their part in the page.
_ANCHORS = frozenset("h1 h2 h3 h4 h5 h6 section p dt a".split())
#: Elements that templates put around an article.
_CONTAINERS = frozenset("html body div section article main form td center".split())
_BESIDE = frozenset("head nav footer aside form button menu dialog".split())
#: Words in class, id or role that mark what stands beside an article.
_BESIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|login|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|popup|promo\w*|recommend\w*|related|replies|respond|sharing|sidebar|signup|skip|sponsor\w*|subscribe|toolbar|"
    r"widget|contentinfo|complementary)(?=$|[\s_-])"
    # Words that name a subject as often as a control: only alone or with the name of a control.
    r"|(?:^|\s)(?:\w+[_-])?(?:search|share|social)(?:[_-](?:bar|box|buttons?|field|form|icons?|links?|list|media|menu|tools?))*(?=$|\s)", re.I)
#: A page's own header, as against that of an article.
_PAGE_HEADER = re.compile(r"^header\b|\s(?:(?:site|page|main|top)[_-]?)?header(?=$|\s)", re.I)
_ARTICLE = re.compile(r"^(?:article|main)\b|(?:^|[\s.])(?:articlebody|article-body|post-body|entry-content|main-content)(?=$|\s)", re.I)


def walk(page: str) -> Iterator[tuple[str, str, bool]]:
    """Events of a page: ("open", element, beside), ("close", element, False) and ("text", text, False).

    An element is its tag with its class, id and role, without digits and ids that are mere anchors.
    ``beside`` is true for menus, adverts and the like.  Every opened element
    is closed, as browsers do for pages that lack end tags or break off.
    """
    stack: list[tuple[str, str]] = []

    def close(to: int) -> Iterator[tuple[str, str, bool]]:
        while len(stack) > to:
            yield "close", stack.pop()[1], False

    for token in _TOKEN.finditer(page):
        tag = (token[3] or "").lower()
        if not tag:
            if token[0][0] != "<" or token[0] == "<":
                yield "text", html.unescape(token[0]), False
        elif token[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                yield from close(at)
        else:
            if tag in _CLOSES or tag not in _INLINE:
                ends = _CLOSES.get(tag, "p").split()
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] in ends:
                        yield from close(i)
                        break
                    if stack[i][0] not in _INLINE:
                        break
            names = " ".join(re.sub(r"\d+", "", a or b or c) for kind, a, b, c in _NAME.findall(token[4])
                             if kind.lower() != "id" or tag not in _ANCHORS) if token[4] else ""
            element = f"{tag} {names}".strip()
            yield "open", element, tag in _BESIDE or bool(names and _BESIDE_NAMES.search(names) and tag not in ("html", "body", "article", "main"))
            if tag in _VOID or _CLOSED.search(token[4]):
                yield "close", element, False
            else:
                stack.append((tag, element))
    yield from close(0)


def template_of(page: str) -> str:
    """Names the template of a page by the elements around most of its text, leaving out what stands beside."""
    root: list = ["", 0, None]  # element, characters, heaviest part
    stack, skipped = [root], None
    for kind, value, beside in walk(page):
        if kind == "open":
            stack.append([value, 0, None])
            if beside and skipped is None and not value.startswith("form"):
                skipped = len(stack)
        elif kind == "close":
            if skipped == len(stack):
                skipped = None
            node, above = stack.pop(), stack[-1]
            above[1] += node[1]
            if above[2] is None or node[1] > above[2][1]:
                above[2] = node
        elif skipped is None:
            stack[-1][1] += len(value.strip())
    around, node = [], root[2]
    while node and node[1] and node[1] >= MOST * root[1]:
        if node[0].split(" ", 1)[0] in _CONTAINERS:
            around.append(node[0])
        node = node[2]
    return xxhash.xxh64_hexdigest("\n".join(around))


@dataclass
class Node:
    """Part of a wrapper: an element with its content, or a text; ``text`` is null for a slot."""

    element: str
    text: str | None = None
    kids: list[Node] = field(default_factory=list)
    beside: bool = False
    optional: bool = False
    repeated: bool = False
    size: int = 0  # characters on all pages
    pages: int = 1

    def __str__(self) -> str:
        inside = " ".join(map(str, self.kids))
        body = (self.text if self.text is not None else "#TEXT") if self.element == "#text" else f"<{self.element}> {inside} </>"
        return f"( {body} ){'*' if self.optional and self.repeated else '+' if self.repeated else '?'}" if self.optional or self.repeated else body


def _brief(text: str) -> str:
    """The text itself, or the start and a hash of a long one."""
    return text if len(text) <= 80 else f"{text[:40]}... {xxhash.xxh64_hexdigest(text)}"


def parsed(page: str) -> Node:
    """A page as the wrapper of itself, with repeated neighbours folded; plain inline markup belongs to the text."""
    root = Node("page")
    stack, opened = [root], []
    for kind, value, beside in walk(page):
        if kind == "open":
            opened.append(value not in _INLINE and len(stack) < _DEPTH)
            if opened[-1]:
                stack.append(Node(value, beside=beside))
        elif kind == "close":
            if opened.pop():
                node = stack.pop()
                node.kids = _folded(node.kids)
                stack[-1].kids.append(node)
        elif text := " ".join(value.split()):
            kids, node = stack[-1].kids, Node("#text", _brief(text), size=len(text))
            if kids and kids[-1].element == "#text":
                kids[-1] = aligned(kids[-1], node, one_page=True)
            else:
                kids.append(node)
    root.kids = _folded(root.kids)
    return root


def _folded(kids: list[Node]) -> list[Node]:
    """Runs of groups of one to three elements that repeat become one repeated group each."""
    for period in (1, 2, 3):
        if len(kids) < 2 * period:
            break
        out: list[Node] = []
        for kid in kids:
            out.append(kid)
            if len(out) < 2 * period or kid.element != out[-1 - period].element or out[-period].element == "#text":
                continue
            group, before = out[-period:], out[-2 * period:-period]
            if all(a.element == b.element for a, b in zip(before, group)):
                out[-2 * period:] = [aligned(a, b, one_page=True) for a, b in zip(before, group)]
                for node in out[-period:]:
                    node.repeated = True
        kids = out
    return _gathered(kids, one_page=True)


def _gathered(kids: list[Node], one_page: bool) -> list[Node]:
    """Too many parts in changing order become one repeated part for each element, for each tag, or for all."""
    for name in (lambda e: e, lambda e: e.split(" ", 1)[0], lambda e: e if e == "#text" else "*"):
        if len(kids) <= _WIDTH:
            break
        parts: dict[tuple, Node] = {}
        for kid in kids:
            key = name(kid.element), kid.beside
            kid.element, kid.optional = key[0], True
            if key in parts:
                parts[key] = aligned(parts[key], kid, one_page)
                parts[key].repeated = True
            else:
                parts[key] = kid
        kids = list(parts.values())
    return kids


def aligned(wrapper: Node, other: Node, one_page: bool = False) -> Node:
    """The wrapper after one more page, or another wrapper: mismatches become slots and optional groups.

    Parts of ``one_page`` that repeat are joined instead, so that a list which all pages share stays a constant.
    """
    same = Node(wrapper.element, None, [], wrapper.beside, wrapper.optional or other.optional, wrapper.repeated or other.repeated,
                wrapper.size + other.size, 1 if one_page else wrapper.pages + other.pages)
    if wrapper.element == "#text":
        if one_page:
            same.text = _brief(f"{wrapper.text} {other.text}")
        elif wrapper.text == other.text:
            same.text = wrapper.text
        return same
    a, b = wrapper.kids, other.kids
    names, others = [k.element for k in a], [k.element for k in b]
    if names == others:
        same.kids = [aligned(x, y, one_page) for x, y in zip(a, b)]
        return same
    for kind, a0, a1, b0, b1 in SequenceMatcher(None, names, others, autojunk=False).get_opcodes():
        if kind == "equal":
            same.kids += [aligned(x, y, one_page) for x, y in zip(a[a0:a1], b[b0:b1])]
        else:
            for node in a[a0:a1] + b[b0:b1]:
                node.optional = True
                same.kids.append(node)
    same.kids = _gathered(same.kids, one_page)
    return same


def infer_wrapper(pages: list[str]) -> Node:
    """The wrapper of some pages of one template, aligned in turn."""
    return reduce(aligned, map(parsed, pages))


def article_rules(wrapper: Node, pages: int) -> dict[str, list[str]]:
    """``article``: the element that holds the article, if any; ``around``: forms, widgets and the like that it lies in.

    An element named as an article goes first if it has more than half of the
    changing text.  Otherwise it is the innermost element around most of it.
    """
    def weight(node: Node, whole: bool) -> int:
        """Characters that change from page to page, with or without what stands beside."""
        if node.element == "#text":
            return node.size if every or node.text is None or 2 * node.pages <= pages else 0
        return 0 if node.beside and not whole and node.element not in around else sum(weight(kid, whole) for kid in node.kids)

    def named(node: Node) -> Iterator[Node]:
        if not node.beside or node.element in around:
            if _ARTICLE.search(node.element):
                yield node
            else:
                for kid in node.kids:
                    yield from named(kid)

    every, around = False, set[str]()
    every = not weight(wrapper, True)  # a single page, or copies of one
    node, total = wrapper, weight(wrapper, True)
    while node := next((k for k in node.kids if total and weight(k, True) >= MOST * total), None):
        if node.beside:
            if node.element.split(" ", 1)[0] in _BESIDE - {"form"}:
                break
            around.add(node.element)
    total = weight(wrapper, False)
    best = max(named(wrapper), key=lambda n: weight(n, False), default=None)
    if best is None or 2 * weight(best, False) <= total:
        best = node = wrapper
        # A form or widget is only entered if nothing that changes lies outside it.
        while node := next((k for k in node.kids if total and weight(k, False) >= (1 if k.beside else MOST) * total), None):
            if node.element.split(" ", 1)[0] in _CONTAINERS or " " in node.element:
                best = node
    return {"article": [best.element] if best.element != "page" else [], "around": sorted(around)}


def main_text(page: str | None, rules: dict[str, list[str]] | None = None) -> str:
    """The article's blocks, one a line, with character references decoded and white space as single spaces.

    Without rules it is what an article element holds.  Where there is no such
    element, or not the one that the rules name, it is the whole page without
    its header.  What stands beside is left out, and so are further elements of
    the article's kind with less than half its text: they announce other pages.
    """
    if not page:
        return ""
    around = set(rules["around"] if rules else [])
    events = [(kind, value, beside and value not in around) for kind, value, beside in walk(page)]
    opened = {value for kind, value, beside in events if kind == "open" and not beside}
    wanted = set(rules["article"]) & opened if rules else {e for e in opened if _ARTICLE.search(e)}
    if not wanted:
        headless = [(kind, value, beside or kind == "open" and bool(_PAGE_HEADER.search(value))) for kind, value, beside in events]
        return "\n".join(_blocks(headless, wanted)[0] or _blocks(events, wanted)[0])
    articles = _blocks(events, wanted)
    most = max(sum(map(len, blocks)) for blocks in articles)
    return "\n".join(block for blocks in articles if 2 * sum(map(len, blocks)) >= most for block in blocks)


def _blocks(events: list[tuple[str, str, bool]], wanted: set[str]) -> list[list[str]]:
    """The blocks of text in each wanted element, or in the whole page if none is wanted."""
    articles: list[list[str]] = [[]]
    parts, depth, skipped, inside = [], 0, None, None if wanted else 0
    for kind, value, beside in [*events, ("open", "end", False)]:
        if kind == "text":
            if skipped is None and inside is not None:
                parts.append(value)
            continue
        tag = value.split(" ", 1)[0]
        if tag == "br":
            parts.append(" ")
        elif tag not in _INLINE:
            block = " ".join("".join(parts).split())
            if block:
                articles[-1].append(block)
            parts = []
        if kind == "open":
            depth += 1
            if beside and skipped is None:
                skipped = depth
            if inside is None and skipped is None and value in wanted:
                inside = depth
                articles.append([])
        else:
            if skipped == depth:
                skipped = None
            if inside == depth:
                inside = None
            depth -= 1
    return articles


def host_rules(pages: DataFrame) -> DataFrame:
    """``host``, ``template`` and ``rules`` (JSON) from all pages of each template."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], Node] = {}

        def passed_on() -> pa.RecordBatch:
            hosts, templates = zip(*held) if held else ((), ())
            wrappers = [pickle.dumps(w) for w in held.values()]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(templates, pa.string()), pa.array(wrappers, pa.binary())],
                                              ["host", "template", "wrapper"])

        for batch in batches:
            for host, template, page in zip(*(column.to_pylist() for column in batch.columns)):
                wrapper = parsed(page)
                held[host, template] = aligned(held[host, template], wrapper) if (host, template) in held else wrapper
                if len(held) >= HELD_WRAPPERS:
                    yield passed_on()
        yield passed_on()

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        wrapper = reduce(aligned, map(pickle.loads, part["wrapper"]))
        return part.iloc[:1][["host", "template"]].assign(wrapper=[pickle.dumps(wrapper)])

    def judge(part: pd.DataFrame) -> pd.DataFrame:
        wrapper = reduce(aligned, map(pickle.loads, part["wrapper"]))
        return part.iloc[:1][["host", "template"]].assign(rules=[json.dumps(article_rules(wrapper, wrapper.pages))])

    partial = (pages.where("html is not null").select("host", "template", "html").mapInArrow(align, "host string, template string, wrapper binary")
               .withColumn("part", F.spark_partition_id() % MERGE_GROUPS))
    merged = partial.groupBy("host", "template", "part").applyInPandas(merge, "host string, template string, wrapper binary")
    return settled(merged.groupBy("host", "template").applyInPandas(judge, "host string, template string, rules string"))


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row; empty for a null page or one without an article.

    Pages with a null or malformed address count as pages of one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][\w+.-]*://([^/?#]+)", 1)), F.lit(""))
    chosen = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    chosen = map_rows(chosen, lambda: lambda keys, urls, texts, hosts: [keys, urls, texts, hosts, [template_of(t or "") for t in texts]],
                      "page_id long, url string, html string, host string, template string")
    rules = host_rules(chosen)
    if rules.count() <= BROADCAST_WRAPPERS:
        rules = F.broadcast(rules)
    known: dict[str, dict] = {}

    def extract(keys: list, urls: list, texts: list, found: list) -> list[list]:
        for text in set(found) - known.keys() - {None}:
            known[text] = json.loads(text)
        return [keys, urls, [main_text(t, known.get(r)) for t, r in zip(texts, found)]]

    return map_rows(chosen.join(rules, ["host", "template"], "left").select("page_id", "url", "html", "rules"), lambda: extract,
                    "page_id long, url string, text string")


def article_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all pages with its length in characters."""
    return extract_articles(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
