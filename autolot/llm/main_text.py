"""Main text of web pages by wrapper induction.

Pages of one host come from one template. A sample of each host's pages is read
into trees and aligned by simple tree matching, which gives every place of the
template the texts that stand there. The part beside which hardly any text varies is
the content, and everything in it is kept, words that all pages share too. Around it,
text that is the same on all pages belongs to the template. Elements that mark
menus, notices, adverts and the like are never content, even where they vary.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.llm.common import staged
from autolot.session import ship_package

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset(("nav header footer aside form script style noscript template iframe button select textarea "
                    "svg canvas dialog menu head title object").split())
RAW = frozenset("script style textarea title noscript iframe".split())
BLOCKS = frozenset(("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 "
                    "h4 h5 h6 hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul").split())
#: An opening tag ends an open element of these kinds in the same container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("ul ol dl table article section main div body".split())
#: Words of class, id or role that mark parts which aren't the article.
SIDE_WORDS = frozenset(("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
                        "contentinfo cookie cookies consent disqus footer header menu nav navbar navigation newsletter "
                        "notice notification popup promo related share sharing sidebar social sponsored subscribe "
                        "toolbar widget").split())
#: Words that may follow them in a name, and words that make it the name of a layout around the article.
SHAPES = frozenset("area bar block bottom box buttons container content inner items left links list posts right "
                   "section top wrap wrapper".split())
LAYOUT = frozenset("has no with without".split())
SPACE = re.compile(r"\s+")
SAMPLE_PAGES, LEAST_PAGES, GROUP_PAGES = 12, 6, 500
#: Children matched at once: longer rows of children are aligned stretch by stretch.
STRETCH = 64
#: Elements that can hold a whole article, and the share of all varying text below which a part doesn't count.
HOLDERS = frozenset("article body center div html main section td".split())
LEAST_SHARE = 0.05


@dataclass(slots=True)
class Node:
    """An element: its label for alignment, and texts and elements in page order."""

    tag: str
    label: str
    side: bool = False
    parts: list[Node | str] = field(default_factory=list)

    @property
    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


def names_side(name: str) -> bool:
    """Whether a class, id or role names a side part: site-footer and share-buttons do, has-sidebar and social-policy don't."""
    words = [w for w in re.split(r"[^a-z]+", name.lower()) if len(w) > 1]
    while len(words) > 1 and words[-1] in SHAPES:
        words.pop()
    return bool(words) and words[-1] in SIDE_WORDS and LAYOUT.isdisjoint(words)


def parse(page: str | None) -> Node:
    """The element tree of a page; unclosed and unmatched tags are forgiven.

    The body, main and article elements are no side parts, nor is what holds the
    body, the main element or the only articles of the page.
    """
    page = page or ""
    root = Node("html", "html")
    stack, at = [root], 0
    articles: list[list[Node]] = []
    while match := MARKUP.search(page, at):
        if match.start() > at:
            stack[-1].parts.append(page[at:match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag == "html":
            continue
        if match["close"]:
            if tag == "p" or tag in BLOCKS or any(n.tag == tag for n in stack[-8:]):
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].tag == tag:
                        del stack[depth:]
                        break
                    if stack[depth].tag in CONTAINERS and tag not in BLOCKS and tag not in HIDDEN:
                        break
            continue
        if tag in BLOCKS or tag in HIDDEN:  # a block ends an open paragraph and what is open within it
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "p" or stack[depth].tag in ENDS.get(tag, ()):
                    del stack[depth:]
                    if tag not in ("tr", "dt", "dd"):
                        break
                elif stack[depth].tag in CONTAINERS:
                    break
        marks = [a[1] or a[2] or a[3] for a in ATTRIBUTE.findall(match["rest"])] if match["rest"] else []
        words = {w for m in marks for w in re.split(r"[^a-z]+", m.lower())}
        node = Node(tag, f"{tag}.{'.'.join(sorted(words - {''}))}" if words else tag,
                    tag in HIDDEN or tag not in ("body", "main", "article") and any(
                        names_side(name) for m in marks for name in m.split()))
        if tag in ("body", "main"):
            for holder in stack:
                holder.side = False
        elif tag == "article":
            articles.append(stack.copy())
        stack[-1].parts.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not match["rest"].endswith("/"):
            stack.append(node)
    stack[-1].parts.append(page[at:])
    if all(any(holder.side for holder in holders) for holders in articles):
        for holder in (h for holders in articles for h in holders):
            holder.side = False
    return root


def own_text(node: Node) -> str:
    return SPACE.sub(" ", " ".join(p for p in node.parts if isinstance(p, str))).strip()


@dataclass
class Slot:
    """A template node: the pages that have it, and how often each text stood there."""

    label: str
    pages: int = 0
    texts: Counter = field(default_factory=Counter)
    children: list[Slot] = field(default_factory=list)
    content: bool = False

    @property
    def constant(self) -> bool:
        """Whether enough pages have the place, all with one text."""
        return self.pages >= LEAST_PAGES and len(self.texts) == 1


def align(slots: list[Slot], nodes: list[Node]) -> list[tuple[int, int]]:
    """An ordered matching of template children with page children: equal ends first, then
    simple tree matching (one level) on what lies between, stretch by stretch."""
    ends = min(len(slots), len(nodes))
    head = next((i for i in range(ends) if slots[i].label != nodes[i].label), ends)
    tail = next((i for i in range(ends - head) if slots[-1 - i].label != nodes[-1 - i].label), ends - head)
    pairs = [(i, i) for i in range(head)]
    for start in range(head, max(len(slots), len(nodes)) - tail, STRETCH):
        stop = start + STRETCH
        pairs += [(start + i, start + j) for i, j in _match(
            slots[start:min(stop, len(slots) - tail)], nodes[start:min(stop, len(nodes) - tail)])]
    return pairs + [(len(slots) - i, len(nodes) - i) for i in range(tail, 0, -1)]


def _match(slots: list[Slot], nodes: list[Node]) -> list[tuple[int, int]]:
    """The largest ordered matching of two short rows of children."""
    best = [[0] * (len(nodes) + 1) for _ in range(len(slots) + 1)]
    for i, slot in enumerate(slots):
        row, above = best[i + 1], best[i]
        for j, node in enumerate(nodes):
            gain = above[j] + 1 + min(len(slot.children), len(node.parts)) if slot.label == node.label else 0
            row[j + 1] = max(above[j + 1], row[j], gain)
    pairs, i, j = [], len(slots), len(nodes)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def learn(slot: Slot, node: Node) -> None:
    """Fold a page into the template."""
    todo = [(slot, node)]
    while todo:
        slot, node = todo.pop()
        slot.pages += 1
        slot.texts[own_text(node)] += 1
        children = [c for c in node.children if not c.side]
        pairs = dict((j, i) for i, j in align(slot.children, children))
        merged, used = [], 0
        for j, child in enumerate(children):
            if j in pairs:
                merged += slot.children[used:pairs[j] + 1]
                used = pairs[j] + 1
            else:
                merged.append(Slot(child.label))
            todo.append((merged[-1], child))
        slot.children = merged + slot.children[used:]


def mark_content(root: Slot) -> None:
    """Mark the smallest part of the template beside which hardly any text varies."""
    order, totals = [root], {}
    for slot in order:
        order += slot.children
    for slot in reversed(order):
        own = 0 if slot.constant else sum(len(text) * n for text, n in slot.texts.items())
        totals[id(slot)] = own + sum(totals[id(c)] for c in slot.children)
    part, least = root, LEAST_SHARE * totals[id(root)]
    while len(varying := [c for c in part.children if totals[id(c)] > least]) == 1:
        if not varying[0].children or varying[0].label.split(".")[0] not in HOLDERS:
            break
        part = varying[0]
    part.content = True


def main_text(node: Node, slot: Slot | None) -> str:
    """The page's text without side parts and without what its host's template repeats around the content.

    Blocks are joined by a line feed; white space within a block is one space.
    """
    blocks: list[str] = []
    line: list[str] = []

    def end_block() -> None:
        if text := SPACE.sub(" ", html.unescape("".join(line))).strip():
            blocks.append(text)
        line.clear()

    todo: list[tuple[Node | str | None, Slot | None]] = [(node, slot)]
    while todo:
        part, slot = todo.pop()
        if slot is not None and slot.content:  # everything in it stays
            slot = None
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.side:
            if part.tag in BLOCKS:
                end_block()
                todo.append((None, None))
            children = [c for c in part.children if not c.side]
            places = {id(children[j]): slot.children[i] for i, j in align(slot.children, children)} if slot else {}
            text = own_text(part)
            constant = slot is not None and slot.constant and text in slot.texts
            todo += [(p, places.get(id(p)) if isinstance(p, Node) else None) for p in reversed(part.parts)
                     if isinstance(p, Node) or not constant]
    end_block()
    return "\n".join(blocks)


def template(samples: list[str]) -> Slot | None:
    """The template of a host's sample pages, if enough of them differ; pages that differ in their
    side parts only count once."""
    trees = {main_text(tree, None): tree for tree in map(parse, sorted(set(samples)))}
    if len(trees) < LEAST_PAGES:
        return None
    slot = Slot("html")
    for _, tree in sorted(trees.items(), key=lambda item: item[0]):
        learn(slot, tree)
    mark_content(slot)
    return slot


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come host by host, each host's samples (without an id row) first."""
    host, samples, slot = None, [], None
    for batch in batches:
        ids, texts = [], []
        for i, (name, is_page, page) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True)):
            if name != host:
                host, samples, slot = name, [], None
            if not is_page:
                samples.append(page)
                continue
            if samples:
                slot, samples = template(samples), []
            ids.append(i)
            texts.append(main_text(parse(page), slot))
        rows = pa.array(ids, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(3).take(rows), batch.column(4).take(rows), pa.array(texts, pa.string())],
            names=["key", "url", "text"])


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` for every page.

    Null pages have empty text. Pages without a host form a host of their own. Up
    to twelve pages a host, picked by hash, make its template; hosts with fewer
    than six different ones among them lose no text to it. Large hosts are dealt
    over several groups, each of which reads the samples first.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[^/?#]*//([^/?#]*)", 1), F.lit("")))
    rows = pages.select(host.alias("host"), F.lit(True).alias("is_page"), F.coalesce(F.col(page), F.lit("")).alias("page"),
                        F.col(key).alias("key"), F.col(url).alias("url"))
    # Only hosts with over ``GROUP_PAGES`` pages are dealt over several groups. There are few of them.
    large = staged(rows.groupBy("host").count().filter(F.col("count") > GROUP_PAGES).select(
        "host", F.ceil(F.col("count") / GROUP_PAGES).cast("int").alias("groups")), "page-hosts")
    groups = F.coalesce("groups", F.lit(1))
    draw = F.xxhash64("url", "page")
    samples = (rows.groupBy("host", F.pmod(draw, F.lit(SAMPLE_PAGES)).alias("place"))
               .agg(F.min(F.struct(draw.alias("draw"), "page")).alias("one")).join(large, "host", "left")
               .select("host", F.lit(False).alias("is_page"), F.col("one.page").alias("page"),
                       F.lit(None).cast(rows.schema["key"].dataType).alias("key"),
                       F.lit(None).cast("string").alias("url"),
                       F.explode(F.sequence(F.lit(0), groups - 1)).alias("group")))
    dealt = (rows.join(large, "host", "left").withColumn("group", F.pmod(draw, groups).cast("int")).drop("groups")
             .unionByName(samples)
             .repartition("host", "group").sortWithinPartitions("host", "group", "is_page"))
    kind = rows.schema["key"].dataType.simpleString()
    return (dealt.select("host", "is_page", "page", "key", "url")
            .mapInArrow(_extract, f"key {kind}, url string, text string")
            .select(F.col("key").alias(key), "url", "text", F.char_length("text").cast("long").alias("n_chars")))
