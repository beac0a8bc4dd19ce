"""Main-text extraction from web pages by minimum-cut labelling.

A page is cut into text blocks.  A linear classifier gives each block a
preference for content or boilerplate, which becomes its capacity to one of
two terminals; blocks that follow each other or share a parent are tied by
smoothness edges.  The minimum cut is the cheapest labelling.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.llm.tokens import text_groups

# What follows a tag's name.  A value in quotes may hold ``>``; a stray quote is part of a name or a bare value.  Where a
# value's end is missing, the next ``>`` ends the tag.
_ATTRIBUTES = r"(?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+(?=>)|[^>]*"
# Elements whose whole content is no text of the page.  A head holds only such elements, and may be left open.
_UNREAD = "script|style|noscript|template|iframe|svg|title|textarea|select|button|object|canvas"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_UNREAD})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*\Z", re.I | re.S)
_ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|\S+))?")
_MARK_WORD = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog".split())
WHOLE_PAGE = frozenset("html head body".split())
NAMING = frozenset("class id role".split())
ARTICLE_TAGS = frozenset("article main".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
#: Words in class, id and role that mark parts around an article.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disqus footer gdpr login menu modal nav navbar navigation newsletter notice pagination "
    "popup promo promoted related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: A name that starts so, as ``has-sidebar``, tells what else the page has.
STATE_WORDS = frozenset("has no not with without".split())
#: An element so named first is an article, whatever its further names count or style.
ARTICLE_NAMES = frozenset("article content entry main post story".split())
#: These mark page heads, but also the head of an article.
HEAD_WORDS = frozenset("header masthead".split())
CLOSED_BY_NEXT = {"p": frozenset({"p"}), "li": frozenset({"li"}), "dd": frozenset({"dd", "dt"}), "dt": frozenset({"dd", "dt"}),
                  "td": frozenset({"td", "th"}), "th": frozenset({"td", "th"}), "tr": frozenset({"tr", "td", "th"})}

# Classifier weights: positive for content.
IN_BOILERPLATE, IN_ARTICLE, IN_PARAGRAPH, PER_WORD, MOST_WORDS, SENTENCE, LINKED, OUTSIDE = -9.0, 3.0, 1.0, 0.1, 20, 0.5, -4.0, -4.5
FOLLOWS, SAME_PARENT = 0.6, 0.6  # smoothness edges


@dataclass
class Block:
    text: str
    linked: float  # share of the text inside links
    boilerplate: bool
    article: bool
    paragraph: bool
    parent: int
    title: bool = False
    wrappers: tuple[int, ...] = ()  # elements around it that look like boilerplate by name, or are forms
    outside: bool = False  # beside the article element with most of the page's text

    def preference(self) -> float:
        words = min(self.text.count(" ") + 1, MOST_WORDS)
        return (IN_BOILERPLATE * self.boilerplate + IN_ARTICLE * self.article + IN_PARAGRAPH * self.paragraph
                + PER_WORD * words + SENTENCE * (self.text[-1] in ".!?…\"”»") + LINKED * self.linked + OUTSIDE * self.outside - 0.3)


def _named_boilerplate(value: str, article: bool) -> bool:
    names = value.lower().strip("\"'").split()
    for name in names if names and names[0] not in ARTICLE_NAMES else ():
        words = _MARK_WORD.findall(name)
        if words and words[0] not in STATE_WORDS and (
                not BOILERPLATE_WORDS.isdisjoint(words) or (not article and not HEAD_WORDS.isdisjoint(words))):
            return True
    return False


def _judge_wrappers(blocks: list[Block], articles: list[int]) -> None:
    """Mark what lies beside the article, and in elements named like boilerplate but for those that hold it or nearly all text.

    ``articles``: for each block, the number of the outermost article element around it, or 0.
    """
    sizes = [0 if b.boilerplate else len(b.text) * (1 - b.linked) for b in blocks]
    held: dict[int, float] = {}
    for number, size in zip(articles, sizes, strict=True):
        held[number] = held.get(number, 0.0) + size
    held.pop(0, None)
    main = max(held, key=held.get, default=0)
    inside: dict[int, float] = {}
    around = set()
    for b, size, article in zip(blocks, sizes, articles, strict=True):
        for wrapper in b.wrappers:
            inside[wrapper] = inside.get(wrapper, 0.0) + size
            if main and article == main and wrapper < main:
                around.add(wrapper)
    free: set[int] = set()
    total = sum(sizes)
    outside = sum(size for b, size in zip(blocks, sizes, strict=True) if not b.wrappers)
    for wrapper in sorted(inside):
        if held[main] > outside if wrapper in around else inside[wrapper] > max(10 * outside, total / 2):
            free.add(wrapper)
            outside = sum(size for b, size in zip(blocks, sizes, strict=True) if free.issuperset(b.wrappers))
    # Notices, comments and footers lie beside the article in any language; with little text in it, it may be a teaser.
    beside = main and held[main] >= total / 4
    for b, article in zip(blocks, articles, strict=True):
        b.outside = beside and not article and not b.title
        b.boilerplate |= not free.issuperset(b.wrappers)


def text_blocks(html: str) -> list[Block]:
    """Blocks of text in page order, white space collapsed and character references decoded."""
    out: list[Block] = []
    articles: list[int] = []
    stack = [("", False, 0, 0, ())]  # tag, inside boilerplate, outermost article, number, wrappers
    held: list[str] = []
    linked = number = at = 0
    in_link = False

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(held)).split()) if held else ""
        if text:
            tag, boilerplate, article, parent, wrappers = stack[-1]
            if tag in CLOSED_BY_NEXT or tag in PARAGRAPHS:
                parent = stack[-2][3]
            out.append(Block(text, min(linked / len(text), 1.0), boilerplate, article > 0, tag in PARAGRAPHS, parent, tag == "h1", wrappers))
            articles.append(article)
        held.clear()
        linked = 0

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            piece = html[at:m.start()]
            held.append(piece)
            if in_link:
                linked += len(piece)
        at = m.end()
        tag = m[3]
        if tag is None:
            continue
        tag = tag.lower()
        if m[2]:
            if tag == "a":
                in_link = False
            if any(tag == open_tag[0] for open_tag in stack[1:]):
                flush()
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag == "a":
            in_link = True
        _, boilerplate, article, _, wrappers = stack[-1]
        marks = m[4]
        hit, named = tag in BOILERPLATE_TAGS or (tag == "header" and not article), tag == "form"
        if marks and not marks.isspace():
            for name, value in _ATTRIBUTE.findall(marks):
                name = name.lower()
                if name == "style":
                    hit |= "display:none" in value.replace(" ", "").lower()
                elif name in NAMING:
                    named |= _named_boilerplate(value, article > 0)
                else:
                    hit |= name == "hidden"
        if tag in WHOLE_PAGE:
            hit = named = False
        if tag in VOID:
            held.append(" ")
        elif tag not in INLINE or ((hit or named) and tag != "a"):
            flush()
            closes = CLOSED_BY_NEXT.get(tag, ())
            if closes or tag not in INLINE:
                # A new block ends an open paragraph; list items and cells end their siblings.
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] in closes or stack[depth][0] == "p":
                        del stack[depth:]
                        break
                    if stack[depth][0] not in INLINE:
                        break
                _, boilerplate, article, _, wrappers = stack[-1]
            number += 1
            stack.append((tag, boilerplate or hit, article or number * (tag in ARTICLE_TAGS), number, (*wrappers, number) if named else wrappers))
    held.append(html[at:])
    flush()
    _judge_wrappers(out, articles)
    return out


def minimum_cut(preference: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes True or False at least cost: going against a preference costs its size, parting an edge its weight.

    A node that prefers a label more than all its edges weigh keeps it in every
    minimum cut; its edges then become preferences of its neighbours.  What
    stays undecided is labelled by maximum flow.
    """
    near: list[dict[int, float]] = [{} for _ in preference]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    pull, label = list(preference), [None] * len(preference)
    queue = deque(range(len(pull)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(pull[i]) >= sum(near[i].values()):
            label[i] = pull[i] > 0
            for j, weight in near[i].items():
                del near[j][i]
                pull[j] += weight if label[i] else -weight
                queue.append(j)
            near[i] = {}
    if None in label:
        _flow(pull, near, label)
    return label


def _flow(pull: list[float], near: list[dict[int, float]], label: list) -> None:
    """Label the undecided nodes: True where flow from the content terminal can still arrive."""
    left = [i for i, x in enumerate(label) if x is None]
    room = {i: dict(near[i]) for i in left}
    supply = {i: max(pull[i], 0.0) for i in left}
    demand = {i: max(-pull[i], 0.0) for i in left}
    while True:
        came = {i: None for i in left if supply[i] > 1e-12}
        queue, end = deque(came), None
        while queue:
            i = queue.popleft()
            if demand[i] > 1e-12:
                end = i
                break
            for j, free in room[i].items():
                if free > 1e-12 and j not in came:
                    came[j] = i
                    queue.append(j)
        if end is None:
            break
        path = [end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        path.reverse()
        amount = min(supply[path[0]], demand[end], *(room[a][b] for a, b in zip(path, path[1:], strict=False)))
        supply[path[0]] -= amount
        demand[end] -= amount
        for a, b in zip(path, path[1:], strict=False):
            room[a][b] -= amount
            room[b][a] += amount
    for i in left:
        label[i] = i in came


def main_text(html: str) -> str:
    """The page's article: its content blocks in page order, joined by a space."""
    blocks = text_blocks(html)
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, FOLLOWS))
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    labels = minimum_cut([b.preference() for b in blocks], edges)
    return " ".join(b.text for b, content in zip(blocks, labels, strict=True) if content)


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, ``n_chars`` (code points).

    A null page, or one without content blocks, gives an empty text.  Every row
    gives a row, also with a repeated or null id; other columns are ignored.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, bodies in text_groups(batch, "html"):
                texts = [main_text(b) for b in bodies]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
