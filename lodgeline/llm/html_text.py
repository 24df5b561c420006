"""Main text of web pages by tree scoring.

Each paragraph passes points for its length and its commas to the elements around it, less the
further up. The element with most points, discounted by the share of its text in links, holds
the article or its longest part. All of the enclosing article element is kept, and so are
neighbours that aren't mostly links.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.arrow import map_arrow
from lodgeline.llm.words import chunks

# Comments, declarations, elements whose content isn't markup, and tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|textarea|title|noscript|template|iframe|svg)\b.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)[^>]*+>?", re.I | re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'=<>/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

# Elements that hold no article text.
_ASIDE_TAGS = frozenset("head nav header footer aside button select dialog menu object".split())
# A form counts as an element with a name of its own: some pages stand in one as a whole.
_FORM = "htmlform"
# Words in class, id or role that mark such parts.
_ASIDE_WORDS = frozenset(
    "ad ads adv advert advertisement advertising sponsor sponsored banner promo promotion menu nav navbar navigation "
    "breadcrumb breadcrumbs header masthead footer sidebar aside widget related recommended share sharing social cookie "
    "cookies consent notice alert popup modal overlay newsletter subscribe signup login comment comments respond disqus "
    "pagination pager complementary contentinfo search toolbar".split()) | {_FORM}
# Those of them that mark what readers wrote, which can be longer than the article.
_READER_WORDS = frozenset("comment comments respond disqus".split())
_LONG = 80  # characters outside links in a block that reads like an article's
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")

_ARTICLE_TAGS = frozenset("html body article main".split())
_HEADLINES = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 hr "
    "html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()) | _ASIDE_TAGS
# An opening tag on the left ends an open one on the right, up to the elements in _HOLDERS.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_HOLDERS = frozenset("html body article section main div ul ol dl table td th blockquote form".split())

# Elements that are a part of a list, table or quotation.
_PARTS = frozenset("li dt dd td th tr tbody thead tfoot blockquote".split())
_LINKED = 0.5  # of the characters of a neighbour that is left out
_REACH = 32  # elements around a paragraph that it passes points to


@dataclass
class _Element:
    tag: str
    parent: int
    aside: bool  # by its tag, or hidden
    names: frozenset[str]  # that may mark it or an element around it as an aside
    block: int  # itself, or the nearest block around it
    score: float = 0.0
    chars: int = 0
    link_chars: int = 0


@dataclass
class _Page:
    elements: list[_Element] = field(default_factory=lambda: [_Element("", -1, False, frozenset(), 0)])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters in links


def _words(name: str) -> set[str]:
    return {word.lower() for word in _WORD.findall(name)}


@lru_cache(4096)
def _marks(tag: str, attributes: str) -> tuple[bool, frozenset[str]]:
    """Whether a tag hides its element, and the names in it that may mark an aside."""
    hidden, names = False, []
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            names += value.split()
        elif name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            hidden = True
        elif name == "style":
            hidden |= "display:none" in "".join(value.lower().split())
    return hidden, frozenset(name for name in names if _words(name) & _ASIDE_WORDS)


def _names_of(elements: list[_Element], block: tuple[int, str, int]) -> frozenset[str]:
    """The names that may mark a block.

    A paragraph's own name marks it only if it consists of listed words or the paragraph is mostly links:
    "share-price" is as good a name for a part of the article.
    """
    at, text, links = block
    element = elements[at]
    if element.tag != "p" or 2 * links > len(text):
        return element.names
    around = elements[element.parent].names
    return around | {name for name in element.names - around if _words(name) <= _ASIDE_WORDS}


def _without_asides(page: _Page) -> list[tuple[int, str, int]]:
    """The blocks outside elements that their names mark as asides.

    Names such as "has-sidebar" or "elementor-widget" also stand on wrappers around the article. A name
    says nothing if its elements hold most of the page's text outside links, and also the page's headline
    or main element, or else all there is to read. Names of listed words alone, such as "ad", and those of
    readers' parts give way only if nothing at all stands elsewhere, however short.
    """
    elements, blocks = page.elements, page.blocks
    marked = {id(block): _names_of(elements, block) for block in blocks}
    names = frozenset().union(*marked.values())
    if not names:
        return blocks
    central = frozenset().union(*(e.names for e in elements if e.tag in ("h1", "main") and not e.aside))
    readers = {name for name in names if _words(name) & _READER_WORDS}
    plain = {name for name in names if _words(name) <= _ASIDE_WORDS} | readers
    unmarked = [(block[0], len(block[1]) - block[2]) for block in blocks if not marked[id(block)]]
    anything = bool(unmarked) or any(e.tag in ("article", "main") and not e.names and not e.aside for e in elements)
    article = any(size >= _LONG and elements[at].tag not in _HEADLINES for at, size in unmarked)
    for group in (readers, names - readers):
        total = sum(len(text) - links for _, text, links in blocks)
        held = dict.fromkeys(group, 0)
        for block in blocks:
            for name in marked[id(block)] & group:
                held[name] += len(block[1]) - block[2]
        wrappers = {name for name in group if 2 * held[name] > total and (name in central or not (anything if name in plain else article))}
        # "elementor-widget-heading" says no more than "elementor-widget" if what it adds isn't a listed word.
        marks = {name for name in group - wrappers
                 if not any(name.startswith(w) and not _words(name[len(w):]) & _ASIDE_WORDS for w in wrappers)}
        blocks = [block for block in blocks if not marked[id(block)] & marks]
    return blocks


def _parse(source: str) -> _Page:
    page = _Page()
    elements, stack = page.elements, [0]
    is_open: Counter[str] = Counter()
    text: list[str] = []
    links = link_depth = 0

    def end_block() -> None:
        nonlocal links
        joined = " ".join(html.unescape("".join(text)).split())
        if joined and not elements[stack[-1]].aside:
            page.blocks.append((elements[stack[-1]].block, joined, min(links, len(joined))))
        text.clear()
        links = 0

    def close(tags: set[str] | frozenset[str], within: frozenset[str]) -> None:
        """End the innermost open element of these tags, unless one of `within` is open inside it."""
        if not any(is_open[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            tag = elements[stack[depth]].tag
            if tag in tags:
                is_open.subtract(elements[i].tag for i in stack[depth:])
                del stack[depth:]
                return
            if tag in within:
                return

    def add_text(begin: int, end: int) -> None:
        nonlocal links
        if end > begin:
            text.append(source[begin:end])
            links += (end - begin) * bool(link_depth)

    at = 0
    for found in _MARKUP.finditer(source):
        add_text(at, found.start())
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            end_block()
            link_depth = 0
        elif tag == "br":
            text.append(" ")
        if found[2]:
            close({tag}, frozenset() if tag in _BLOCKS else _BLOCKS)
            link_depth -= tag == "a" and link_depth > 0
        elif tag not in _VOID:
            if tag in _BLOCKS:
                close({"p"}, _HOLDERS)
            if tag in _ENDS:
                close(_ENDS[tag], _HOLDERS - _ENDS[tag])
            around = elements[stack[-1]]
            hidden, names = _marks(tag, found[4]) if found[4] and tag not in _ARTICLE_TAGS else (False, frozenset())
            if tag == "form":
                names |= {f"{_FORM}-{len(elements)}-"}
            elements.append(_Element(tag, stack[-1], around.aside or hidden or tag in _ASIDE_TAGS, around.names | names if names else around.names,
                                     len(elements) if tag in _BLOCKS else around.block))
            stack.append(len(elements) - 1)
            is_open[tag] += 1
            link_depth += tag == "a"
    add_text(at, len(source))
    end_block()
    return page


def main_text(source: str) -> str:
    """The article's blocks, one per line, in page order; empty if the page has no such text."""
    page = _parse(source)
    elements, blocks = page.elements, _without_asides(page)
    for at, text, links in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
        # Text directly inside a container counts for the container itself.
        up = at if elements[at].tag in _HOLDERS else elements[at].parent
        for level in range(1, _REACH + 1):
            if up < 0:
                break
            elements[up].score += points / level
            up = elements[up].parent
        elements[at].chars += len(text)
        elements[at].link_chars += links
    for e in reversed(elements[1:]):  # every element comes after the one around it
        elements[e.parent].chars += e.chars
        elements[e.parent].link_chars += e.link_chars
    if not blocks:
        return ""
    value = [e.score * (1 - e.link_chars / e.chars) if e.chars else 0.0 for e in elements]
    best = max(range(len(elements)), key=value.__getitem__)
    return "\n".join(_around(elements, blocks, best))


def _around(elements: list[_Element], blocks: list[tuple[int, str, int]], best: int) -> Iterator[str]:
    """The texts of the article that the best element is in, and of what stands beside it."""
    path = [best]
    while elements[path[-1]].parent >= 0:
        path.append(elements[path[-1]].parent)
    tags = [elements[at].tag for at in path]
    whole = max((n for n, tag in enumerate(tags) if tag == "article"), default=0)
    if not {"article", "main"} & set(tags):  # elements around it that hold nothing else
        while whole + 1 < len(path) and elements[path[whole + 1]].chars == elements[path[whole]].chars:
            whole += 1
    # Neighbours are looked for in the main element, or else in the one around the article.
    last = max(whole + 1, *(n for n, tag in enumerate(tags) if tag == "main"), 0)
    while last < len(path) and tags[last - 1] in _PARTS:
        last += 1
    around = set(path[whole + 1:last + 1])
    kept = [False] * len(elements)
    for i, e in enumerate(elements):
        beside = e.parent in around and i not in around and e.link_chars < _LINKED * e.chars
        kept[i] = i == path[whole] or beside or e.parent >= 0 and kept[e.parent]
    for at, text, links in blocks:
        if kept[at] or at in around and links < _LINKED * len(text):
            yield text


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """Per row of pages: the columns in keep, and text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are left out; character references are decoded; white space inside a block becomes one space.
    A null, empty or textless page has an empty text; broken markup is read as far as it goes.
    Repeated rows are kept, other columns ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text=batch.schema.names[-1]):
                texts = [main_text(x.as_py() or "") for x in part.column(part.num_columns - 1)]
                yield pa.record_batch([*part.columns[:-1], pa.array(texts, pa.string())], names=[*keep, "text"])

    columns = pages.select(*(F.col(f"`{c}`") for c in keep), F.col(f"`{html_col}`").cast("string").alias("text"))
    return columns.transform(map_arrow, extract, columns.schema)
