"""The main text of web pages, without what surrounds it.

A page is cut into blocks at its block-level tags.  Side parts such as menus go.
An article with text beside its links stays as a whole.  Any other block is first
decided by itself: by length, share of link text and share of stop words.  Blocks
that say too little then get the label of their nearest decided neighbour.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import column_texts, slices

# Elements whose content is never text of the page; svg and math may close themselves.
_HIDDEN = frozenset("""script style noscript template svg math iframe object canvas textarea select button title
    audio video""".split())
_HIDDEN_ENDS = {tag: re.compile(rf"</{tag}\s*+>", re.I) for tag in _HIDDEN}
_OPENS = re.compile("<(?=[a-zA-Z/!?])")
_TAG = re.compile(r"<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+)>")
_ARTICLE = re.compile(r"<article[\s>]", re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements that must be closed and may hold blocks.
_PARTS = frozenset("""article aside blockquote center details dialog div dl fieldset figure footer form header
    main menu nav ol section table ul""".split())
_BLOCKS = _PARTS | frozenset("""address body caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr html legend li option p
    pre summary tbody td tfoot th thead tr""".split())
_SIDE_PARTS = frozenset("aside dialog footer form header menu nav".split())
# Words in class, id and role names of parts that may not be the article.
_SIDE_WORDS = ("ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|commentlist|complementary"
               "|consent|contentinfo|cookies?|disqus|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation"
               "|newsletter|notices?|pager|pagination|popup|promos?|promoted|promotion|recommended|related|replies"
               "|respond|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|subscription|toolbar")
_SIDE_WORD = re.compile(_SIDE_WORDS, re.I)
_SIDE_NAME = re.compile(rf"(?!(?:has|with|no|without)[-_])(?!.*[-_](?:open|closed|enabled|disabled)\Z)"
                        rf"(?:.*[-_])?(?:{_SIDE_WORDS})(?:[-_].*)?", re.I)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from has have in is it not of on or that the this to was were which with you
    als auch auf aus bei das dem den der des die ein eine einer es für im ist mit nicht sich sie und von zu zum
    au aux avec ce dans de des du elle en est et il la le les ne pas par pour que qui se sur un une
    al como con de del el en es la las lo los más no para por que se su sus un una y
""".split())
SHORT, LONG = 70, 200  # characters
MOST_LINKS = 0.3
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.2, 0.3


@dataclass
class Block:
    text: str
    link_share: float
    article: int  # number of the outermost article around it, from 1; 0 outside
    side: bool


@dataclass
class _Named:
    """A part with the name of a side part, and what its blocks add up to."""

    parent: int  # the next such part around it, or -1
    inside: bool  # an article
    begin: int
    end: int = 0
    size: int = 0
    linked: float = 0.0
    around: bool = False  # the first article
    side: bool = False


def _has_side_name(attributes: str, ids: bool = True, whole: bool = False) -> bool:
    pattern = _SIDE_WORD if whole else _SIDE_NAME
    return any(pattern.fullmatch(name) for key, *found in _NAMES.findall(attributes) if ids or key.lower() != "id"
               for name in "".join(found).split())


def _mark_named(blocks: list[Block], names: list[int], named: list[_Named]) -> None:
    """Mark the blocks of named parts as side where links or place agree.

    Inside an article, or with text before and after where none is marked, a part
    is side if much of it is links.  Elsewhere it is, unless it surrounds the article."""
    for i, (block, name) in enumerate(zip(blocks, names)):
        if name >= 0 and not block.side:
            part = named[name]
            part.end = i + 1
            part.size += len(block.text)
            part.linked += len(block.text) * block.link_share
    for part in reversed(named):
        if part.parent >= 0:
            outer = named[part.parent]
            outer.end = max(outer.end, part.end)
            outer.size += part.size
            outer.linked += part.linked
            outer.around |= part.around
    free = [i for i, (b, name) in enumerate(zip(blocks, names))
            if name < 0 and not b.side and b.link_share <= MOST_LINKS and len(b.text) >= SHORT]
    total = sum(len(b.text) for b in blocks if not b.side)
    marked = any(b.article for b in blocks)
    for part in named:
        if part.inside or not marked and free and free[0] < part.begin and part.end <= free[-1]:
            part.side = part.linked > MOST_LINKS * part.size
        else:
            most = 2 * part.size > total
            part.side = not (most and (part.around if marked else not free or part.begin < free[0]))
        part.side |= part.parent >= 0 and named[part.parent].side
    for block, name in zip(blocks, names):
        block.side |= name >= 0 and named[name].side


def _marks(page: str) -> Iterator[tuple[int, int, re.Match | None]]:
    """Where markup begins and ends, with the match of tags that may cut blocks.

    The page is read once: a tag ends at the next ``>`` unless that stands in quotes.
    After a tag whose quotes never close, quotes no longer reach beyond a ``>``."""
    at, close, quotes_reach = 0, -1, True
    while found := _OPENS.search(page, at):
        at = found.start()
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4)
            end = end + 3 if end >= 0 else len(page)
            yield at, end, None
            at = end
            continue
        if close < at:
            close = page.find(">", at)
            if close < 0:  # only comments can follow
                at = page.find("<!--", at)
                if at >= 0:
                    yield at, len(page), None
                return
        tag = _TAG.match(page, at, close + 1)
        if not tag and quotes_reach and page[at + 1:at + 3].strip("/")[:1].isalpha():
            tag = _TAG.match(page, at)
            quotes_reach = tag is not None
        name = (tag["tag"] if tag else re.split(r"[\s/>]", page[at + 1:at + 12], maxsplit=1)[0]).lower()
        end = tag.end() if tag else close + 1
        if name in _HIDDEN and not (tag and tag["end"]):
            closed = name in ("svg", "math") and tag and page[end - 2] == "/"
            if not closed:
                last = _HIDDEN_ENDS[name].search(page, close + 1)
                end = last.end() if last else len(page)
            tag = None
        yield at, end, tag
        at = end


def page_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, with white space made single."""
    blocks: list[Block] = []
    texts: list[str] = []
    linked = 0
    in_link = False
    articles = 0
    has_article = _ARTICLE.search(page) is not None
    named: list[_Named] = []
    names: list[int] = []  # for each block, the named part around it
    own = -1
    # Open parts: tag, number of the article around it, inside a side part, named
    # part around it, inside the element that holds the story, no side part but forms.
    parts: list[tuple[str, int, bool, int, bool, bool]] = []
    outside = ("", 0, False, -1, False, True)
    opened: Counter[str] = Counter()

    def close() -> None:
        nonlocal linked
        if text := " ".join("".join(texts).split()):
            _, article, side, name, _, _ = parts[-1] if parts else outside
            blocks.append(Block(text, min(1.0, linked / len(text)), article, side))
            names.append(own if own >= 0 else name)
        texts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            texts.append(html.unescape(raw))
            if in_link:
                linked += len(texts[-1].strip())

    at = 0
    for begin, end, mark in _marks(page):
        add(page[at:begin])
        at = end
        tag = mark["tag"].lower() if mark else ""
        if tag == "a":
            in_link = not mark["end"]
        elif tag == "br":
            texts.append(" ")
        elif tag in _BLOCKS:
            close()
            in_link, own = False, -1
            _, article, side, name, inside, forms = parts[-1] if parts else outside
            if tag not in _PARTS:
                if not mark["end"] and tag not in ("body", "html") and _has_side_name(mark["attributes"], tag not in _HEADINGS):
                    own = len(named)
                    named.append(_Named(name, inside, len(blocks)))
            elif mark["end"]:
                while opened[tag]:
                    last = parts.pop()[0]
                    opened[last] -= 1
                    if last == tag:
                        break
            else:
                begins = tag in ("article", "main")
                if begins and side and forms:
                    side = False  # some pages are one large form
                side = side or tag in _SIDE_PARTS and not (article and tag == "header")
                # Ids of sections are mostly made from their headings.
                ids = tag != "section" or not inside and has_article
                if _has_side_name(mark["attributes"], ids, whole=begins):
                    named.append(_Named(name, inside, len(blocks)))
                    name = len(named) - 1
                if begins and not article:
                    article = articles = articles + 1
                    if article == 1 and name >= 0:
                        named[name].around = True
                opened[tag] += 1
                parts.append((tag, article, side, name, inside or tag == "article" or tag == "main" and not has_article,
                              forms and (not side or tag == "form")))
    add(page[at:])
    close()
    _mark_named(blocks, names, named)
    return blocks


def _stop_word_share(text: str) -> float:
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)


def _decide(block: Block, share: float, listed: bool) -> bool | None:
    """Whether a block outside articles is main text; None if it can't say.

    ``share`` is that of stop words; it says nothing unless the page's language
    is ``listed``."""
    if block.link_share > MOST_LINKS:
        return False
    if len(block.text) < SHORT:
        return None
    if not listed or share >= MANY_STOP_WORDS or share >= FEW_STOP_WORDS and len(block.text) >= LONG:
        return True
    return None


def main_text(page: str) -> str:
    """The blocks of the main text, joined by an empty line.

    Undecided blocks take the label of the nearest decided one outside articles
    and side parts; between two equally near ones they stay.  Where none is
    decided, they stay if no article has text."""
    blocks = page_blocks(page)
    # An article of nothing but links is a pointer to another page.
    articles = {b.article for b in blocks if b.article and not b.side and b.link_share <= MOST_LINKS}
    prose = {i: _stop_word_share(b.text) for i, b in enumerate(blocks)
             if not b.side and b.link_share <= MOST_LINKS and len(b.text) >= SHORT}
    # In other languages than those of the stop words, most text has few of them.
    known = sum(len(blocks[i].text) for i, share in prose.items() if share >= FEW_STOP_WORDS)
    listed = 2 * known >= sum(len(blocks[i].text) for i in prose)
    labels = [None if b.side or b.article else _decide(b, prose.get(i, 0.0), listed) for i, b in enumerate(blocks)]
    before, after = [], []
    for out, order in ((before, labels), (after, labels[::-1])):
        far, last = len(labels), not articles
        for label in order:
            far, last = (0, label) if label is not None else (far + 1, last)
            out.append((far, last))
    near = [a[1] if a[0] < b[0] else b[1] if b[0] < a[0] else a[1] or b[1] for a, b in zip(before, after[::-1])]
    kept = [not b.side and (b.article in articles if b.article else label) for b, label in zip(blocks, near)]
    if not any(kept):
        kept = [not b.side and b.article > 0 for b in blocks]
    return "\n\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Return page_id, url, text and n_chars (code points) for each row of
    pages (page_id, url, html); a null or empty page has an empty text.

    Other columns are ignored.  Pages of any length are read whole, in time that
    grows with their length, however broken their markup."""

    def extract(batches) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = pa.array(map(main_text, column_texts(part, "html")), pa.string())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts],
                                             ["page_id", "url", "text"])

    found = pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
