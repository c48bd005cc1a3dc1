"""Main text of web pages, from flat text blocks judged by a small decision tree.

A page becomes a flat list of text blocks.  A block is described by its number of words and
share of linked words, by those of the blocks before and after it, and by the kind of part around
it: marked as an article, set apart by its element or name, or neither.  Names like "sidebar" or
"widget" also occur around articles, so a name that would set apart nearly all text tells nothing.
A decision tree learned from a small table of labelled blocks tells main text from the rest.

Reading a page takes time in proportion to its length, however malformed it is.
"""

from __future__ import annotations

import re
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketflow.llm.common import map_text, table

#: Comments, elements whose content is no text, tags, and text.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|template|noscript|textarea|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<rest>(?:\"[^\"]*+\"|'[^']*+'|[^'\"<>]++)*+)>|<[!?/][^<>]*+>|(?P<text>[^<]+|<)",
    re.S | re.I,
)
CLUE = re.compile(r"(?<![\w-])(?P<name>class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strong strike sub sup "
    "time tt u var wbr".split()
)
#: Elements that have no end tag or may lack one and tell nothing about their text; they are not kept open.
UNNESTED = INLINE | frozenset("thead tbody tfoot option hr input meta link base col source html body head".split())
#: Elements that may lack an end tag: the next start tag ends the open ones named first, within those named second.
NEXT_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
}
#: Of the elements that are not inline, those that a paragraph may hold; any other ends it.
IN_PARAGRAPH = frozenset(
    "button select option label input object video audio source canvas map picture output meter progress datalist ruby math meta link".split()
)
ASIDE_TAGS = frozenset("nav footer aside header button select dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that name adverts, notices and readers' comments.
FOREIGN_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent notice alert popup modal newsletter "
    "subscribe comment comments reply replies disqus".split()
)
#: Of these, the words that also mark adverts within a paragraph.
ADVERT_WORDS = frozenset("ad ads advert adverts advertisement sponsor sponsored promo".split())
#: Words that name a place on the page, which may hold article text all the same; a form is such a place, too.
PLACE_WORDS = frozenset(
    "form banner menu nav navbar navigation breadcrumb breadcrumbs sidebar aside widget footer header masthead share social "
    "related pagination toolbar search login".split()
)
#: A name with one of these tells how a page is set up, as in "has-sidebar" or "comments-open".
SETUP_WORDS = frozenset("has with no without free open closed enabled disabled".split())
#: With one of these, "header" names the head of the article.
ARTICLE_WORDS = frozenset("article content entry post story page".split())
OPEN, ARTICLE, ASIDE = 0, 1, 2

#: Invented pages as (words, share of linked words, surroundings, main text?) for each block in page order.
LABELLED = (
    ((6, 1, ASIDE, 0), (9, 0, ASIDE, 0), (8, 0, ARTICLE, 1), (120, 0, ARTICLE, 1), (1, 0, ARTICLE, 1), (45, 0.1, ARTICLE, 1),
     (2, 1, ARTICLE, 1), (12, 0, ASIDE, 0)),
    ((1, 1, ASIDE, 0), (1, 1, ASIDE, 0), (1, 0, ARTICLE, 1), (14, 0.2, OPEN, 0), (60, 0, ASIDE, 0), (200, 0, ASIDE, 0)),
    ((3, 1, OPEN, 0), (2, 1, OPEN, 0), (4, 1, OPEN, 0), (7, 0, OPEN, 1), (80, 0, OPEN, 1), (60, 0.05, OPEN, 1), (3, 0, OPEN, 1),
     (90, 0, OPEN, 1), (5, 1, OPEN, 0), (4, 0.75, OPEN, 0), (6, 0.5, OPEN, 0)),
    ((2, 1, OPEN, 0), (40, 0.9, OPEN, 0), (9, 0, OPEN, 1), (150, 0.02, OPEN, 1), (12, 0, OPEN, 1), (70, 0.2, OPEN, 1), (25, 0.8, OPEN, 0)),
    ((300, 0, OPEN, 1),), ((2, 0, OPEN, 1),), ((1, 1, OPEN, 0),), ((30, 0, ASIDE, 0),), ((25, 0, ARTICLE, 1),),
    ((1, 1, OPEN, 0), (1, 1, OPEN, 0), (20, 0, OPEN, 1), (5, 0, OPEN, 1), (15, 0, OPEN, 1), (3, 1, OPEN, 0)),
    ((5, 1, ARTICLE, 1), (8, 1, ARTICLE, 1), (30, 0.5, ARTICLE, 1), (12, 1, ARTICLE, 1), (2, 0.5, ARTICLE, 1), (60, 0.7, ARTICLE, 1)),
    ((8, 0, OPEN, 0), (50, 0, OPEN, 0), (3, 0, ARTICLE, 1), (40, 1, ARTICLE, 1), (1, 1, ARTICLE, 1), (35, 0, OPEN, 0), (4, 0, OPEN, 0)),
    ((2, 0, OPEN, 0), (90, 0.4, ARTICLE, 1), (20, 0.9, ARTICLE, 1), (9, 0.6, ARTICLE, 1), (110, 0, OPEN, 0), (1, 0, OPEN, 0)),
    ((2, 1, ASIDE, 0), (5, 0, ASIDE, 0), (70, 0, OPEN, 1), (90, 0, OPEN, 1), (3, 0, ASIDE, 0), (60, 0, OPEN, 1), (250, 0, ASIDE, 0)),
    ((80, 0, ARTICLE, 1), (4, 0, ASIDE, 0), (70, 0, ARTICLE, 1), (2, 0, ARTICLE, 1), (58, 0, ASIDE, 0), (25, 0, ARTICLE, 1), (9, 1, ASIDE, 0)),
    ((2, 1, OPEN, 0), (6, 0, OPEN, 1), (60, 0, OPEN, 1), (7, 1, OPEN, 1), (75, 0, OPEN, 1), (12, 1, OPEN, 1), (40, 0, OPEN, 1), (2, 1, OPEN, 1),
     (50, 0, OPEN, 1), (3, 1, OPEN, 0), (2, 1, OPEN, 0)),
)


class Element:
    """An element of a page, with the unlinked words directly in it and all in all, and whether it holds a main heading."""

    __slots__ = ("tag", "attributes", "outer", "own", "words", "titled")

    def __init__(self, tag: str, attributes: str, outer: int) -> None:
        self.tag, self.attributes, self.outer, self.own, self.words, self.titled = tag, attributes, outer, 0, 0, tag == "h1"


class OpenElements:
    """The elements that are open at a place in the page, innermost last, and where in this list each name stands."""

    def __init__(self) -> None:
        self.elements = [Element("", "", 0)]
        self.around = [0]
        self.places: dict[str, list[int]] = {}

    def innermost(self) -> Element:
        return self.elements[self.around[-1]]

    def open(self, tag: str, attributes: str) -> None:
        self.elements.append(Element(tag, attributes, self.around[-1]))
        self.places.setdefault(tag, []).append(len(self.around))
        self.around.append(len(self.elements) - 1)

    def last(self, tags: tuple[str, ...]) -> int:
        """Place of the innermost open element of one of these names, 0 if there is none."""
        return max((places[-1] for tag in tags if (places := self.places.get(tag))), default=0)

    def close(self, place: int) -> None:
        """Close the element at this place and all within it."""
        while place and len(self.around) > place:
            self.places[self.innermost().tag].pop()
            self.around.pop()


def blocks(page: str) -> tuple[list[str], np.ndarray]:
    """The page's text blocks in order, and for each its words, linked share and surroundings."""
    texts: list[str] = []
    facts: list[tuple[int, float, int]] = []
    parts: list[str] = []
    page_tree = OpenElements()
    linked, in_link = 0, False
    # Inline elements that are open since an advert began within a paragraph.
    advert: list[str] = []

    def close() -> None:
        nonlocal linked
        if words := "".join(parts).split():
            texts.append(" ".join(words))
            facts.append((len(words), min(1.0, linked / len(words)), page_tree.around[-1]))
            page_tree.innermost().own += max(0, len(words) - linked)
        parts.clear()
        advert.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        if token["text"]:
            if not advert:
                parts.append(text := unescape(token["text"]))
                if in_link:
                    linked += len(text.split())
        elif token["tag"]:
            tag, ends = token["tag"].lower(), bool(token["end"])
            if tag == "a":
                in_link = not ends
            elif tag == "br":
                parts.append(" ")
            if tag in INLINE:
                if ends and advert and advert[-1] == tag:
                    advert.pop()
                elif not ends and tag not in ("br", "img", "wbr") and (advert or _names(tag, token["rest"]) & ADVERT_WORDS):
                    advert.append(tag)
                continue
            close()
            if not ends and tag not in IN_PARAGRAPH and page_tree.innermost().tag == "p":
                page_tree.close(page_tree.last(("p",)))
            if tag in UNNESTED:
                continue
            if ends:
                page_tree.close(page_tree.last((tag,)))
            else:
                ended, within = NEXT_ENDS.get(tag, ((), ()))
                if (place := page_tree.last(ended)) > page_tree.last(within):
                    page_tree.close(place)
                page_tree.open(tag, token["rest"])
    close()
    found = _surroundings(page_tree.elements)
    return texts, np.array([(words, share, found[i]) for words, share, i in facts], float).reshape(-1, 3)


def _surroundings(elements: list[Element]) -> list[int]:
    """The kind of part that each element belongs to."""
    for element in elements[:0:-1]:
        outer = elements[element.outer]
        element.words += element.own
        outer.words += element.words
        outer.titled |= element.titled
    elements[0].words += elements[0].own
    names = [_names(element.tag, element.attributes) for element in elements]
    telling = PLACE_WORDS
    while True:
        found, hidden = _kinds(elements, names, telling)
        left = sum(element.own for element, kind in zip(elements, found, strict=True) if kind != ASIDE)
        # Names that would leave hardly any text speak of how the page is built; the commonest one tells nothing then.
        if 10 * left >= sum(hidden.values()):
            return found
        telling -= {max(sorted(hidden), key=hidden.__getitem__)}


def _kinds(elements: list[Element], names: list[set[str]], telling: frozenset[str]) -> tuple[list[int], dict[str, int]]:
    """The kind of each element's part if ``telling`` words set a part aside, and how many words each of them hides."""
    found, foreign, because, hidden = [OPEN], [False], [""], {}
    total = elements[0].words
    for element, words in zip(elements[1:], names[1:], strict=True):
        kind, tag, reason = found[element.outer], element.tag, because[element.outer]
        # Readers' comments are often marked up as articles, but never hold the main part.
        named_foreign = words & FOREIGN_WORDS and not (element.titled and (2 * element.words > total or tag == "article"))
        foreign.append(tag != "main" and bool(foreign[element.outer] or named_foreign))
        places = words & telling - {"header" if kind == ARTICLE else ""}
        if foreign[-1] or tag in ASIDE_TAGS and not (tag == "header" and kind == ARTICLE):
            kind, reason = ASIDE, ""
        elif tag in ("article", "main"):
            kind, reason = ARTICLE, ""
        # The part with the main heading and much of the text is no menu, whatever it is called.
        elif kind != ASIDE and places and tag not in HEADINGS and not (element.titled and 5 * element.words > total):
            kind, reason = ASIDE, min(places)
        if reason:
            hidden[reason] = hidden.get(reason, 0) + element.own
        found.append(kind)
        because.append(reason)
    return found, hidden


def _names(tag: str, attributes: str) -> set[str]:
    """The words in an element's class, id and role; a heading's id only repeats its text."""
    words = {tag} & {"form"}
    for m in CLUE.finditer(attributes):
        if m["name"].lower() != "id" or tag not in HEADINGS:
            for name in (m[2] or m[3] or m[4] or "").lower().split():
                found = set(re.split(r"[_-]+", name))
                if not found & SETUP_WORDS:
                    words |= found - {"header"} if found & ARTICLE_WORDS else found
    return words


def features(facts: np.ndarray) -> np.ndarray:
    """Each block's facts with the words and links of its neighbours, and whether the page marks an article."""
    near = np.pad(facts[:, :2], ((1, 1), (0, 0)))
    marked = np.full((len(facts), 1), float((facts[:, 2] == ARTICLE).any()))
    return np.hstack([facts, near[:-2], near[2:], marked])


def grow(rows: np.ndarray, kept: np.ndarray) -> tuple | bool:
    """A decision tree as nested (feature, limit, tree up to the limit, tree above it), split by Gini impurity."""
    best = None
    for feature in range(rows.shape[1]) if 0 < kept.sum() < len(kept) else ():
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * kept[part].mean() * (1 - kept[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, limit, low
    if best is None:
        return bool(kept.mean() >= 0.5)
    _, feature, limit, low = best
    return feature, float(limit), grow(rows[low], kept[low]), grow(rows[~low], kept[~low])


@cache
def learned_tree() -> tuple | bool:
    pages = [np.array(page, float) for page in LABELLED]
    return grow(np.vstack([features(page[:, :3]) for page in pages]), np.concatenate([page[:, 3] for page in pages]))


def main_text(page: str, tree: tuple | bool) -> str:
    texts, facts = blocks(page)
    kept = []
    for text, row in zip(texts, features(facts).tolist(), strict=True):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, html: str, keep: list[str]) -> DataFrame:
    """Append ``text`` and its length ``n_chars`` in characters; a null or textless page gives an empty text."""
    tree = learned_tree()

    def results(column: pa.Array) -> list[pa.Array]:
        found = [main_text(page.as_py() or "", tree) for page in column]
        return [pa.array(found, pa.string()), pa.array([len(x) for x in found], pa.int64())]

    return map_text(pages, html, keep, "text string, n_chars long", results)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, folder, "pages"), "html", ["page_id", "url"])
