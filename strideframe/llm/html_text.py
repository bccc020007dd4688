"""Main text of web pages by rules on text blocks, in two passes.

A page is cut into blocks at its block-level tags. The first pass decides blocks
by where they stand, their share of linked text, their length and their share of
stop words. Short blocks that this leaves open take, in a second pass, the label of
the nearest decided block before or after them in the same part of the page.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STOP_WORDS = frozenset(
    # English, German, French, Spanish
    """a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to
    was we were which will with you
    aber als am auch auf aus bei bin das dem den der des die ein eine einem einen einer es für hat ich im ist mit nicht sich sie
    sind und uns von war wie wir zu zum zur
    au aux avec ce ces cette dans de du elle en est et il ils je la le les leur lui mais ne nous ou où par pas pour qui que sa se
    ses son sont sur un une vous
    al como con del el ella ellos era esta este ha la las lo los más no para pero por se sin sobre su sus te una uno y ya""".split()
)
MAX_LINKS = 0.33
LONG_WORDS = 10
FEW_STOPS, MANY_STOPS = 0.1, 0.25

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is no text of the page.
_RAW = frozenset("script style template noscript iframe textarea select button svg object title".split())
#: Parts of a page around its article, by tag and by the words in class, id or role.
_ASIDE_TAGS = frozenset("nav footer aside form menu dialog head".split())
_ASIDE_NAMES = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header masthead
    menu nav navbar navigation newsletter notice pagination popup promo promoted related reply replies share sharing sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)
#: What follows in a name tells of another part of the page: the element "has-sidebar" is not the sidebar.
_LAYOUT = re.compile(r"""(?<![a-z])(?:has|no|with|without)[_-][^\s"']*""")
#: Blocks that hold running text rather than other blocks.
_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption table tr td th li dt dd".split())
_MAIN_TAGS = frozenset(("article", "main"))
#: Their end tags may be left out: the next one of the kind, or the parent's end, closes them.
_OPEN_ENDED = frozenset("p li dt dd tr td th option thead tbody tfoot".split())


def blocks(page: str) -> list[tuple[str, int, bool, bool]]:
    """The page's blocks in order: text, characters of it in links, whether inside an article, whether in a part around it."""
    found: list[tuple[str, int, bool, bool]] = []
    stack: list[tuple[str, bool, int]] = []  # open tag, inside an article, in a part around it (1: by name, 2: by tag)
    text: list[str] = []
    linked = links = 0
    raw = ""
    at = 0

    def end_block() -> None:
        nonlocal linked
        words = " ".join("".join(text).split())
        if words:
            inside, aside = stack[-1][1:] if stack else (False, 0)
            found.append((words, linked, inside, aside > 0))
        text.clear()
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        part = html.unescape(part)
        text.append(part)
        if links:
            linked += len(part.strip())

    for m in _TOKEN.finditer(page):
        if not raw and m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if raw:
            raw = "" if m[1] and tag == raw else raw
            continue
        if not tag:
            continue
        if tag in _RAW:
            raw = "" if m[1] or m[3].endswith("/") else tag
            continue
        if tag == "a":
            links = 0 if m[1] else 1
        if tag in _INLINE:
            continue
        end_block()
        links = 0
        if m[1]:
            if any(tag == x[0] for x in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in _VOID:
            if tag in _OPEN_ENDED and stack and stack[-1][0] == tag:
                stack.pop()
            inside, aside = stack[-1][1:] if stack else (False, 0)
            main, named = _names(tag, m[3], inside)
            main |= tag in _MAIN_TAGS
            # A name may be that of a layout around the article; comments and teasers are named themselves or stand in an article.
            if main and not named and aside == 1 and all(x[0] != "article" for x in stack):
                aside = 0
            # A header inside an article holds its title.
            if tag in _ASIDE_TAGS or (tag == "header" and not inside):
                aside = 2
            elif named and not main:
                aside = max(aside, 1)
            stack.append((tag, inside or main, aside))
    if not raw:
        add(page[at:])
    end_block()
    return found


def _names(tag: str, attributes: str, inside: bool) -> tuple[bool, bool]:
    """Whether a tag's class, id and role name the main part of a page, and whether a part around it.

    Inside an article a header holds the title, and paragraphs may have any name but that
    of such a part itself: "market-share" is no share button.
    """
    main = named = False
    if not attributes or tag in ("html", "body"):
        return main, named
    aside = _ASIDE_NAMES - {"header"} if inside else _ASIDE_NAMES
    for value in _NAMED.findall(attributes):
        for name in _LAYOUT.sub("", value.lower()).strip("\"'").split():
            words = {name} if inside and tag in _TEXT_TAGS else set(re.split(r"[^a-z]+", name))
            if words & aside:
                named = True
            elif "main" in words:
                main = True
    return main, named


def _stop_share(words: str) -> tuple[int, float]:
    """The number of words and the share of stop words among them."""
    parts = words.lower().split()
    return len(parts), sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in parts) / len(parts)


def _first_pass(found: list[tuple[str, int, bool, bool]]) -> list[bool | None]:
    """For each block true for main text, false for the rest, None for one that its neighbours must decide."""
    shares = [_stop_share(b[0]) for b in found]
    # Where no block reads like one of the languages listed, a lack of their stop words means nothing.
    listed = any(n >= LONG_WORDS and stops >= MANY_STOPS and not b[3] for (n, stops), b in zip(shares, found, strict=True))

    def label(words: str, linked: int, inside: bool, aside: bool, n: int, stops: float) -> bool | None:
        if aside:
            return False
        if linked > MAX_LINKS * len(words):
            # Inside an article this may be a list of sources or a short paragraph around a link.
            return None if inside else False
        if n < LONG_WORDS:
            return None
        # An article's own marks weigh more than its style: lists and tables in it are kept.
        return inside or not listed or stops >= MANY_STOPS or (None if stops >= FEW_STOPS else False)

    return [label(*b, *s) for b, s in zip(found, shares, strict=True)]


def main_text(page: str | None) -> str:
    """The text of the page's main blocks, joined by spaces; empty if there are none."""
    found = blocks(page or "")
    labels = _first_pass(found)
    last, before = {}, []
    for k, b in enumerate(found):
        before.append(last.get(b[2]))
        if labels[k] is not None and not b[3]:
            last[b[2]] = k
    last, kept = {}, []
    for k in range(len(found) - 1, -1, -1):
        inside = found[k][2]
        label = labels[k]
        if label is None:
            near = [x for x in (before[k], last.get(inside)) if x is not None]
            # Without a decided neighbour, only an article's own blocks are main text.
            label = labels[min(near, key=lambda x: (abs(x - k), not labels[x]))] if near else inside
        if labels[k] is not None and not found[k][3]:
            last[inside] = k
        if label:
            kept.append(found[k][0])
    return " ".join(reversed(kept))


@F.pandas_udf(T.StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each row's ``html``; empty for a null, empty or textless page.

    Every row is read on its own, repeated rows alike; an input column ``text`` is replaced.
    """
    return pages.withColumn("text", _main_texts("html"))
