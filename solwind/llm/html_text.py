"""Main text of web pages by two-pass block rules.

The first pass cuts a page into blocks and decides those it can: blocks of some
length with enough stop words are text, and so are long ones with few links in
any language; blocks made of links, or inside menus, headers, footers, adverts,
forms and the like, are not; an article element holds text whatever its words.
The second pass gives every undecided block, a short one or one with many links,
the label of the nearest decided neighbour.
"""

from __future__ import annotations

import html
import re
from bisect import bisect

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never page text.
RAW = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "head", "title"}
#: Elements that hold navigation, notices and controls.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea", "fieldset"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that start and end a block.
BLOCK = ASIDE | {
    "address", "article", "blockquote", "body", "br", "center", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "h1",
    "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "option", "p", "pre", "section", "summary", "table", "tbody",
    "td", "tfoot", "th", "thead", "tr", "ul"}
#: Of these, the ones that some pages put around everything.
WRAPPERS = {"header", "form", "dialog", "fieldset"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Words that mark such places in other elements, where a class, id or role name starts with one.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pagination", "popup", "promo", "related", "respond", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Words that may stand before them, as in site-footer; with-sidebar or section-header say nothing of the kind.
POSITIONS = {"site", "global", "left", "right", "top", "bottom", "main", "primary", "secondary"}
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to was we
    were which will with you
    aber als am auch auf aus bei das dem den der des die durch ein eine einem einen einer er es für hat ich im ist mit nach nicht noch
    nur oder sich sie sind so über um und von vor war wie wir zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou par pas plus pour qu que qui
    sa se ses son sont sur un une vous
    al como con cuando del el ella en entre era es esta este esto fue ha han hay la las lo los más me muy no nos o para pero por que se
    ser si sin sobre su sus también un una uno y ya
    """.split())
LONG_WORDS, STOP_SHARE, LINK_SHARE = 10, 0.2, 0.5
#: From so many bytes on, a block with at most this share of links is text without stop words too.  Bytes, as some
#: scripts set no spaces and say more in a letter, which then takes more bytes.
LONG_BYTES, FEW_LINKS = 120, 0.2

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
PART = re.compile(r"[a-z]+")


def aside_name(attributes: str) -> str | None:
    """The word by which a class, id or role name marks an aside."""
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            parts = PART.findall(name)
            word = parts[1] if len(parts) > 1 and parts[0] in POSITIONS else parts[0] if parts else None
            if word in ASIDE_NAMES:
                return word
    return None


def elements(page: str) -> tuple[list[tuple], dict[int, int], list[int]]:
    """The page's tags (start, end, whether it ends an element, name, attributes), without those inside raw elements.

    Also the place in this list of each element's end tag by that of its start,
    and the places where an article or main element starts that is no aside.
    """
    tags, ends, articles, opened, at = [], {}, [], {}, 0
    endless = set()  # raw elements whose end tag doesn't come again
    while tag := TAG.search(page, at):
        at = tag.end()
        end, name = bool(tag[1]), (tag[2] or "").lower()
        if name in RAW and not end and name not in endless:
            stop = re.compile(rf"</{name}\s*>", re.IGNORECASE | re.ASCII).search(page, at)
            if not stop:
                endless.add(name)
            if stop or name in ("script", "style"):
                at = stop.end() if stop else len(page)
        elif end and opened.get(name):
            ends[opened[name].pop()] = len(tags)
        elif name and not end:
            opened.setdefault(name, []).append(len(tags))
            if name in ("article", "main") and not aside_name(tag[3]):
                articles.append(len(tags))
        tags.append((tag.start(), at, end, name, tag[3] or ""))
    return tags, ends, articles


def blocks(page: str) -> list[tuple[str, int, str]]:
    """The page's blocks in order: text, number of its characters inside links, and place ("aside", "article" or "").

    A marked element that never ends is taken for ordinary markup, so a
    missing end tag can't swallow the page.
    """
    found, text, linked, link = [], [], 0, 0
    aside, article, at = None, 0, 0  # aside: the place of the open element's end tag
    tags, ends, articles = elements(page)

    def close():
        nonlocal text, linked
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            found.append((whole, linked, "aside" if aside else "article" if article else ""))
        text, linked = [], 0

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        linked += len(piece.strip()) if link else 0

    for i, (start, after, end, name, attributes) in enumerate(tags):
        add(page[at:start])
        at = after
        if not name or name in RAW:
            continue
        if name in BLOCK:
            close()
        if aside:
            if i == aside:
                close()
                aside = None
        elif i in ends and name not in ("html", "body", "article", "main"):
            word = aside_name(attributes)
            # An article's own header holds its title.
            marked = name in ASIDE and not (article and name == "header")
            marked = marked or word is not None and not (word == "header" and (article or name in HEADINGS))
            inside = bisect(articles, i)
            around = inside < len(articles) and articles[inside] < ends[i]
            if marked and not (around and (name in WRAPPERS or name not in ASIDE)):
                close()
                aside = ends[i]
        if name in ("article", "main") and not aside:
            article = max(0, article + (-1 if end else 1))
        if name == "a":
            link = 0 if end else 1
    add(page[at:])
    close()
    return found


def main_text(page: str | None) -> str:
    """The page's text blocks, joined by one space; empty for a null, empty or textless page."""
    parts = blocks(page or "")
    labels: list[bool | None] = []
    for text, linked, place in parts:
        words = text.lower().split()
        stops = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words)
        if place:
            labels.append(place == "article")
        elif linked > LINK_SHARE * len(text):
            labels.append(False)
        else:
            long = len(text.encode(errors="replace")) >= LONG_BYTES and linked <= FEW_LINKS * len(text)
            labels.append(True if long or len(words) >= LONG_WORDS and stops >= STOP_SHARE * len(words) else None)
    decided = [i for i, label in enumerate(labels) if label is not None]
    kept, before = [], -1
    for i, (text, _, _) in enumerate(parts):
        while before + 1 < len(decided) and decided[before + 1] <= i:
            before += 1
        near = [decided[j] for j in (before, before + 1) if 0 <= j < len(decided)]
        # Between two neighbours as near, text wins; without any, the block is all there is.
        distance = min((abs(i - j) for j in near), default=0)
        if any(labels[j] for j in near if abs(i - j) == distance) or not near:
            kept.append(text)
    return " ".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (html and others) with ``text``, the main text, in place of html; a column named text is replaced."""

    @F.pandas_udf("string")
    def extract(page: pd.Series) -> pd.Series:
        return page.map(main_text, na_action=None)

    return pages.withColumn("text", extract(F.coalesce("html", F.lit("")))).drop("html")
