"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element ends a line. Article text is dense: the
lengths of text outside links, summed over a few neighbouring lines, surge where it starts
and dive where it ends. Short lines belong to the article too if they stand in the same
element as its dense ones, or between them.

Elements named as something beside the article, such as menus and adverts, are removed
first, unless they turn out to be a wrapper around the article. Where a page marks its
article as such, what is left inside the mark is the text, and density need not find it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_LINES = 3
#: A window with this much text is dense; on pages with less, one with half of the densest window's.
DENSE_CHARS = 80
#: Elements with less than this share of the most text are no home of the article on their own.
MIN_SHARE = 0.25

TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
#: Elements whose content is no markup: only their own end tag ends them.
RAW_END = {
    name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "textarea", "title", "iframe")
}
SIDE_ELEMENTS = {"nav", "header", "footer", "aside", "menu", "dialog", "button", "select", "noscript", "template", "svg"}
#: Words in a class, id or role that name something beside the article.
SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|popup|newsletter"
    r"|comments?|replies|respond|disqus)(?:$|[\s_-])", re.I,
)
#: Words that name such a thing too, but also the layout of an element around the whole page.
LAYOUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|breadcrumbs?|header|footer|sidebar|side|aside|widget|notice|modal"
    r"|subscribe|share|social|related|login|search)(?:$|[\s_-])", re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE = {"p", "pre", "blockquote"} | HEADINGS
#: Elements that end where one of these starts, if their own end tag is omitted; all other blocks end a paragraph.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "optgroup": {"option", "optgroup"},
    "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "tbody": {"thead", "tbody"}, "tfoot": {"thead", "tbody"},
}
#: What starts inside one of these ends nothing outside it.
HOLDERS = {"ul", "ol", "menu", "dl", "table", "select", "datalist", "button"}


class Element(NamedTuple):
    """An open element: the numbers of the removable part, the text container and the one around that."""

    name: str
    part: int
    home: int
    outer: int
    article: bool


class Line(NamedTuple):
    text: str
    plain: int  # characters outside links
    part: int
    home: int
    outer: int
    leaf: str  # the element that the text stands in
    nth: int
    article: bool  # in an article element


@dataclass
class Part:
    """An element named as something beside the article; the first stands for the page."""

    parent: int
    sure: bool  # the name is never that of a wrapper
    in_article: bool
    articles: int = 0  # article elements that start in it, outside other parts
    held: int = 0  # characters outside links


def _side(name: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is named as beside the article, and whether that is sure.

    The header of an article holds its title, and a paragraph is no layout, whatever its name.
    """
    names = [v.strip("\"'") for v in NAMES.findall(attributes)]
    sure = name in SIDE_ELEMENTS and not (in_article and name == "header") or any(map(SIDE_NAMES.search, names))
    return sure or name == "form" or name not in PROSE and any(map(LAYOUT_NAMES.search, names)), sure


def lines_of(page: str) -> tuple[list[Line], list[Part]]:
    """All text lines of a page, and the parts that may have to be removed."""
    lines, parts = [], [Part(0, False, False)]
    stack, opened, homes = [Element("", 0, 0, 0, False)], Counter(), 0
    text, plain, link, at = [], 0, False, 0

    def take(end: int) -> None:
        nonlocal plain
        if end > at:
            text.append(page[at:end])
            plain += 0 if link else len(page[at:end].strip())

    def end_line() -> None:
        nonlocal plain
        if line := " ".join(html.unescape("".join(text)).split()):
            top = stack[-1]
            lines.append(Line(line, min(plain, len(line)), top.part, top.home, top.outer, top.name, len(lines), top.article))
        text.clear()
        plain = 0

    def close(names: set[str], holders: set[str] = frozenset()) -> None:
        """Close the innermost open element of ``names`` and all in it, unless a holder is in between."""
        if any(opened[n] for n in names):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name in names:
                    opened.subtract(e.name for e in stack[i:])
                    del stack[i:]
                    break
                if stack[i].name in holders:
                    break

    while tag := TAG.search(page, at):
        take(tag.start())
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW_END and not closing:
            end = RAW_END[name].search(page, at)
            at = end.start() if end else len(page)
            continue
        if name == "a":
            link = not closing
        inline = name in INLINE
        if not inline:
            end_line()
            link = link and not closing
        if name in VOID or name in ("html", "head", "body") or name == "svg" and tag[3].endswith("/"):
            continue
        if closing:
            if opened[name]:
                end_line()
                close({name})
            continue
        side, sure = _side(name, tag[3], stack[-1].article) if name not in ARTICLE else (False, False)
        if inline and not side and not opened[name]:
            continue
        if not inline:
            close({"p"}, HOLDERS)
            if name in ENDED_BY:
                close(ENDED_BY[name], HOLDERS)
        top = stack[-1]
        part, home, outer = top.part, top.home, top.outer
        if side:
            end_line()
            parts.append(Part(part, sure, top.article))
            part = len(parts) - 1
        if name in ARTICLE:
            parts[part].articles += 1
        if side or name in ARTICLE or not (top.article or inline or name in PROSE):
            homes += 1
            home, outer = homes, home
        stack.append(Element(name, part, home, outer, top.article and not side or name in ARTICLE))
        opened[name] += 1
    take(len(page))
    end_line()
    return lines, parts


def _removed(lines: list[Line], parts: list[Part]) -> list[bool]:
    """Which parts lie beside the article; those that hold it are only wrappers."""
    for line in lines:
        parts[line.part].held += line.plain
    own = [p.held for p in parts]
    total = sum(own)

    def gather() -> None:
        """Add up what each part holds without the parts in it that are surely beside the article."""
        for part, held in zip(parts, own):
            part.held = held
        for part in parts[:0:-1]:
            if not part.sure:
                parts[part.parent].held += part.held

    gather()
    if not parts[0].articles and parts[0].held < 0.1 * total:
        whole = own.copy()
        for i in range(len(parts) - 1, 0, -1):
            whole[parts[i].parent] += whole[i]
            parts[i].sure = parts[i].sure and whole[i] <= total / 2
        gather()
    holds = [p.articles for p in parts]
    for i in range(len(parts) - 1, 0, -1):
        holds[parts[i].parent] += 0 if parts[i].sure else holds[i]
    removed = [False]
    for part, articles in zip(parts[1:], holds[1:]):
        wrapper = not part.sure and (
            part.held > parts[0].held / 2 and (part.in_article or not parts[0].articles)
            or articles and not parts[0].articles and part.held >= MIN_SHARE * parts[0].held
        )
        removed.append(removed[part.parent] or not wrapper)
    return removed


def _whole(
    lines: list[Line], weights: list[int], text: list[bool], span: dict[int, tuple[int, int]], start: int, end: int
) -> tuple[int, int]:
    """A dense run from the first to the last line of the elements that its text stands in.

    Short lines before its first heading do not count. Short sections beside those elements
    follow if they have a heading or only a removed element lies between.
    """
    heading = next((j for j in range(start, min(end, start + WINDOW_LINES)) if lines[j].leaf in HEADINGS), start)
    held = Counter()
    for j in range(heading, end):
        held[lines[j].home] += weights[j]
    homes = {lines[j].home for j in range(heading, end) if text[j] and lines[j].leaf in PROSE}
    most = max(held.values())
    homes |= {h for h, n in held.items() if n >= MIN_SHARE * most}
    first, last = min(span[h][0] for h in homes if h in span), max(span[h][1] for h in homes if h in span)
    beside = {lines[j].outer for j in range(heading, end) if lines[j].home in homes}
    while last < len(lines) and text[last] and lines[last].leaf in PROSE and lines[last].outer in beside and (
        lines[last].leaf in HEADINGS or lines[last].home == lines[last - 1].home or lines[last].nth > lines[last - 1].nth + 1
    ):
        last += 1
    return first, last


def _runs(lines: list[Line], weights: list[int]) -> list[tuple[int, int]]:
    """First and last line (exclusive) of each run of dense text, with the short lines that belong to it."""
    blocks = [sum(weights[i : i + WINDOW_LINES]) for i in range(len(lines))]
    dense = max(1, min(DENSE_CHARS, max(blocks, default=0) / 2))
    text = [2 * w >= len(line.text) for line, w in zip(lines, weights)]
    span = {}
    for i, line in enumerate(lines):
        if text[i]:
            span[line.home] = (span.get(line.home, (i,))[0], i + 1)
    runs, start = [], None
    for i in range(len(lines) + 1):
        block = blocks[i] if i < len(lines) else 0
        if start is None and block >= dense:  # surge
            start = i
        elif start is not None and block < dense:  # dive, after the last line that made the window dense
            runs.append(_whole(lines, weights, text, span, start, i))
            start = None
    joined = []
    for a, b in sorted(runs):
        if joined and a <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(b, joined[-1][1]))
        else:
            joined.append((a, b))
    return joined


def main_text(page: str | None) -> str:
    """The article of a whole page as one line; empty if the page has no text."""
    lines, parts = lines_of(page or "")
    removed = _removed(lines, parts)
    lines = [line for line in lines if not removed[line.part]]
    if any(line.article and line.plain for line in lines):
        return " ".join(line.text for line in lines if line.article)
    weights = [line.plain for line in lines]
    if not any(weights):
        weights = [len(line.text) for line in lines]
    return " ".join(line.text for a, b in _runs(lines, weights) for line in lines[a:b])


def main_text_column(page: Column) -> Column:
    """The article of each page; empty for null and empty pages."""

    @F.pandas_udf("string")
    def udf(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return udf(page)
