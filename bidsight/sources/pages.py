"""Stored portal pages to raw strings and arrays.

This is the only Python that runs per row. It builds a light element tree
with the standard library's ``html.parser`` and answers the few element
queries the portal's selectors need, returning raw text (as a browser
renders it) and attribute values. Every rule after that (fallbacks,
defaults, cleaning, column mapping) is a Spark column expression in
:mod:`bidsight.operators.extract`.

The parsers run through ``mapInPandas`` over Arrow batches; only the page
id, URL and HTML columns are shipped to Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK_TAGS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "table", "tbody",
    "tfoot", "thead", "tr", "ul",
}
# Start tags that implicitly close an open element of the listed kinds.
IMPLIED_CLOSE = {
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "thead": {"thead", "tbody", "tfoot", "tr", "td", "th"},
    "tbody": {"thead", "tbody", "tfoot", "tr", "td", "th"},
    "tfoot": {"thead", "tbody", "tfoot", "tr", "td", "th"},
    "li": {"li"},
    "p": {"p"},
}
_SCOPE_TAGS = {"table", "ul", "ol", "div", "body", "html"}

_BLOCK_MARK = "\x00"
_BREAK_MARK = "\x01"
_BLANKS = re.compile(r"[ \t\n\r\f]+")
_BLOCK_EDGES = re.compile(rf"[ {_BLOCK_MARK}]*{_BLOCK_MARK}[ {_BLOCK_MARK}]*")
_BREAKS = re.compile(rf" *{_BREAK_MARK} *")
_LINE_ENDS = re.compile(r" *\n *")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "rendered")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.rendered: str | None = None

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def elements(self) -> Iterator[Element]:
        """Descendant elements in document order, however deeply nested."""
        pending = self.children[::-1]
        while pending:
            child = pending.pop()
            if isinstance(child, Element):
                yield child
                pending.extend(reversed(child.children))

    def own_text(self) -> str:
        return "".join(c for c in self.children if isinstance(c, str))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _close_implied(self, tag: str) -> None:
        closes = IMPLIED_CLOSE.get(tag)
        if tag in BLOCK_TAGS and self.stack[-1].tag == "p":
            self.stack.pop()
        if not closes:
            return
        outermost = None
        for i in range(len(self.stack) - 1, 0, -1):
            open_tag = self.stack[i].tag
            if open_tag in closes:
                outermost = i
            elif open_tag in _SCOPE_TAGS:
                break
        if outermost is not None:
            del self.stack[outermost:]

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        element = Element(tag, {k: v or "" for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.stack.append(element)

    def handle_startendtag(self, tag, attrs):
        self._close_implied(tag)
        self.stack[-1].children.append(Element(tag, {k: v or "" for k, v in attrs}, self.stack[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def first(elements: Iterable[Element], predicate) -> Element | None:
    return next((e for e in elements if predicate(e)), None)


# A tag, comment or document type in its plainest form, and the text after it.
_PLAIN_TAG = re.compile(
    r"<(?:(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[ \t\n\r\f]+[a-zA-Z][a-zA-Z-]*=\"[^\"&<>]*\")*)|!DOCTYPE [^<>]*|!--[^<>-]*--)>([^<]*)"
)
_PLAIN_ATTRIBUTE = re.compile(r"([a-zA-Z-]+)=\"([^\"]*)\"")
# Elements whose content may not be markup.
_RAW_TAGS = {
    "iframe", "noembed", "noframes", "noscript", "script", "style", "textarea", "title", "xmp"
}


def _plain_tree(html: str) -> Element | None:
    """Element tree of a page that holds nothing but plain tags and text, else none.

    It is the tree that ``html.parser`` gives, in a fraction of the time.
    """
    builder = _TreeBuilder()
    end = html.find("<")
    if end < 0:
        return None
    if end:
        builder.handle_data(unescape(html[:end]))
    for found in _PLAIN_TAG.finditer(html, end):
        if found.start() != end:
            return None
        end = found.end()
        closing, name, attributes, text = found.groups()
        if name:
            tag = name.lower()
            if closing:
                if attributes:
                    return None
                builder.handle_endtag(tag)
            elif tag == "plaintext":
                return None
            else:
                if tag in _RAW_TAGS and ("&" in text or not html.startswith(f"</{name}>", end)):
                    return None
                builder.handle_starttag(
                    tag, [(k.lower(), v) for k, v in _PLAIN_ATTRIBUTE.findall(attributes)] if attributes else ()
                )
        if text:
            builder.handle_data(unescape(text) if "&" in text else text)
    return builder.root if end == len(html) else None


def parse_html(html: str) -> Element:
    """Element tree of a page; of one that breaks off in a malformed declaration, what precedes it."""
    plain = _plain_tree(html or "")
    if plain is not None:
        return plain
    builder = _TreeBuilder()
    try:
        builder.feed(html or "")
        builder.close()
    except AssertionError:  # how html.parser rejects an unknown <![...] section
        pass
    return builder.root


def unlink(elements: Iterable[Element]) -> None:
    """Cut the ties to parents, so that a page's tree is freed at once and not by a later collection."""
    for e in elements:
        e.parent = None


def text_of(element: Element | None) -> str | None:
    """Rendered text: tags dropped, blanks collapsed, line feeds for ``<br>`` and blocks."""
    if element is None:
        return None
    if element.rendered is not None:
        return element.rendered
    parts: list[str] = []
    pending = element.children[::-1]
    while pending:
        child = pending.pop()
        if isinstance(child, str):
            parts.append(_BLANKS.sub(" ", child))
        elif child.tag == "br":
            parts.append(_BREAK_MARK)
        elif child.tag not in ("script", "style", "head", "title"):
            edge = [_BLOCK_MARK] if child.tag in BLOCK_TAGS else []
            parts.extend(edge)
            pending.extend(edge)
            pending.extend(reversed(child.children))
    text = "".join(parts)
    if _BLOCK_MARK in text:
        text = _BLOCK_EDGES.sub("\n", text)
    if _BREAK_MARK in text:
        text = _BREAKS.sub("\n", text)
    if "\n" in text:
        text = _LINE_ENDS.sub("\n", text)
    text = text.strip(" \n")
    element.rendered = text
    return text


def _href(element: Element | None, base: str) -> str | None:
    if element is None:
        return None
    href = element.attrs.get("href", "")
    try:
        return urljoin(base, href)
    except ValueError:  # not an address, such as http://[x
        return href


def _has_class(token: str):
    return lambda e: token in e.classes()


def _class_contains(fragment: str):
    return lambda e: fragment in e.attrs.get("class", "")


def _tag(name: str, predicate=None):
    if predicate is None:
        return lambda e: e.tag == name
    return lambda e: e.tag == name and predicate(e)


def _href_contains(*fragments: str):
    return lambda e: any(f in e.attrs.get("href", "") for f in fragments)


def _says(label: str):
    return lambda e: label in text_of(e)


# Card elements of a listing page: the first rule that matches any div wins.
CARD_RULES = [
    _has_class("card"),
    _has_class("bid_card"),
    _class_contains("card"),
    _has_class("block_bid"),
]

SHOW_BID_FRAGMENTS = ("showbidDocument", "showBidDocument")
RESULT_LINK_FRAGMENTS = ("getBidResultView", "getSinglePacketResultView")


def find_cards(root: Element) -> list[Element]:
    divs = [e for e in root.elements() if e.tag == "div"]
    for rule in CARD_RULES:
        hits = [d for d in divs if rule(d)]
        if hits:
            return hits
    return []


def _following_sibling(element: Element, tag: str) -> Element | None:
    parent = element.parent
    if parent is None:
        return None
    siblings = [c for c in parent.children if isinstance(c, Element)]
    index = next(i for i, s in enumerate(siblings) if s is element)
    return next((s for s in siblings[index + 1:] if s.tag == tag), None)


def card_fields(card: Element, base: str) -> dict:
    """Raw candidates of every listing field of one card (null when absent)."""
    elements = list(card.elements())
    links, spans, labels = ([e for e in elements if e.tag == tag] for tag in ("a", "span", "strong"))
    bid_anchor = first(links, _has_class("bid_no_hover"))
    show_anchor = first(links, _href_contains(*SHOW_BID_FRAGMENTS))
    items_label = first(labels, _says("Items"))
    items_parent = items_label.parent if items_label is not None else None
    items_anchor = first(items_parent.elements(), _tag("a")) if items_parent is not None else None
    qty_label = first(labels, _says("Quantity"))
    dept_label = first(labels, _says("Department Name And Address"))
    dept_sibling = (
        _following_sibling(dept_label.parent, "div")
        if dept_label is not None and dept_label.parent is not None
        else None
    )
    return {
        "bid_no_text": text_of(bid_anchor),
        "bid_no_href": _href(bid_anchor, base),
        "show_text": text_of(show_anchor),
        "show_href": _href(show_anchor, base),
        "items_found": items_parent is not None,
        "items_data_content": items_anchor.attrs.get("data-content") if items_anchor is not None else None,
        "items_anchor_text": text_of(items_anchor),
        "items_parent_text": text_of(items_parent),
        "quantity_text": text_of(qty_label.parent) if qty_label is not None else None,
        "department_sibling_text": text_of(dept_sibling),
        "department_block_text": text_of(first(elements, _tag("div", _has_class("col-md-5")))),
        "start_primary": text_of(first(spans, _has_class("start_date"))),
        "start_fallback": text_of(first(spans, _class_contains("start_date"))),
        "end_primary": text_of(first(spans, _has_class("end_date"))),
        "end_fallback": text_of(first(spans, _class_contains("end_date"))),
        "status_text": text_of(first(elements, _tag("p", _class_contains("pull-right")))),
        "status_badge_text": text_of(first(spans, _has_class("text-success"))),
        "result_href": _href(first(links, _href_contains(*RESULT_LINK_FRAGMENTS)), base),
    }


CARD_FIELDS = (
    "bid_no_text string, bid_no_href string, show_text string, show_href string, "
    "items_found boolean, items_data_content string, items_anchor_text string, "
    "items_parent_text string, quantity_text string, department_sibling_text string, "
    "department_block_text string, start_primary string, start_fallback string, "
    "end_primary string, end_fallback string, status_text string, status_badge_text string, "
    "result_href string"
)
# Page columns carried through the parsers unchanged.
PASSTHROUGH = ["page_id", "url", "batch_no", "_seq"]
PASSTHROUGH_SCHEMA = "page_id bigint, url string, batch_no int, _seq bigint"
LISTING_PAGE_SCHEMA = f"{PASSTHROUGH_SCHEMA}, cards array<struct<{CARD_FIELDS}>>"


# Pages that are parsed and handed on together, so that memory does not grow with the Arrow batch.
PAGES_AT_ONCE = 256


def _few_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), PAGES_AT_ONCE):
            yield batch.iloc[start:start + PAGES_AT_ONCE]


def listing_cards(html: str, base: str) -> list[dict]:
    root = parse_html(html)
    cards = [card_fields(card, base) for card in find_cards(root)]
    unlink(list(root.elements()))
    return cards


def parse_listing_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: listing pages to their cards' raw fields."""
    for batch in _few_pages(batches):
        cards = [listing_cards(html, url) for url, html in zip(batch["url"], batch["html"])]
        frame = batch[PASSTHROUGH].copy()
        frame["cards"] = cards
        yield frame


# Labelled detail fields of a result page, in output order.
DETAIL_LABELS = [
    "Bid Status",
    "Bid Validity",
    "Bid Start Date",
    "Bid End Date",
    "Bid Opening Date",
    "Contract Duration",
    "Ministry",
    "Department",
    "Organisation",
    "Office",
]

PANELS = {"technical": "collapseTwo", "financial": "collapseThree"}


def _panel(elements: list[Element], panel_id: str) -> dict | None:
    panel = first(elements, lambda e: e.attrs.get("id") == panel_id)
    if panel is None:
        return None
    headers: list[str | None] = []
    head_cells: list[str | None] = []
    rows: list[list[str | None]] = []
    row_of: dict[int, list[str | None]] = {}
    # The nearest row and section of each element, so that a nested table is read once and on its own.
    context = {id(panel): (None, None)}
    for e in panel.elements():
        row, section = context[id(e.parent)]
        if e.tag == "table":
            row, section = None, "tbody"
        elif section is not None and e.tag in ("thead", "tbody", "tfoot"):
            section = e.tag
        elif section is not None and e.tag == "tr":
            row = e
            if section == "tbody":
                row_of[id(e)] = []
                rows.append(row_of[id(e)])
        elif section is not None and e.tag == "th":
            headers.append(text_of(e))
        elif section is not None and e.tag == "td":
            if section == "thead":
                head_cells.append(text_of(e))
            if id(row) in row_of:
                row_of[id(row)].append(text_of(e))
        context[id(e)] = (row, section)
    return {"headers": headers or head_cells, "rows": rows}


def _detail_value(labels: list[Element], label: str) -> str | None:
    strong = first(labels, _says(label))
    if strong is None:
        return None
    return text_of(_following_sibling(strong, "span"))


def result_fields(html: str) -> dict:
    elements = list(parse_html(html).elements())
    labels = [e for e in elements if e.tag == "strong"]
    block = first(elements, _class_contains("block_bid_no"))
    bold = (
        first(block.elements(), lambda e: e.tag == "b" and e.parent is not None and e.parent.tag == "span")
        if block is not None
        else None
    )
    anchor = first(elements, lambda e: e.tag == "a" and e.attrs.get("href") == "#collapseOne")
    heading = first(elements, _tag("h4", _class_contains("panel-title")))
    heading_anchor = first(heading.elements(), _tag("a")) if heading is not None else None
    fields = {
        "block_bid_text": text_of(bold),
        "collapse_anchor_text": text_of(anchor),
        "heading_anchor_text": text_of(heading_anchor),
        "details": [_detail_value(labels, label) for label in DETAIL_LABELS],
        **{name: _panel(elements, panel_id) for name, panel_id in PANELS.items()},
    }
    unlink(elements)
    return fields


PANEL_TYPE = "struct<headers: array<string>, rows: array<array<string>>>"
RESULT_PAGE_SCHEMA = (
    f"{PASSTHROUGH_SCHEMA}, block_bid_text string, collapse_anchor_text string, heading_anchor_text string, "
    f"details array<string>, technical {PANEL_TYPE}, financial {PANEL_TYPE}"
)


def parse_result_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: (page_id, html) to the raw result-page fields."""
    for batch in _few_pages(batches):
        parsed = [result_fields(html) for html in batch["html"]]
        frame = pd.DataFrame(parsed, columns=[
            "block_bid_text", "collapse_anchor_text", "heading_anchor_text", "details", "technical", "financial"
        ])
        for i, name in enumerate(PASSTHROUGH):
            frame.insert(i, name, batch[name].to_numpy())
        yield frame
