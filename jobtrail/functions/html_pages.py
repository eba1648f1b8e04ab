"""Per-page helpers for stored HTML: a lenient element tree and the fields jobs read from it.

These run inside one Arrow-batched pass per page (see :mod:`jobtrail.operators.extract`);
everything after that pass is Spark expressions.  Only the standard library is used:
``html.parser`` already treats script and style bodies as raw text, so markup inside
them never becomes elements, and comments are dropped.  Unclosed tags stay open until
an ancestor closes, as a browser-like tree builder would do.
"""

from __future__ import annotations

import re
import unicodedata
from collections import deque
from html.parser import HTMLParser

VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
RAW_TEXT_TAGS = {"script", "style"}

#: Characters kept by the text normaliser besides letters, digits, underscore and white
#: space: the ASCII range ',' to 'o', and f , ' ’ ( ) (a regular-expression class).
NORMALIZE_DROP = re.compile(r"[^\w\s/,-of,'’()]")
_SPACES = re.compile(r"\s+")
#: Largest page number that the page tables can hold.
LARGEST_PAGE = 2**31 - 1
_INTEGER = re.compile(r"^[0-9]+$")


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def text_of(node: Node) -> str:
    """Every text node below ``node`` in document order, no separator, without script/style bodies."""
    out: list[str] = []
    todo = [node]
    while todo:
        cur = todo.pop()
        if isinstance(cur, str):
            out.append(cur)
        elif cur.tag not in RAW_TEXT_TAGS:
            todo.extend(reversed(cur.children))
    return "".join(out)


def walk(node: Node):
    """Elements below ``node`` in document order."""
    todo = [node]
    while todo:
        cur = todo.pop()
        todo.extend(c for c in reversed(cur.children) if not isinstance(c, str))
        if cur is not node:
            yield cur


def strip(s: str | None) -> str | None:
    return None if s is None else s.strip()


def _answer(seeking: deque, below: int) -> list[dict]:
    """Take the containers that lie above depth ``below`` out of those still ``seeking`` a field."""
    found = []
    while seeking and seeking[0][0] < below:
        found.append(seeking.popleft()[1])
    return found


def result_page_fields(html: str, container_class: str = "job_list_row") -> dict:
    """Listing containers (id, title, link, location) and pager fields of a result page.

    One walk finds everything.  A container that was never closed holds all that follow it, so
    each field found is given to every open container that still lacks it, and to none twice.
    """
    listings: list[dict] = []
    pager_text = pagination = None
    no_link: deque = deque()  # (depth, listing) of open containers, outermost first
    no_place: deque = deque()
    # depths of the deepest div.jlr_title, of the deepest one with a p below it, and of the deepest p.jlr_cat_loc
    todo = [(parse(html), 0, 0, 0, 0)]
    while todo:
        el, depth, title, titled, place = todo.pop()
        for seeking in (no_link, no_place):
            while seeking and seeking[-1][0] >= depth:
                seeking.pop()
        classes = el.classes()
        if el.tag == "a" and "job_link" in classes:
            for listing in _answer(no_link, titled):
                listing |= {"title": strip(text_of(el)), "href": el.attrs.get("href")}
        elif el.tag == "span" and "location" in classes:
            for listing in _answer(no_place, place):
                listing["location"] = strip(text_of(el))
        elif el.tag == "p":
            titled = title
            if "jlr_cat_loc" in classes:
                place = depth
        elif el.tag == "div":
            if container_class in classes:
                listings.append({"pos": len(listings) + 1, "listing_id": el.attrs.get("id"), "title": None, "href": None,
                                 "location": None})
                no_link.append((depth, listings[-1]))
                no_place.append((depth, listings[-1]))
            elif pager_text is None and el.attrs.get("id") == "jPaginateNumPages":
                pager_text = text_of(el)
            elif pagination is None and "pagination" in classes:
                pagination = el
            if "jlr_title" in classes:
                title = depth
        todo.extend((c, depth + 1, title, titled, place) for c in reversed(el.children) if not isinstance(c, str))
    links = [(el.attrs.get("data-page") or "").strip() for el in walk(pagination)] if pagination is not None else []
    data_pages = [min(int(n.lstrip("0")[:11] or "0"), LARGEST_PAGE) for n in links if _INTEGER.match(n)]
    return {"listings": listings, "pager_text": pager_text, "data_pages": data_pages}


def detail_page_fields(html: str, description_class: str = "job_description") -> dict:
    """Whole-page text, description text and italic text of a detail page."""
    root = parse(html)
    desc = None
    for el in walk(root):
        if el.tag == "div" and description_class in el.classes():
            desc = el
            break
    italic = None
    if desc is not None:
        italic = " ".join(text_of(el) for el in walk(desc) if el.tag in ("i", "em"))
    return {
        "raw_text": text_of(root),
        "description": text_of(desc) if desc is not None else None,
        "italic_text": italic,
    }


def normalize_page_text(raw: str | None) -> str | None:
    """NFKC, lower case, symbols outside the kept set to spaces, white space runs to one space."""
    if raw is None:
        return None
    return _SPACES.sub(" ", NORMALIZE_DROP.sub(" ", unicodedata.normalize("NFKC", raw).lower()))
