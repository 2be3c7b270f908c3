"""Browser-like reading of stored HTML: the elements of a page, which jobs choose from in Spark.

This module runs inside Spark tasks (through ``mapInArrow``) and imports only the
standard library, so it can be shipped to executors by value.

The tree builder follows the parts of the HTML parsing rules that decide which
element a node ends up in: void elements, implied end tags (``p``, ``li``,
``dd``/``dt``, table sections, rows and cells, ``option``, nested ``a``),
end tags that do not match an open element, and the implied ``tbody`` of a
table. Entities are decoded by :mod:`html.parser`; ``script`` and ``style`` hold
raw text, which never counts as text. ``</body>`` and ``</html>`` do not end the
body, as in a browser, so text after them still belongs to it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
RAW_TEXT = frozenset(("script", "style"))
# Start tags that close an open <p> (the "close a p element in button scope" rule).
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav "
    "ol p pre section summary table ul li dd dt xmp listing plaintext".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements an unmatched end tag may not pop through.
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br button "
    "caption center col colgroup dd details dir div dl dt embed fieldset figcaption "
    "figure footer form frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html "
    "iframe img input keygen li link listing main marquee menu meta nav noembed noframes "
    "noscript object ol p param plaintext pre script section select source style summary "
    "table tbody td template textarea tfoot th thead title tr track ul wbr xmp".split()
)
SCOPE_BOUNDARY = frozenset("html table td th caption marquee object applet template".split())
TABLE_SECTIONS = frozenset(("tbody", "thead", "tfoot"))
CELLS = frozenset(("td", "th"))

# Elements that a browser without style sheets shows on lines of their own.
OWN_LINE = frozenset((
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div",
    "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
    "hgroup", "hr", "legend", "li", "listing", "main", "menu", "nav", "ol", "optgroup", "option", "p", "plaintext",
    "pre", "search", "section", "summary", "table", "tr", "ul", "xmp",
))
_COLLAPSE = re.compile("[ \\t\\n\\r\\f\\v\\u00a0]+")
_HREF_TRIM = " \t\n\r\f"


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent


class Comment:
    """A comment node: it separates text nodes but is never text itself."""

    __slots__ = ()


_COMMENT = Comment()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]
        self.body = None
        self.html_el = None

    # -- stack helpers -------------------------------------------------
    def _pop_to(self, index):
        del self.stack[index:]

    def _find_open(self, names, stop):
        """Index of the nearest open element named in ``names``, not crossing ``stop``."""
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in names:
                return i
            if tag in stop:
                return -1
        return -1

    def _close_p(self):
        i = self._find_open(("p",), SCOPE_BOUNDARY | {"button"})
        if i > 0:
            self._pop_to(i)

    def _append(self, node):
        self.stack[-1].children.append(node)

    # -- parser callbacks ----------------------------------------------
    def handle_starttag(self, tag, attrs):
        attr_map = {}
        for name, value in attrs:
            if name not in attr_map:
                attr_map[name] = "" if value is None else value
        if tag == "html":
            if self.html_el is None and len(self.stack) == 1:
                self.html_el = self._push(tag, attr_map)
            return
        if tag == "body":
            if self.body is not None:
                return
            i = self._find_open(("head",), ())
            if i > 0:
                self._pop_to(i)
            self.body = self._push(tag, attr_map)
            return
        if tag == "li":
            i = self._find_open(("li",), {"ul", "ol", "menu"} | SCOPE_BOUNDARY)
            if i > 0:
                self._pop_to(i)
        elif tag in ("dd", "dt"):
            i = self._find_open(("dd", "dt"), {"dl"} | SCOPE_BOUNDARY)
            if i > 0:
                self._pop_to(i)
        elif tag == "a":
            i = self._find_open(("a",), SCOPE_BOUNDARY)
            if i > 0:
                self._pop_to(i)
        elif tag == "option":
            if self.stack[-1].tag == "option":
                self.stack.pop()
        elif tag in TABLE_SECTIONS:
            i = self._find_open(TABLE_SECTIONS, ("table", "html"))
            if i > 0:
                self._pop_to(i)
        elif tag == "tr":
            i = self._find_open(("tr",), ("table", "html") + tuple(TABLE_SECTIONS))
            if i > 0:
                self._pop_to(i)
            if self.stack[-1].tag == "table":
                self._push("tbody", {})
        elif tag in CELLS:
            i = self._find_open(CELLS, ("tr", "table", "html"))
            if i > 0:
                self._pop_to(i)
        if tag in CLOSES_P:
            self._close_p()
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        if tag in VOID:
            self._append(Element(tag, attr_map, self.stack[-1]))
            return
        self._push(tag, attr_map)

    def _push(self, tag, attr_map):
        el = Element(tag, attr_map, self.stack[-1])
        self._append(el)
        self.stack.append(el)
        return el

    def handle_startendtag(self, tag, attrs):
        # "<div/>" opens a div in HTML; only void elements are self-closing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("body", "html", "br") or tag in VOID:
            return
        if tag == "p":
            self._close_p()
            return
        for i in range(len(self.stack) - 1, 0, -1):
            open_tag = self.stack[i].tag
            if open_tag == tag:
                self._pop_to(i)
                return
            if open_tag in SCOPE_BOUNDARY and tag not in SCOPE_BOUNDARY | TABLE_SECTIONS | {"tr"}:
                return
            if open_tag in SPECIAL and tag not in SPECIAL:
                return

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and type(children[-1]) is str:
            children[-1] += data
        else:
            children.append(data)

    def handle_comment(self, data):
        self._append(_COMMENT)

    def handle_decl(self, decl):
        pass

    def handle_pi(self, data):
        pass

    def unknown_decl(self, data):
        pass


def parse(html):
    """Build the element tree of one page."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder


# -- tree walking -------------------------------------------------------------


def raw_text(el):
    """Concatenated descendant text outside script and style."""
    parts = []
    stack = [iter(el.children)]
    while stack:
        for child in stack[-1]:
            kind = type(child)
            if kind is str:
                parts.append(child)
            elif kind is Element and child.tag not in RAW_TEXT:
                stack.append(iter(child.children))
                break
        else:
            stack.pop()
    return "".join(parts)


def element_text(el):
    """Rendered text: white-space runs (no-break space included) as one space, ends trimmed."""
    return _COLLAPSE.sub(" ", raw_text(el)).strip(" ")


def line_text(el):
    """Rendered text with its lines: blocks, list items and table rows stand on lines of their own
    and add no empty ones, and each ``br`` ends a line. Every line is collapsed and trimmed."""
    lines, line = [], []

    def end_line(keep_empty=False):
        text = _COLLAPSE.sub(" ", "".join(line)).strip(" ")
        if text or keep_empty:
            lines.append(text)
        line.clear()

    stack = [(iter(el.children), True)]
    while stack:
        children, own_line = stack[-1]
        for child in children:
            if type(child) is str:
                line.append(child)
            elif type(child) is Element and child.tag == "br":
                end_line(keep_empty=True)
            elif type(child) is Element and child.tag not in RAW_TEXT:
                if child.tag in OWN_LINE:
                    end_line()
                stack.append((iter(child.children), child.tag in OWN_LINE))
                break
        else:
            stack.pop()
            if own_line:
                end_line()
    return "\n".join(lines).strip("\n")


def text_nodes(el):
    """Text nodes under ``el`` in document order, outside script and style."""
    out = []
    stack = [iter(el.children)]
    while stack:
        for child in stack[-1]:
            kind = type(child)
            if kind is str:
                out.append(child)
            elif kind is Element and child.tag not in RAW_TEXT:
                stack.append(iter(child.children))
                break
        else:
            stack.pop()
    return out


def resolve(base, href):
    """The absolute URL of an href, as a browser resolves it; a missing href stays null."""
    if href is None:
        return None
    href = href.strip(_HREF_TRIM)
    try:
        return urljoin(base, href)
    except ValueError:
        return href


# -- what a page consists of ---------------------------------------------------------


def page_elements(html, base, with_text=()):
    """(elements, text) of one page: its elements in document order and the text of its body.

    An element is (tag, class, href, parent, end, text, lines, raw_href): ``parent`` is its parent's place
    in the list (-1 at the top) and ``end`` the place after its last descendant. A link's ``href`` is
    absolute, as a browser resolves it against ``base``, and its ``raw_href`` is as written. Texts are
    read only for elements whose tag, or a class of whose parent, is in ``with_text``, and that of the
    body only if ``"body"`` is. A missing page, or one that fails to parse, has no elements and no text.
    """
    if html is None:
        return [], None
    try:
        page = parse(html)
    except Exception:
        return [], None
    wanted = frozenset(with_text)
    found, stack = [], [(iter(page.root.children), -1)]
    while stack:
        children, parent = stack[-1]
        for child in children:
            if type(child) is Element:
                name, href = child.attrs.get("class"), child.attrs.get("href") if child.tag == "a" else None
                above = child.parent.attrs.get("class")
                lines = above is not None and not wanted.isdisjoint(above.split())
                text = lines or child.tag in wanted and child.tag != "body"
                stack.append((iter(child.children), len(found)))
                found.append([child.tag, name, resolve(base, href), parent, 0, element_text(child) if text else None,
                              line_text(child) if lines else None, href])
                break
        else:
            stack.pop()
            if parent >= 0:
                found[parent][4] = len(found)
    has_text = page.body is not None and "body" in wanted
    return found, " ".join(text_nodes(page.body)).strip() if has_text else None
