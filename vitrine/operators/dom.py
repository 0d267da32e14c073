"""Browser-like reading of captured HTML, used inside extraction tasks.

Spark has no HTML reader and the captured pages are not well-formed XML, so
each extraction task builds a light element tree with the standard library's
``html.parser`` and evaluates a small CSS selector subset against it.  The
tree follows the parts of HTML tree construction that product pages depend
on: void elements, implied end tags (``p``, ``li``, ``tr``, ``td``, ``th``,
``option``), the implied ``tbody`` of a table row and truncated documents,
which are read as far as they go.

Nothing here touches Spark: it is the per-page helper that
:mod:`vitrine.operators.extract` runs once per page for all rules at once.
"""

from __future__ import annotations

import re
from html.entities import html5
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# A start tag of one of these closes an open <p>.
P_CLOSERS = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section "
    "summary table ul li dd dt".split()
)
# Elements that bound the search for an open element to close.
SCOPE = frozenset("applet caption html table td th marquee object template".split())
# <li>, <dd> and <dt> stop looking for an open sibling at these.
LIST_STOP = frozenset(
    "ul ol table td th tr tbody thead tfoot body html section article nav aside header footer "
    "main form dl menu".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE_SECTIONS = frozenset("tbody thead tfoot".split())
# Children of these are raw text and are serialised without escaping.
RAW_TEXT = frozenset("script style xmp iframe noembed noframes plaintext".split())

# visible_text: subtrees never rendered.
NOT_RENDERED = frozenset(
    "script style noscript template head title meta link iframe object select textarea "
    "datalist".split()
)
# visible_text: elements laid out as blocks (a line break before and after).
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li listing "
    "main menu nav ol pre section summary table ul caption tr".split()
)
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.I)
_REFERENCE = re.compile(r"&([A-Za-z][A-Za-z0-9]*)([;=]?)")
_ASCII_WS = re.compile(r"[ \t\n\r\f]+")


class Comment(str):
    """A comment node; kept only so that inner_html can write it back."""


class Element:
    __slots__ = ("tag", "attrs", "parent", "children", "index", "end", "nth", "n_elems")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None", index: int):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children: list = []
        self.index = index  # position in document (pre-)order
        self.end = index  # index of the last descendant
        self.n_elems = 0  # element children so far
        self.nth = 0  # 1-based position among element siblings

    def classes(self) -> list:
        c = self.attrs.get("class")
        return c.split() if c else []


class Document:
    """Element tree of one page; ``elements`` lists every element in document order."""

    __slots__ = ("root", "elements")

    def __init__(self, root: Element, elements: list):
        self.root = root
        self.elements = elements

    def descendants(self, el: Element | None) -> list:
        if el is None:
            return self.elements
        return self.elements[el.index + 1 : el.end + 1]


def _keep_parameters(reference: re.Match) -> str:
    """In an attribute, ``&copy=2`` is a parameter: a name counts as a character's only when it ends in
    ``;``, or is one of the old names that need none and neither ``=`` nor more of a word follows."""
    name, after = reference.groups()
    known = f"{name};" in html5 if after == ";" else not after and name in html5
    return reference[0] if known else f"&amp;{reference[0][1:]}"


class _TagReader(HTMLParser):
    """Reads the attributes of a single start tag."""

    attrs: list = []

    def handle_starttag(self, tag, attrs):
        self.attrs = attrs


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None, -1)
        self.stack = [self.root]
        self.elements: list = []

    # -- tree helpers -------------------------------------------------
    def _insert(self, tag: str, attrs: dict) -> Element:
        parent = self.stack[-1]
        el = Element(tag, attrs, parent, len(self.elements))
        parent.n_elems += 1
        el.nth = parent.n_elems
        parent.children.append(el)
        self.elements.append(el)
        if tag not in VOID:
            self.stack.append(el)
        return el

    def _pop_to(self, pos: int) -> None:
        """Close every open element from the top of the stack down to ``pos``."""
        last = len(self.elements) - 1
        while len(self.stack) > pos:
            self.stack.pop().end = last

    def _find(self, tags, stop) -> int:
        """Stack position of the nearest open element in ``tags``; -1 when a ``stop`` comes first."""
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                return i
            if t in stop:
                return -1
        return -1

    # -- parser callbacks ---------------------------------------------
    def handle_starttag(self, tag, attrs):
        a = {}
        raw = self.get_starttag_text() or ""
        if "&" in raw and (mended := _REFERENCE.sub(_keep_parameters, raw)) != raw:
            reader = _TagReader()
            reader.feed(mended)
            attrs = reader.attrs or attrs
        for k, v in attrs:
            if k not in a:
                a[k] = "" if v is None else v
        if tag in P_CLOSERS:
            i = self._find(("p",), SCOPE | {"button"})
            if i > 0:
                self._pop_to(i)
        if tag == "li":
            i = self._find(("li",), LIST_STOP)
            if i > 0:
                self._pop_to(i)
        elif tag in ("dd", "dt"):
            i = self._find(("dd", "dt"), LIST_STOP)
            if i > 0:
                self._pop_to(i)
        elif tag in HEADINGS:
            if self.stack[-1].tag in HEADINGS:
                self._pop_to(len(self.stack) - 1)
        elif tag in ("option", "optgroup"):
            if self.stack[-1].tag == "option":
                self._pop_to(len(self.stack) - 1)
        elif tag == "a":
            i = self._find(("a",), SCOPE)
            if i > 0:
                self._pop_to(i)
        elif tag == "tr":
            i = self._find(TABLE_SECTIONS | {"table"}, ())
            if i < 0:
                return  # a row outside any table is dropped, as browsers do
            self._pop_to(i + 1)
            if self.stack[-1].tag == "table":
                self._insert("tbody", {})
        elif tag in ("td", "th"):
            i = self._find(TABLE_SECTIONS | {"table", "tr"}, ())
            if i < 0:
                return
            self._pop_to(i + 1)
            if self.stack[-1].tag == "table":
                self._insert("tbody", {})
            if self.stack[-1].tag != "tr":
                self._insert("tr", {})
        elif tag in TABLE_SECTIONS or tag in ("caption", "colgroup"):
            i = self._find(("table",), ())
            if i < 0:
                return
            self._pop_to(i + 1)
        elif tag in ("html", "body", "head"):
            for el in self.stack:
                if el.tag == tag:
                    for k, v in a.items():
                        el.attrs.setdefault(k, v)
                    return
        self._insert(tag, a)

    def handle_startendtag(self, tag, attrs):
        # A trailing slash means nothing on HTML elements: <div/> still opens a div.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in VOID:
            if tag == "br":
                self._insert("br", {})
            return
        stop = () if tag in SCOPE else SCOPE
        if tag in ("tr",) or tag in TABLE_SECTIONS:
            stop = ("table",)
        i = self._find((tag,), stop)
        if i > 0:
            self._pop_to(i)

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and type(children[-1]) is str:
            children[-1] += data
        else:
            children.append(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(Comment(data))


def parse(html: str) -> Document:
    """Build the element tree of one page, reading a truncated page as far as it goes."""
    lt = html.rfind("<")
    if lt >= 0 and html.find(">", lt) < 0 and re.match(r"<[A-Za-z/!?]", html[lt : lt + 2]):
        html = html[:lt]  # a tag cut off by the end of the capture is dropped
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    b._pop_to(1)
    b.root.end = len(b.elements) - 1
    return Document(b.root, b.elements)


# ---------------------------------------------------------------------------
# Selectors: tag, #id, .class, compounds, descendant, child and :nth-child(n).

_TOKEN = re.compile(
    r"\s*(>)\s*|(\s+)|([A-Za-z][A-Za-z0-9-]*|\*)|#([A-Za-z_][\w-]*)|\.([A-Za-z_][\w-]*)"
    r"|:nth-child\(\s*(\d+)\s*\)"
)


class Selector:
    """A compiled selector, kept as compounds from right to left."""

    __slots__ = ("text", "steps")

    def __init__(self, text: str):
        self.text = text
        compounds: list = []  # (tag, id, classes, nth) from left to right
        combinators: list = []
        cur = None
        pos = 0
        s = text.strip()
        if not s:
            raise ValueError("empty selector")
        while pos < len(s):
            m = _TOKEN.match(s, pos)
            if not m or m.end() == pos:
                raise ValueError(f"unsupported selector syntax at {pos}: {text!r}")
            pos = m.end()
            child, space, tag, ident, cls, nth = m.groups()
            if child or space:
                if cur is None:
                    raise ValueError(f"combinator without a left side: {text!r}")
                compounds.append(cur)
                combinators.append(">" if child else " ")
                cur = None
                continue
            if cur is None:
                cur = [None, None, [], None]
            if tag:
                if cur[0] is not None or cur[1] or cur[2] or cur[3]:
                    raise ValueError(f"tag must lead its compound: {text!r}")
                cur[0] = None if tag == "*" else tag.lower()
            elif ident:
                cur[1] = ident
            elif cls:
                cur[2].append(cls)
            else:
                cur[3] = int(nth)
        if cur is None:
            raise ValueError(f"selector ends in a combinator: {text!r}")
        compounds.append(cur)
        combinators.append(None)
        # steps[i] = (compound, relation to the compound on its left)
        rev = list(reversed(compounds))
        rels = list(reversed([None] + combinators[:-1]))
        self.steps = tuple(
            ((c[0], c[1], tuple(c[2]), c[3]), rels[i]) for i, c in enumerate(rev)
        )

    def matches(self, el: Element) -> bool:
        return _match(el, self.steps, 0)

    def select(self, doc: Document, scope: Element | None = None) -> list:
        """All matching descendants of ``scope`` (the whole page when None), in document order."""
        steps = self.steps
        return [e for e in doc.descendants(scope) if _match(e, steps, 0)]

    def first(self, doc: Document, scope: Element | None = None):
        steps = self.steps
        for e in doc.descendants(scope):
            if _match(e, steps, 0):
                return e
        return None


def _compound(el: Element, comp) -> bool:
    tag, ident, classes, nth = comp
    if tag is not None and el.tag != tag:
        return False
    if ident is not None and el.attrs.get("id") != ident:
        return False
    if classes:
        have = el.classes()
        for c in classes:
            if c not in have:
                return False
    if nth is not None and el.nth != nth:
        return False
    return True


def _match(el: Element, steps, i: int) -> bool:
    comp, rel = steps[i]
    if not _compound(el, comp):
        return False
    if i + 1 == len(steps):
        return True
    p = el.parent
    if rel == ">":
        return p is not None and p.index >= 0 and _match(p, steps, i + 1)
    while p is not None and p.index >= 0:
        if _match(p, steps, i + 1):
            return True
        p = p.parent
    return False


# ---------------------------------------------------------------------------
# Reading an element: the three text modes and attributes.


def text_content(el: Element) -> str:
    """All descendant text, entities decoded, hidden and script text included."""
    out = []
    stack = [iter(el.children)]
    while stack:
        for item in stack[-1]:
            if type(item) is str:
                out.append(item)
            elif isinstance(item, Element):
                stack.append(iter(item.children))
                break
        else:
            stack.pop()
    return "".join(out)


def _escape_text(s: str) -> str:
    return s.replace("&", "&amp;").replace(" ", "&nbsp;").replace("<", "&lt;").replace(">", "&gt;")


def _escape_attr(s: str) -> str:
    return (
        s.replace("&", "&amp;")
        .replace(" ", "&nbsp;")
        .replace('"', "&quot;")
        .replace("<", "&lt;")
        .replace(">", "&gt;")
    )


def inner_html(el: Element) -> str:
    """The element's content written back as markup, child tags kept."""
    out = []
    stack = [(el, iter(el.children))]
    while stack:
        parent, it = stack[-1]
        for item in it:
            if isinstance(item, Element):
                out.append("<" + item.tag)
                for k, v in item.attrs.items():
                    out.append(f' {k}="{_escape_attr(v)}"')
                out.append(">")
                if item.tag not in VOID:
                    stack.append((item, iter(item.children)))
                    break
            elif isinstance(item, Comment):
                out.append(f"<!--{item}-->")
            elif parent.tag in RAW_TEXT:
                out.append(item)
            else:
                out.append(_escape_text(item))
        else:
            stack.pop()
            if stack:
                out.append(f"</{parent.tag}>")
    return "".join(out)


_BR = object()
_TAB = object()


def _hidden(el: Element) -> bool:
    if el.tag in NOT_RENDERED or "hidden" in el.attrs:
        return True
    style = el.attrs.get("style")
    return bool(style) and _DISPLAY_NONE.search(style) is not None


def visible_text(el: Element) -> str:
    """Rendered text without layout: whitespace collapsed, hidden parts skipped,
    line breaks at <br> and at block edges (two around a paragraph)."""
    items: list = []
    # stack entries: (iterator over children, element, whitespace preserved)
    stack = [(iter(el.children), el, el.tag in ("pre", "textarea", "listing"))]
    while stack:
        it, parent, pre = stack[-1]
        for item in it:
            if isinstance(item, Element):
                if _hidden(item):
                    continue
                tag = item.tag
                if tag == "br":
                    items.append(_BR)
                    continue
                if tag == "p":
                    items.append(2)
                elif tag in BLOCKS:
                    items.append(1)
                stack.append((iter(item.children), item, pre or tag in ("pre", "listing")))
                break
            if isinstance(item, Comment):
                continue
            items.append(item if pre else _ASCII_WS.sub(" ", item))
        else:
            stack.pop()
            if parent is not el:
                tag = parent.tag
                if tag == "p":
                    items.append(2)
                elif tag in BLOCKS:
                    items.append(1)
                elif tag in ("td", "th"):
                    row = parent.parent
                    if row is not None and parent.nth < row.n_elems:
                        items.append(_TAB)
    out: list = []
    pending_break = 0
    line_start = True
    pending_space = False
    for item in items:
        if type(item) is int:
            pending_break = max(pending_break, item)
            pending_space = False
        elif item is _BR or item is _TAB:
            if pending_break and out:
                out.append("\n" * pending_break)
            pending_break = 0
            out.append("\n" if item is _BR else "\t")
            line_start = True
            pending_space = False
        else:
            if not item:
                continue
            lead = item[0] == " "
            body = item.strip(" ")
            if lead and not line_start and not pending_break:
                pending_space = True
            if not body:
                continue
            if pending_break:
                if out:
                    out.append("\n" * pending_break)
                pending_break = 0
                line_start = True
                pending_space = False
            if pending_space and not line_start:
                out.append(" ")
            out.append(body)
            line_start = False
            pending_space = item[-1] == " "
    return "".join(out)


def read(el: Element, mode: str):
    """Value of ``el`` read by mode: text, visible_text, inner_html or attr:<name>.

    An absent attribute gives None."""
    if mode == "text":
        return text_content(el)
    if mode == "visible_text":
        return visible_text(el)
    if mode == "inner_html":
        return inner_html(el)
    if mode.startswith("attr:"):
        return el.attrs.get(mode[5:].lower())
    raise ValueError(f"unknown read mode {mode!r}")


def check_mode(mode: str) -> str:
    if mode in ("text", "visible_text", "inner_html") or (mode.startswith("attr:") and len(mode) > 5):
        return mode
    raise ValueError(f"unknown read mode {mode!r}")
