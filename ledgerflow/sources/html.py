"""Small HTML helpers run inside Spark tasks on saved pages.

Saved pages are ordinary HTML, not XML: end tags may be missing, void tags
have no end tag and ``tbody`` may be absent. The builder below keeps just
enough of the browser rules (implicit closing of cells, rows and
paragraphs) to locate links and table cells the way a browser would.
"""

from __future__ import annotations

from html.parser import HTMLParser

from ledgerflow._shipping import ship_by_value

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that close an open element of the listed kinds, searching up to
# the nearest boundary element.
_IMPLIED_END = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table", "thead", "tbody", "tfoot"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "option": ({"option"}, {"select"}),
}
_CLOSES_P = frozenset(
    "p div table ul ol dl h1 h2 h3 h4 h5 h6 pre section article header footer nav form".split()
)


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def elements(self, tag=None):
        return [c for c in self.children if isinstance(c, Node) and (tag is None or c.tag == tag)]

    def text(self) -> str:
        parts = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def own_text(self) -> str:
        return "".join(c for c in self.children if isinstance(c, str))

    def walk(self):
        """Elements below this one in document order."""
        stack = list(reversed(self.elements()))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.cur = self.root

    def _close_nearest(self, kinds, boundary):
        node = self.cur
        while node is not self.root:
            if node.tag in kinds:
                self.cur = node.parent
                return
            if node.tag in boundary:
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        rule = _IMPLIED_END.get(tag)
        if rule:
            self._close_nearest(*rule)
        if tag in _CLOSES_P:
            self._close_nearest({"p"}, {"table", "td", "th", "li"})
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in _VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        node = self.cur
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.cur = node.parent

    def handle_data(self, data):
        kids = self.cur.children
        if kids and isinstance(kids[-1], str):
            kids[-1] += data
        else:
            kids.append(data)


def parse(html: str | None) -> Node:
    builder = _Builder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def links_within(html: str | None, container_id: str) -> list[str]:
    """Hrefs of anchors inside the element with ``container_id``, in document order.

    Anchors without an href attribute are skipped; entities are decoded and
    the value is not trimmed.
    """
    out = []
    for node in parse(html).walk():
        if node.tag == "a" and "href" in node.attrs and _inside(node, container_id):
            out.append(node.attrs["href"])
    return out


def _inside(node: Node, element_id: str) -> bool:
    parent = node.parent
    while parent is not None:
        if parent.attrs.get("id") == element_id:
            return True
        parent = parent.parent
    return False


def available_days(html: str | None, title: str = "Available") -> list[int]:
    """Days 1-31 offered by a date-picker page.

    A day is offered when a cell titled exactly ``title`` has a direct link
    child whose text is the day number.
    """
    names = {str(d): d for d in range(1, 32)}
    days = []
    for node in parse(html).walk():
        if node.tag == "td" and node.attrs.get("title") == title:
            for a in node.elements("a"):
                day = names.get(a.own_text())
                if day is not None:
                    days.append(day)
    return days


def _nth(node: Node | None, tag: str, n: int) -> Node | None:
    if node is None:
        return None
    found = node.elements(tag)
    return found[n - 1] if len(found) >= n else None


def table_cell_text(html: str | None, div_path=(2, 3, 1), row: int = 59, cell: int = 2) -> str | None:
    """Text of a body-row cell in the table under ``body/div[a]/div[b]/div[c]``.

    Rows are counted inside ``tbody`` (implied when absent); header rows do
    not count. The text is returned untrimmed; ``None`` when the cell does
    not exist.
    """
    root = parse(html)
    html_el = _nth(root, "html", 1) or root
    node = _nth(html_el, "body", 1) or html_el
    for n in div_path:
        node = _nth(node, "div", n)
    table = _nth(node, "table", 1)
    if table is None:
        return None
    bodies = table.elements("tbody")
    groups = bodies if bodies else [table]
    if bodies and table.elements("tr"):
        groups = [table] + bodies
    for group in groups:
        tr = _nth(group, "tr", row)
        if tr is not None:
            td = _nth(tr, "td", cell)
            return td.text() if td is not None else None
    return None


ship_by_value(__name__)
