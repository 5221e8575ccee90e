"""A small HTML tree builder on the standard library's parser.

Stored pages are often sloppy: unclosed ``<p>`` elements, script bodies that
contain markup, entities. The builder applies the browser rules that matter
for extraction: void elements never open, a block element (or another
``<p>``) closes an open ``<p>``, ``<li>`` closes the previous ``<li>`` of the
same list, an end tag closes everything opened after its element, and stray
end tags are ignored. Text is entity-decoded.

It runs inside Spark tasks (see :mod:`strata.operators.extract`), one page at
a time; no page is ever gathered on the driver.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that close an open <p> (the HTML "close a p element" list).
CLOSES_P = frozenset(("address article aside blockquote center details dialog dir div dl fieldset "
                      "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li dd dt "
                      "main menu nav ol p pre section summary table ul").split())
SCOPE_LIMITS = frozenset("html table td th caption marquee object template button applet".split())
LIST_LIMITS = SCOPE_LIMITS | {"ul", "ol"}
DEF_LIMITS = SCOPE_LIMITS | {"dl"}


class Node:
    __slots__ = ("tag", "classes", "children", "parent", "attributes")

    def __init__(self, tag: str, classes: frozenset, parent: "Node | None", attributes: tuple = ()):
        self.tag = tag
        self.classes = classes
        self.children: list = []
        self.parent = parent
        self.attributes = attributes

    def get(self, name: str) -> str | None:
        """The value of an attribute; the first counts if it is repeated."""
        return next((value for key, value in self.attributes if key == name), None)

    def find_all(self, tag: str, cls: str | None = None) -> list["Node"]:
        """Descendants matching ``tag.cls`` in document order."""
        out: list[Node] = []
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            if node.tag == tag and (cls is None or cls in node.classes):
                out.append(node)
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))
        return out

    def find(self, tag: str, cls: str | None = None) -> "Node | None":
        found = self.find_all(tag, cls)
        return found[0] if found else None

    def text(self) -> str:
        """All descendant text, concatenated and stripped of surrounding white space."""
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in ("script", "style"):
                stack.extend(reversed(node.children))
        return "".join(parts).strip()


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", frozenset(), None)
        self.stack = [self.root]

    def _close_in_scope(self, tags: set, limits: frozenset) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                del self.stack[i:]
                return
            if tag in limits:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close_in_scope({"p"}, SCOPE_LIMITS)
        if tag == "li":
            self._close_in_scope({"li"}, LIST_LIMITS)
        elif tag in ("dd", "dt"):
            self._close_in_scope({"dd", "dt"}, DEF_LIMITS)
        classes = frozenset()
        for key, value in attrs:
            if key == "class" and value:
                classes = frozenset(value.split())
        parent = self.stack[-1]
        node = Node(tag, classes, parent, tuple(attrs))
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def parse_marked_section(self, i, report=1):
        """Read ``<![...>`` as browsers do, as a comment up to the next ``>``."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    """Parse a page into a tree; malformed markup is read as far as browsers would."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root
