"""Parse real-world HTML into an element tree, inserting the tags implied by the HTML standard.

The parser never recurses or scans the stack of open elements, so it runs in linear time at any nesting depth.
"""

import re
from collections import defaultdict
from html import unescape

# Element categories from the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = set("dir menu ol ul".split())
ROW_GROUP_TAGS = set("tbody tfoot thead".split())
CELL_TAGS = {"td", "th"}
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
    )
)

# These need no node of their own, because the visibility of their content is decided per element.
_WRAPPER_TAGS = {"body", "head", "html"}
_FOREIGN_TAGS = {"math", "svg"}
_TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"caption", "col", "colgroup", "tr"}
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}

# Start tag -> (tags it closes, scope boundaries). The innermost open match is closed unless a boundary is nearer.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("optgroup", "option"), ({"option"}, {"select"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(
        HEADING_TAGS, (HEADING_TAGS, (_SCOPE_TAGS | BLOCK_TAGS) - HEADING_TAGS)
    ),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element with a tag, attributes and children (elements or text nodes)."""

    def __init__(self, tag: str, attributes: dict[str, str] | None = None):
        self.tag, self.attributes = tag, attributes or {}
        self.children: list[Element | str] = []


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


class _TreeBuilder:
    def __init__(self):
        self.path = [Element("body")]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def nearest(self, tags: set[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _unwind(self, depth: int) -> None:
        while len(self.path) > depth:
            tag = self.path.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]

    def _close(self, tags: set[str], boundary_tags: set[str]) -> bool:
        depth = self.nearest(tags)
        in_scope = depth > 0 and depth >= self.nearest(boundary_tags)
        if in_scope:
            self._unwind(depth)
        return in_scope

    def _push(self, element: Element) -> None:
        self.add(element)
        self._depths[element.tag].append(len(self.path))
        self.path.append(element)

    def _reach_table_level(self, tag: str) -> None:
        """Close open elements and insert implied ones until the current element is a valid parent for this table part."""
        parent_tags = (
            _TABLE_CONTAINER_TAGS
            if tag in CELL_TAGS
            else _TABLE_CONTAINER_TAGS - {"tr"} if tag == "tr" else {"table"}
        )
        self._unwind(self.nearest(parent_tags) + 1)
        if self.path[-1].tag == "table" and (tag == "tr" or tag in CELL_TAGS):
            self._push(Element("tbody"))
        if self.path[-1].tag != "tr" and tag in CELL_TAGS:
            self._push(Element("tr"))

    def add(self, child: Element | str) -> None:
        """Append to the current element. Content between table cells is moved before the table (foster parenting)."""
        if self.path[-1].tag in _TABLE_CONTAINER_TAGS and (
            isinstance(child, str) or child.tag not in _TABLE_PART_TAGS
        ):
            self.path[self.nearest({"table"}) - 1].children.insert(-1, child)
        else:
            self.path[-1].children.append(child)

    def start(self, element: Element, is_self_closing: bool) -> None:
        tag = element.tag
        if tag in _TABLE_PART_TAGS:
            if self.nearest({"table"}) <= self.nearest({"template"}):
                return
            self._reach_table_level(tag)
        if tag == "table":
            self._close({"table"}, _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if (
            tag in VOID_TAGS
            or is_self_closing
            and (tag in _FOREIGN_TAGS or self.nearest(_FOREIGN_TAGS))
        ):
            self.add(element)
        elif tag not in _WRAPPER_TAGS:
            self._push(element)

    def end(self, tag: str) -> None:
        if tag == self.path[-1].tag and len(self.path) > 1:
            self._unwind(len(self.path) - 1)
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close({tag}, {"table", "template"})
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            closed = self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS,
            )
            if tag == "p" and not closed:
                self.add(Element("p"))
        elif tag == "br":
            self.add(Element("br"))
        else:
            self._close({tag}, _SCOPE_TAGS)


def parse(html: str) -> Element:
    """Parse a page into a tree. Accepts any string; comments, declarations and unmatched end tags are dropped."""
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            builder.add(_decode_entities(html[pos : match.start()]))
        pos = match.end()
        is_end_tag, tag, raw_attributes = match[1], (match[2] or "").lower(), match[3]
        if is_end_tag:
            builder.end(tag)
        elif tag:
            attributes = {
                name.lower(): "".join(value)
                for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
            }
            builder.start(Element(tag, attributes), raw_attributes.endswith("/"))
            if builder.path[-1].tag in RAW_TEXT_TAGS:
                end = (
                    re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
                    .search(html, pos)
                    .start()
                )
                builder.add(
                    _decode_entities(html[pos:end])
                    if tag == "textarea"
                    else html[pos:end]
                )
                pos = end
    builder.add(_decode_entities(html[pos:]))
    return builder.path[0]
