"""Parse real-world HTML into a flattened DOM tree in linear time.

Unclosed and unmatched tags are repaired using the subset of HTML parsing rules that affect text.
The parser is iterative, so nesting depth is unlimited.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

TEXT = "#text"

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)
_LANDMARK_TAGS = frozenset("article h1 main".split())
_DOCUMENT_TAGS = frozenset("body head html".split())
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "li": (("li",), ("menu", "ol", "ul")),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}


@dataclass(slots=True)
class Node:
    """An element or text node. Its subtree spans from its own index to `end` (exclusive)."""

    tag: str
    parent: int
    end: int
    source: str = ""

    @property
    def text(self) -> str:
        """A text node's content, with character references decoded."""
        return html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", self.source))

    def attributes(self) -> dict[str, str]:
        """Return the element's attributes in lower case; "siteFooter" becomes "site-footer"."""
        matches = _ATTRIBUTE.findall(_CAMEL_CASE_BOUNDARY.sub("-", self.source).lower())
        return {name: "".join(values) for name, *values in reversed(matches)}


class SubtreeCounts:
    """Per-subtree character, tag, link character, link and landmark counts, minus excluded nodes."""

    def __init__(self, nodes: list[Node], excluded: list[bool]) -> None:
        self.characters = [
            len(node.source.strip()) if node.tag == TEXT and not is_excluded else 0
            for node, is_excluded in zip(nodes, excluded, strict=True)
        ]
        self.tags, self.link_characters, self.links, self.landmarks = (
            [0] * len(nodes) for _ in range(4)
        )
        for idx in range(len(nodes) - 1, 0, -1):
            if excluded[idx]:
                continue
            tag, parent = nodes[idx].tag, nodes[idx].parent
            if tag == "a":
                self.link_characters[idx] = self.characters[idx]
            self.characters[parent] += self.characters[idx]
            self.link_characters[parent] += self.link_characters[idx]
            self.tags[parent] += self.tags[idx] + (tag != TEXT)
            self.links[parent] += self.links[idx] + (tag == "a")
            self.landmarks[parent] += self.landmarks[idx] + (tag in _LANDMARK_TAGS)


def children(nodes: list[Node], idx: int) -> Iterator[int]:
    """Yield the indices of a node's children."""
    child = idx + 1
    while child < nodes[idx].end:
        yield child
        child = nodes[child].end


def get_text_children(nodes: list[Node], counts: SubtreeCounts, idx: int) -> list[int]:
    """Return the indices of a node's children that contain text."""
    return [child for child in children(nodes, idx) if counts.characters[child]]


def iter_ancestors(nodes: list[Node], idx: int) -> Iterator[int]:
    """Yield the indices of a node and its ancestors, up to and including the body."""
    while idx >= 0:
        yield idx
        idx = nodes[idx].parent


def parse_html(page: str) -> list[Node]:
    """Return the nodes in document order, body first, omitting scripts, styles and the title."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(page, position):
        builder.add_text(page[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups("")
        tag = tag.lower()
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        if is_end_tag:
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(page, position).end()
        else:
            builder.start(tag, attributes)
    builder.add_text(page[position:])
    builder.close_from(0)
    return builder.nodes


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", -1, 1)]
        self._open = [0]
        self._depths: dict[str, list[int]] = defaultdict(list, body=[0])
        self._block_depths = [0]

    def add_text(self, text: str) -> None:
        if text:
            self._add(TEXT, text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            self._close_unless_shielded(("p",), ("button", "template"))
            if self.nodes[self._open[-1]].tag in HEADING_TAGS and tag != "div":
                self.close_from(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._close_unless_shielded(*_IMPLIED_END_TAGS[tag])
        self._add(tag, attributes)
        if tag in VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        self._depths[tag].append(len(self._open))
        if tag in BLOCK_TAGS:
            self._block_depths.append(len(self._open))
        self._open.append(len(self.nodes) - 1)

    def end(self, tag: str) -> None:
        depth = self._deepest(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if depth > (self._block_depths[-1] if tag in _FORMATTING_TAGS else 0):
            self.close_from(depth)
        elif tag in ("p", "br"):
            self._add("br", "")

    def close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            node = self.nodes[self._open.pop()]
            node.end = len(self.nodes)
            self._depths[node.tag].pop()
            if node.tag in BLOCK_TAGS:
                self._block_depths.pop()

    def _add(self, tag: str, source: str) -> None:
        self.nodes.append(Node(tag, self._open[-1], len(self.nodes) + 1, source))

    def _deepest(self, tags: frozenset[str] | tuple[str, ...]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_unless_shielded(
        self, tags: tuple[str, ...], scope_tags: tuple[str, ...]
    ) -> None:
        if (depth := self._deepest(tags)) and depth > self._deepest(scope_tags):
            self.close_from(depth)
