"""Parse an HTML page into a tree of layout elements, each with the text blocks it directly contains."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Layout tags divide a page into regions, block tags only start a new text block, and void tags have no end tag.
_LAYOUT_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset footer form header main menu nav ol section table "
    "td ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS.union(
    "blockquote body caption dd dt figcaption figure hr legend li p pre summary th tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Layout tags that are treated as plain text formatting inside an article.
_LIST_AND_TABLE_TAGS = frozenset("dl ol table td ul".split())
# Tags whose content isn't rendered as text, and tags that implicitly close an open element with the same tag.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_AUTO_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())

# Tags, roles and class or id tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?![\w-])(?:[^<>]*/>|.*?(?:</\1[^>]*>|\Z))"
    r"|(/?)([a-z][^\s/<>]*+)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>=]+|=)*+)(?:>|\Z)"
    r"|[!?/][^<>]*>)",
    re.IGNORECASE | re.DOTALL,
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S*)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:=|(?:\s[^"']*(?:=|$))|$)|display\s*:\s*none""", re.IGNORECASE
)
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|is|tag|category)[-_]\S*", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(
    r"(?<![^\W_])[A-Za-z]*+\d++[A-Za-z][^\W_]*|[A-Z]?[a-z]+|[A-Z]+(?![a-z])"
)


@dataclass(slots=True)
class Node:
    """A layout element. ``key`` is a hash of the host and the path from the root, so it is stable across pages."""

    key: int
    parent: int
    tag: str
    in_article: bool = False
    furniture: bool = False
    has_title: bool = False
    chars: int = 0
    link_chars: int = 0
    style: list[str] = field(default_factory=list)
    siblings: dict[str, int] = field(default_factory=dict)


@dataclass(slots=True)
class PageTree:
    """A parsed page. ``nodes`` lists parents before children; ``blocks`` lists (node index, text) in page order."""

    nodes: list[Node]
    blocks: list[tuple[int, str]]


def parse_page(host: str, page: str) -> PageTree:
    """Parse any string as HTML. An end tag closes any elements still open inside it; unmatched end tags are ignored."""
    builder, pos = _PageTreeBuilder(host), 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > pos:
            builder.text(page[pos : match.start()])
        pos = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.text(page[pos:])
    builder.end_block()
    return builder.tree


def compute_markup_weights(nodes: list[Node]) -> list[float]:
    """Return each node's markup weight: 0 in boilerplate, 1 in an article, otherwise its fraction of non-link text.

    An element containing the title isn't marked as boilerplate by its own tag or attributes if it is inside the
    article or wraps most of the page.
    """
    subtree_chars = [node.chars for node in nodes]
    contains_title = [node.has_title for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        subtree_chars[nodes[i].parent] += subtree_chars[i]
        contains_title[nodes[i].parent] |= contains_title[i]
    boilerplate_mask = [False] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        is_wrapper = (
            node.tag in ("article", "div", "form", "section")
            and 2 * subtree_chars[i] > subtree_chars[0]
        )
        is_exempt = contains_title[i] and (is_wrapper or nodes[node.parent].in_article)
        boilerplate_mask[i] = boilerplate_mask[node.parent] or (
            node.furniture and not is_exempt
        )
    link_densities = [
        (
            0.0
            if node.in_article
            else node.link_chars / max(node.chars, node.link_chars, 1)
        )
        for node in nodes
    ]
    return [
        0.0 if is_boilerplate else 1 - density
        for is_boilerplate, density in zip(boilerplate_mask, link_densities)
    ]


class _PageTreeBuilder:
    def __init__(self, host: str):
        self.tree = PageTree(
            [Node(xxhash.xxh3_64_intdigest(host.encode()), -1, "")], []
        )
        self._node = 0
        self._unseen = self._after_break = False
        self._open: list[tuple[str, int, bool]] = []
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []

    def text(self, raw_text: str) -> None:
        if not self._unseen:
            self._pieces.append(
                text := html.unescape(
                    _OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw_text)
                )
            )
            self._after_break = self._after_break and text.isspace()
            if self._open_counts["a"]:
                self.tree.nodes[self._node].link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._pieces:
            if block := " ".join("".join(self._pieces).split()):
                self.tree.blocks.append((self._node, block))
                self.tree.nodes[self._node].chars += len(block)
            self._pieces.clear()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _AUTO_CLOSED_TAGS and self._left_open(tag):
            self.close(tag)
        if tag in _LAYOUT_TAGS or tag in _BLOCK_TAGS:
            self.end_block()
        elif tag == "br":
            self._break_line()
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (attributes.endswith("/") and tag != "a")
        ):
            return
        self._open.append((tag, self._node, self._unseen))
        self._open_counts[tag] += 1
        self._unseen = (
            self._unseen
            or tag in _NON_TEXT_TAGS
            or bool(attributes and _HIDDEN_PATTERN.search(attributes))
        )
        if not self._unseen and (tag in _LAYOUT_TAGS or tag in _BLOCK_TAGS):
            node = self.tree.nodes[self._node]
            name_tokens = _extract_name_tokens(attributes)
            is_layout = tag in _LAYOUT_TAGS and not (
                node.in_article and tag in _LIST_AND_TABLE_TAGS
            )
            if is_layout or (
                tag not in _HEADING_TAGS and name_tokens & _BOILERPLATE_WORDS
            ):
                self._descend(tag, name_tokens)
            else:
                node.style.append(tag)
                node.has_title |= tag == "h1"

    def close(self, tag: str) -> None:
        if tag in _LAYOUT_TAGS or tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_counts[tag]:
            closed_tag, node_index, self._unseen = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if node_index != self._node:
                self.end_block()
                self._node = node_index
            if closed_tag == tag:
                break

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace; a second consecutive one makes a blank line and ends the block."""
        if self._after_break:
            self.end_block()
        self.text(" ")
        self._after_break = True

    def _left_open(self, tag: str) -> bool:
        """Return whether a ``tag`` element is open within the current layout element."""
        for open_tag, _, _ in reversed(self._open) if self._open_counts[tag] else ():
            if open_tag == tag or open_tag in _LAYOUT_TAGS:
                return open_tag == tag
        return False

    def _descend(self, tag: str, name_tokens: set[str]) -> None:
        parent = self.tree.nodes[self._node]
        label = " ".join([tag, *sorted(name_tokens)])
        parent.style.append(label)
        parent.siblings[label] = ordinal = parent.siblings.get(label, 0) + 1
        node = Node(
            xxhash.xxh3_64_intdigest(f"{label} {ordinal}".encode(), parent.key),
            self._node,
            tag,
        )
        node.in_article = parent.in_article or tag in ("article", "main")
        node.furniture = tag in _BOILERPLATE_TAGS or (
            tag != "main" and bool(name_tokens & _BOILERPLATE_WORDS)
        )
        node.has_title = tag == "main"
        self._node = len(self.tree.nodes)
        self.tree.nodes.append(node)


def _extract_name_tokens(attributes: str) -> set[str]:
    """Tokenize an element's class, id and role, dropping numbers and modifier classes such as ``has-sidebar``.

    Generated names (digits followed by letters) are kept whole: they identify the element but carry no meaning.
    """
    if not attributes:
        return set()
    attribute_values = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    )
    return {token.lower() for token in _NAME_WORD_PATTERN.findall(attribute_values)}
