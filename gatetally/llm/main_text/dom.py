"""Parse HTML pages into a flat list of DOM nodes in document order.

Leaves are text runs. An inline element gets a node only if it is a custom element or its attributes hint at a
boilerplate role, in which case it splits its block into several leaves. Elements without visible text are omitted.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Words in class names, ids and ARIA attributes that hint at an element's role.
HINT_WORDS = {
    "content": "article blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip toolbar topnav",
    "header": "banner brand head header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary popular rail recommended related share sharing side sidebar social tags "
    "teaser teasers trending widget widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr login modal newsletter notice notification "
    "overlay paywall popup search signup subscribe",
    "advert": "ad ads adsbygoogle adslot advert adverts advertisement advertising promo promoted promotion "
    "sponsor sponsored",
    "comments": "comment commentlist comments discussion feedback replies reply respond responses",
}

# Words that accompany a hint without changing its meaning, as in "sidebar-wrapper".
LAYOUT_WORDS = (
    "area articles bar block bottom box btn button buttons col column container global icons inline inner item items "
    "left link links list mobile module outer page panel posts primary reader right secondary section site slot sticky "
    "stories thread top unit user wrap wrapper"
).split()
# Prefixes indicating that a class name does not describe the element's own role, as in "tag-search" or "has-sidebar".
QUALIFIERS = "category has no tag topic with without".split()
# Hint words that almost always indicate boilerplate rather than the topic of a passage.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adslot advert adverts advertisement breadcrumb breadcrumbs comment commentlist comments footer "
    "header nav navbar newsletter promo promoted replies respond sidebar signup sponsored subscribe".split()
)

# Element categories from the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset("button input select textarea".split())
_NON_PROSE_TAGS = _CONTROL_TAGS.union(
    "audio canvas iframe noframes noscript object script style svg template title video".split()
)
_IGNORED_TAGS = frozenset("body head html".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

_HINT_BITS = {
    word: 1 << bit
    for bit, words in enumerate(HINT_WORDS.values())
    for word in words.split()
}
# Hint words that are unambiguous even inside a compound such as "sitefooter".
_HINT_IN_COMPOUND = re.compile(
    r"advert|breadcrumb|comments|cookie|footer|menu|nav\b|newsletter|sidebar"
)
_HINT_ATTRIBUTES = frozenset(("aria-label", "class", "id", "itemprop", "role"))
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True)
class Node:
    """A DOM node. Its descendants follow it in the list, up to index ``end``. A page's root is its own parent.

    ``hints`` is a bitmask of the roles that the node's attributes clearly indicate, and ``vague_hints`` of ambiguous
    matches that may describe a topic instead. For leaves, ``text`` is the whitespace-normalized text, ``raw`` keeps the
    original whitespace, and ``continues`` is true if the leaf is in the same block as the previous leaf.
    """

    tag: str
    parent: int
    end: int = 0
    inline: bool = False
    hints: int = 0
    vague_hints: int = 0
    controls: int = 0
    link_chars: int = 0
    text: str = ""
    raw: str = ""
    continues: bool = False


def parse_pages(pages: Iterable[str]) -> list[Node]:
    """Parse pages into a single node list. Every page gets a root node, even if it is malformed or empty."""
    nodes: list[Node] = []
    for html in pages:
        _PageParser(nodes).read(html)
    return nodes


class _OpenElement(NamedTuple):
    tag: str
    has_node: bool
    hidden: bool


class _PageParser(HTMLParser):
    def __init__(self, nodes: list[Node]) -> None:
        super().__init__()
        self._nodes, self._block = nodes, len(nodes)
        nodes.append(Node("body", self._block))
        self._open = [_OpenElement("body", has_node=False, hidden=False)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = 0
        self._block_has_text = False

    def read(self, html: str) -> None:
        # Truncate overlong numeric character references, since Python rejects integers with thousands of digits.
        self.feed(
            _OVERLONG_REFERENCE.sub(r"&#\1", html).removeprefix("\N{BYTE ORDER MARK}")
        )
        # An unterminated trailing tag or comment is still markup, so don't flush it as text.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        while len(self._open) > 1:
            self._close_innermost()
        self._end_run()
        self._nodes[self._block].end = len(self._nodes)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IGNORED_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._end_implied_elements(tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag in _CONTROL_TAGS:
            self._nodes[self._block].controls += 1
        elif tag == "a":
            self.handle_endtag("a")
        if tag in _VOID_TAGS:
            return

        hidden = (
            self._hidden
            or tag in _NON_PROSE_TAGS
            or any(_is_hiding_attribute(*attribute) for attribute in attrs)
        )
        hint_attrs = tuple(
            (name, value) for name, value in attrs if value and name in _HINT_ATTRIBUTES
        )
        hints, vague_hints = _extract_hints(
            (("class", tag), *hint_attrs) if "-" in tag else hint_attrs
        )
        maybe_boilerplate = (
            "-" in tag or (hints | vague_hints) & ~_HINT_BITS["content"]
        ) and not self._in_program_text
        has_node = bool(tag in _BLOCK_TAGS or maybe_boilerplate) and not hidden
        if has_node:
            self._end_run(ends_block=tag in _BLOCK_TAGS)
            self._nodes.append(
                Node(
                    tag,
                    self._block,
                    inline=tag not in _BLOCK_TAGS,
                    hints=hints,
                    vague_hints=vague_hints,
                )
            )
            self._block = len(self._nodes) - 1
        self._open.append(_OpenElement(tag, has_node, hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag == "p":
                self._end_run()
            return
        stack_idx = next(
            i for i in reversed(range(len(self._open))) if self._open[i].tag == tag
        )
        has_open_blocks = any(
            element.has_node and element.tag in _BLOCK_TAGS
            for element in self._open[stack_idx:]
        )
        if tag in _BLOCK_TAGS or self._open[stack_idx].has_node or not has_open_blocks:
            while len(self._open) > stack_idx:
                self._close_innermost()
        else:
            # Closing an inline element does not close the block elements opened inside it.
            self._open_tags[self._open.pop(stack_idx).tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._run.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    @property
    def _hidden(self) -> bool:
        return self._open[-1].hidden

    @property
    def _in_program_text(self) -> bool:
        return bool(self._open_tags["pre"] or self._open_tags["code"])

    def _enclosing_tag(self, start_tag: str) -> str:
        """Return the tag that ``start_tag`` may close. Inline nodes can contain a ``div``, e.g. ads in a paragraph."""
        node = self._nodes[self._block]
        while node.inline and start_tag != "div":
            node = self._nodes[node.parent]
        return self._open[-1].tag if self._hidden else node.tag

    def _end_implied_elements(self, tag: str) -> None:
        tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        while self._enclosing_tag(tag) in tags_to_close:
            self._close_innermost()
        if not self._hidden:
            self._end_run()

    def _close_innermost(self) -> None:
        tag, has_node, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if has_node:
            self._end_run(ends_block=tag in _BLOCK_TAGS)
            nodes = self._nodes
            node = self._nodes[self._block]
            if nodes[-1] is node:
                nodes[node.parent].controls += nodes.pop().controls
            elif nodes[-2] is node and nodes[-1].tag == "#text":
                only_child = nodes.pop()
                node.text, node.raw = only_child.text, only_child.raw
                node.link_chars, node.continues = (
                    only_child.link_chars,
                    only_child.continues,
                )
            node.end, self._block = len(nodes), node.parent

    def _end_run(self, ends_block: bool = True) -> None:
        """Flush buffered text to a leaf. Within a block, whitespace-only text stays buffered for the next leaf."""
        raw = "".join(self._run)
        if text := " ".join(raw.split()):
            leaf = Node(
                "#text",
                self._block,
                len(self._nodes) + 1,
                text=text,
                raw=raw,
                continues=self._block_has_text,
            )
            leaf.link_chars, self._block_has_text = (
                min(self._link_chars, len(text)),
                True,
            )
            self._nodes.append(leaf)
        if text or ends_block:
            self._run, self._link_chars = [], 0
        self._block_has_text &= not ends_block


def _is_hiding_attribute(name: str, value: str | None) -> bool:
    return name == "hidden" or (
        name == "style" and bool(_HIDING_STYLE.search(value or ""))
    )


@lru_cache(maxsize=4096)
def _extract_hints(attributes: tuple[tuple[str, str], ...]) -> tuple[int, int]:
    """Return the ``(hints, vague_hints)`` bitmasks. Names like "side-effects" and the id "discussion" are ambiguous."""
    hints = vague_hints = 0
    for attribute, value in attributes:
        for name in value.split() if attribute == "class" else [value]:
            words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
            bits = sum(
                {
                    _HINT_BITS.get(word, 0)
                    for word in words + _HINT_IN_COMPOUND.findall(name.lower())
                }
            )
            if bits and _is_unambiguous_hint(attribute, words):
                hints |= bits
            else:
                vague_hints |= bits
    return hints, vague_hints & ~hints


def _is_unambiguous_hint(attribute: str, words: list[str]) -> bool:
    all_words_known = all(word in _HINT_BITS or word in LAYOUT_WORDS for word in words)
    if attribute in ("id", "aria-label"):
        return all_words_known and (len(words) > 1 or words[0] in _BOILERPLATE_WORDS)
    return all_words_known or (
        words[0] not in QUALIFIERS and not _BOILERPLATE_WORDS.isdisjoint(words)
    )
