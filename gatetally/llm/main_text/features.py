"""Compute features for DOM nodes from their tag, attribute hints, subtree, depth, siblings and page position."""

import numpy as np

from gatetally.llm.main_text.dom import HINT_WORDS, Node

_TAGS_OF_KIND = {
    "article": "article",
    "main": "main",
    "section": "section",
    "menu": "menu nav search",
    "header": "header",
    "footer": "footer",
    "aside": "aside dialog",
    "form": "fieldset form",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "prose": "blockquote p pre",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td tfoot th thead tr",
    "figure": "figcaption figure",
    "run": "#text",
}
_KIND_OF_TAG = {
    tag: kind
    for kind, tags in enumerate(_TAGS_OF_KIND.values())
    for tag in tags.split()
}


class Forest:
    """The tree structure of a batch of pages. Nodes are in document order, so tree sums reduce to prefix sums."""

    def __init__(self, nodes: list[Node]) -> None:
        self.parent, self.end = np.array([(node.parent, node.end) for node in nodes]).T
        self.number = np.arange(len(nodes))
        self.is_root = self.parent == self.number
        self.page = np.cumsum(self.is_root) - 1
        self.root = np.flatnonzero(self.is_root)[self.page]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values)[:-1])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that precede each node in its page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        return np.bincount(self.parent, values * ~self.is_root, len(values))

    def is_page_maximum(self, values: np.ndarray) -> np.ndarray:
        """Return whether each value is positive and the maximum within its page."""
        return (values > 0) & (
            values
            == np.maximum.reduceat(values, np.flatnonzero(self.is_root))[self.page]
        )


def compute_node_features(nodes: list[Node], forest: Forest) -> np.ndarray:
    """Return a feature matrix with one row per node. Each row depends only on that node's page."""
    node_attrs = np.array(
        [
            (len(n.text), n.link_chars, n.controls, _KIND_OF_TAG.get(n.tag, -1))
            for n in nodes
        ]
    )
    chars, link_chars, controls, kinds = node_attrs.T
    tags = {name: kinds == kind for kind, name in enumerate(_TAGS_OF_KIND)}
    hints, validation_flags = _validate_hints(
        nodes, forest, chars, link_chars, controls, tags
    )
    indicators = [*tags.values(), *hints.values(), *validation_flags]
    columns = [
        *indicators,
        *map(forest.above, indicators),
        *_density_features(forest, chars, link_chars, controls),
        *_sibling_features(forest, chars, link_chars, kinds, tags["prose"]),
        *_neighbour_block_features(
            forest, chars, [chars, _safe_ratio(link_chars, chars), tags["prose"]]
        ),
        *_region_features(forest, chars, chars - link_chars, tags, hints),
    ]
    return np.array(columns, np.float32).T


def is_in_multi_leaf_block(nodes: list[Node]) -> np.ndarray:
    """Return whether each node is a leaf in a block with multiple leaves."""
    leaves = np.flatnonzero([bool(node.text) for node in nodes])
    shares_block = np.array([node.continues for node in nodes])
    shares_block[leaves[:-1]] |= shares_block[leaves[1:]]
    return shares_block


def _validate_hints(
    nodes: list[Node],
    forest: Forest,
    chars: np.ndarray,
    link_chars: np.ndarray,
    controls: np.ndarray,
    tags: dict[str, np.ndarray],
) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """Validate role hints against the DOM structure. Return a mask per role and flags for why hints were overridden."""
    attrs = np.array(
        [
            (
                n.hints,
                n.vague_hints,
                n.inline,
                "-" in n.tag,
                n.tag in ("article", "div", "li"),
            )
            for n in nodes
        ]
    )
    (hints, vague_hints), (is_inline, is_custom, is_container) = (
        attrs.T[:2],
        attrs.T[2:] == 1,
    )
    bits = {name: 1 << bit for bit, name in enumerate(HINT_WORDS)}
    is_heading = tags["headline"] | tags["heading"]

    # Treat a vague hint as a topic on plain prose that is a section or has a heading, unless it is a comment thread.
    container_counts = forest.below(is_container & (chars == 0)) - is_container
    is_thread = (container_counts > 1) & (
        container_counts > 0.25 * forest.below(chars > 0)
    )
    is_prose = (_safe_ratio(forest.below(link_chars), forest.below(chars)) < 0.4) & (
        forest.below(controls) == 0
    )
    is_content_tag = np.any(
        [tags[kind] for kind in ("section", "prose", "list", "table", "figure")], axis=0
    )
    is_passage = (
        is_prose
        & ~is_thread
        & (is_content_tag | (np.roll(is_heading, -1) & (chars == 0)))
    )
    is_topic = (
        is_passage
        | is_heading
        | tags["article"]
        | tags["main"]
        | (hints & bits["content"] > 0)
    )
    roles = hints | vague_hints * ~is_topic

    # Inside a sentence or heading, treat hints as styling and ignore them unless they indicate an ad.
    in_sentence = is_inline & (
        (forest.below(is_in_multi_leaf_block(nodes)) > 0) | is_heading[forest.parent]
    )
    in_sentence &= (
        (chars > 0) | tags["prose"][forest.parent] | is_heading[forest.parent]
    )
    roles = np.where(in_sentence & ~is_custom, hints & bits["advert"], roles)

    # Treat a nested article as a comment if it follows body text of the enclosing article.
    depth = forest.above(tags["article"])
    prior_chars = forest.before(
        chars * (depth == 1) * ~is_heading * (forest.above(tags["header"]) == 0)
    )
    is_reply = (
        tags["article"]
        & (depth > 1)
        & (prior_chars > forest.above(prior_chars * tags["article"] * (depth == 1)))
    )
    roles |= bits["comments"] * (is_reply & (forest.below(tags["headline"]) == 0))
    has_rejected_hint = (hints | vague_hints) & ~roles & ~bits["content"] > 0
    return {name: roles & bit > 0 for name, bit in bits.items()}, [
        has_rejected_hint,
        is_inline,
        in_sentence,
        is_reply,
    ]


def _density_features(
    forest: Forest, chars: np.ndarray, link_chars: np.ndarray, controls: np.ndarray
) -> list[np.ndarray]:
    text_len = forest.below(chars)
    size = forest.end - forest.number
    blocks = forest.below(chars > 0)
    link_density = _safe_ratio(forest.below(link_chars), text_len)
    page_share = _safe_ratio(text_len, text_len[forest.root])
    subtree = [
        text_len,
        blocks,
        text_len / size,
        link_density,
        page_share,
        _safe_ratio(forest.below(controls), blocks),
    ]
    position = [
        forest.above(np.ones(len(chars))),
        _safe_ratio(forest.before(chars), text_len[forest.root]),
    ]
    return [*subtree, *(values[forest.parent] for values in subtree), *position]


def _sibling_features(
    forest: Forest,
    chars: np.ndarray,
    link_chars: np.ndarray,
    kinds: np.ndarray,
    is_prose: np.ndarray,
) -> list[np.ndarray]:
    parent = forest.parent
    text_len = forest.below(chars)
    link_len = forest.below(link_chars)
    _, group_idx, counts = np.unique(
        parent * (len(_TAGS_OF_KIND) + 1) + kinds,
        return_inverse=True,
        return_counts=True,
    )
    return [
        forest.of_children(np.ones(len(chars)))[parent],
        counts[group_idx],
        forest.of_children(is_prose)[parent],
        forest.number == parent + 1,
        forest.end == forest.end[parent],
        _safe_ratio(text_len, text_len[parent]),
        _safe_ratio(link_len[parent] - link_len, text_len[parent] - text_len),
    ]


def _neighbour_block_features(
    forest: Forest, chars: np.ndarray, metrics: list[np.ndarray]
) -> list[np.ndarray]:
    """Return the metrics and relative depth of each node's previous and next text block, or -1 at page boundaries."""
    blocks = np.concatenate([[0], np.flatnonzero(chars), [0]])
    depth = forest.above(np.ones(len(chars)))
    columns = []
    for boundary, offset in ((forest.number, 0), (forest.end, 1)):
        neighbour = blocks[np.searchsorted(blocks[1:-1], boundary) + offset]
        has_neighbour = (chars[neighbour] > 0) & (forest.page[neighbour] == forest.page)
        values = [
            *(metric[neighbour] for metric in metrics),
            np.abs(depth[neighbour] - depth),
        ]
        columns += [np.where(has_neighbour, value, -1) for value in values]
    return columns


def _region_features(
    forest: Forest,
    chars: np.ndarray,
    nonlink_chars: np.ndarray,
    tags: dict[str, np.ndarray],
    hints: dict[str, np.ndarray],
) -> list[np.ndarray]:
    """Return features that locate each node relative to its page's boilerplate and candidate main-content regions."""
    text_len = forest.below(chars)
    page_share = _safe_ratio(text_len, text_len[forest.root])
    # An element that wraps the whole page is not boilerplate, even if it is a form or has a class like "has-sidebar".
    is_wrapper = (page_share > 0.95) | (
        (forest.below(tags["headline"] | tags["main"]) > 0) & (page_share > 0.5)
    )
    has_hint = np.any(
        [hints[role] for role in hints if role not in ("content", "header")], axis=0
    )
    is_boilerplate = (
        tags["menu"]
        | tags["footer"]
        | tags["aside"]
        | ((has_hint | tags["form"]) & ~is_wrapper)
    )
    boilerplate_depth = forest.above(is_boilerplate)
    header_depth = forest.above((tags["header"] | hints["header"]) & ~is_wrapper)

    content_chars = nonlink_chars * (boilerplate_depth == 0) * (header_depth == 0)
    content_len = forest.below(content_chars)
    child_content_len = forest.of_children(content_chars)
    is_headline = tags["headline"] & (boilerplate_depth == 0)
    has_headline = (forest.below(is_headline) > 0) & (
        forest.below(content_chars * ~is_headline) > 0
    )
    candidate_masks = [
        forest.is_page_maximum(
            child_content_len + forest.of_children(child_content_len) / 2
        ),
        has_headline & (forest.of_children(has_headline) == 0),
        tags["article"] & (boilerplate_depth == 0),
        (tags["article"] | tags["main"] | hints["content"])
        & (boilerplate_depth == 0)
        & (header_depth == 0),
    ]
    share = _safe_ratio(content_len, content_len[forest.root])
    columns = [
        boilerplate_depth,
        header_depth,
        share,
        share[forest.parent],
        _safe_ratio(content_len, text_len),
        forest.before(is_headline),
    ]
    for is_candidate in candidate_masks:
        in_candidate = forest.above(is_candidate) > 0
        has_candidate = forest.below(is_candidate) > 0
        columns += [
            in_candidate,
            has_candidate,
            has_candidate[forest.root] & ~in_candidate & ~has_candidate,
        ]
    return columns


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
