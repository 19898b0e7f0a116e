"""Score every DOM node, then select the highest-scoring set of nodes that is consistent with the tree structure.

The model predicts whether a node's subtree contains any main text. Independent predictions can conflict, e.g. by
keeping a paragraph inside a dropped comment section. Decoding therefore maximises the total log-odds subject to the
constraint that every kept node has a kept parent and a kept text block in its subtree.

Each page is processed entirely by the task that reads it, so there is no shuffle.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from gatetally.llm.batches import iter_text_slices, with_text_columns
from gatetally.llm.learning import limit_by_bytes
from gatetally.llm.main_text.boosting import BoostedTrees
from gatetally.llm.main_text.dom import Node, parse_pages
from gatetally.llm.main_text.features import (
    Forest,
    compute_node_features,
    is_in_multi_leaf_block,
)
from gatetally.llm.main_text.layouts import generate_example_layouts
from gatetally.scratch import materialize, release
from gatetally.shipping import ship_package

_BLOCK_SEPARATOR = "\n\n"
_TRAINING_PAGES = 3_000


def extract_main_text(
    pages: DataFrame, model: BoostedTrees | None = None, html_col: str = "html"
) -> DataFrame:
    """Replace the HTML column with ``text``: the article without menus, headers, sidebars, notices, ads or comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. If no ``model`` from ``fit_extractor`` is given, one is trained on the example pages from ``layouts``.

    Pages are parsed in full, even if long, deeply nested or malformed. Null or empty pages and pages without an
    article produce an empty string. Rows are processed independently, including duplicates. Other columns are
    preserved, except that an existing ``text`` column is overwritten. Empty input produces an empty result.
    """
    extract = partial(
        _extract_main_texts, model or _fit_default_model(pages.sparkSession)
    )
    return with_text_columns(pages, html_col, "text string", extract, keep_text=False)


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = _TRAINING_PAGES,
    max_bytes: int = 64 * 2**20,
) -> BoostedTrees:
    """Train on a hash-based sample of ``(html, main_text)`` rows, capped at ``max_pages`` and ``max_bytes`` of HTML.

    Rows with a null in either column are dropped.
    """
    ship_package(labelled_pages.sparkSession)
    sample = labelled_pages.select(
        "html", "main_text", xxhash64("html").alias("order")
    ).dropna()
    sample = materialize(sample.orderBy("order").limit(max_pages).repartition("order"))
    schema = "order long, is_main boolean, features array<float>"
    nodes = (
        limit_by_bytes(sample, "html", "html", max_bytes)
        .mapInArrow(_label_nodes, schema)
        .toArrow()
    )
    release(sample)
    if not len(nodes):
        raise ValueError("there are no labelled pages to learn from")
    order = pc.sort_indices(nodes["order"]).to_numpy()
    features = pc.list_flatten(nodes["features"]).to_numpy().reshape(len(nodes), -1)
    return BoostedTrees.fit(features[order], nodes["is_main"].to_numpy()[order])


def decode(nodes: list[Node], log_odds: list[float]) -> list[bool]:
    """Return a mask of the nodes to keep, solved exactly with one bottom-up and one top-down pass."""
    subtree_scores = list(log_odds)
    child_gains = [0.0] * len(nodes)
    best_child = [-1] * len(nodes)
    for node_idx in reversed(range(len(nodes))):
        if best_child[node_idx] >= 0:
            # A kept container keeps all children with a positive score, or its best child if there are none.
            subtree_scores[node_idx] += (
                child_gains[node_idx] or subtree_scores[best_child[node_idx]]
            )
        if (parent := nodes[node_idx].parent) != node_idx:
            child_gains[parent] += max(subtree_scores[node_idx], 0.0)
            if (
                best_child[parent] < 0
                or subtree_scores[node_idx] >= subtree_scores[best_child[parent]]
            ):
                best_child[parent] = node_idx

    keep = [True] * len(nodes)
    for node_idx, node in enumerate(nodes):
        keep[node_idx] = keep[node.parent] and (
            subtree_scores[node_idx] > 0 or best_child[node.parent] == node_idx
        )
    return keep


@cache
def _fit_default_model(spark: SparkSession) -> BoostedTrees:
    return fit_extractor(generate_example_layouts(spark, _TRAINING_PAGES))


def _extract_main_texts(model: BoostedTrees, pages: pa.StringArray) -> list[list[str]]:
    nodes = parse_pages(pages.to_pylist())
    forest = Forest(nodes)
    keep_mask = decode(
        nodes, model.log_odds(compute_node_features(nodes, forest)).tolist()
    )
    blocks: list[list[list[str]]] = [[] for _ in range(len(pages))]
    for node, page_idx, is_kept in zip(nodes, forest.page.tolist(), keep_mask):
        if node.text and not node.continues:
            blocks[page_idx].append([])
        if node.text and is_kept:
            blocks[page_idx][-1].append(node.raw)
    return [
        [
            _BLOCK_SEPARATOR.join(
                " ".join("".join(runs).split()) for runs in page if runs
            )
            for page in blocks
        ]
    ]


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, pages in iter_text_slices(batches, "html"):
        nodes = parse_pages(pages.to_pylist())
        forest = Forest(nodes)
        main_texts = batch["main_text"].to_pylist()
        main_blocks = [set(text.split(_BLOCK_SEPARATOR)) - {""} for text in main_texts]
        node_info = zip(nodes, forest.page, is_in_multi_leaf_block(nodes))
        is_main = [
            node.text in (main_texts if is_split else main_blocks)[page]
            for node, page, is_split in node_info
        ]
        features = pa.array(
            list(compute_node_features(nodes, forest)), pa.list_(pa.float32())
        )
        yield pa.record_batch(
            {
                "order": batch["order"].take(forest.page),
                "is_main": forest.below(is_main) > 0,
                "features": features,
            }
        )
