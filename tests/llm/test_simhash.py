import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64

from gatetally.llm import queries
from gatetally.llm.bit_planes import find_hamming_pairs
from gatetally.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    build_spanning_edges,
)
from tests.builders import create_session
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_extra_columns,
)


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hash_bits = [
        f"{xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(column)] for column in zip(*hash_bits)
        ),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_reference_groups(rows):
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in rows
    }
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= 4
    ]
    return [
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in sorted(
            find_connected_components(fingerprints, edges).items()
        )
    ]


def generate_clustered_fingerprints(count):
    rng = Random(3)
    centres = [rng.getrandbits(64) for _ in range(4)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(count)
    )
    return list(dict.fromkeys(rng.choice(centres) ^ mask for mask in flip_masks))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 31])
def test_hamming_pairs_match_brute_force_within_each_group(radius):
    fingerprints = generate_clustered_fingerprints(300) * 2
    groups = np.sort(np.random.default_rng(0).geometric(0.7, len(fingerprints)))
    pair_batches = find_hamming_pairs(
        np.array(fingerprints, np.uint64),
        np.searchsorted(groups, groups, "right"),
        radius,
    )
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        (i, j)
        for i, j in pairs
        if groups[i] == groups[j]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        sorted(pair for left, right in pair_batches for pair in zip(left, right))
        == expected
    )


@pytest.mark.parametrize(("max_distance", "tile_rows"), [(4, 16), (4, 2048), (9, 8)])
def test_connectivity_is_preserved_across_tile_and_batch_boundaries(
    spark, max_distance, tile_rows
):
    spark = create_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "997"}
    )
    fingerprints = (
        np.array(generate_clustered_fingerprints(400), np.uint64)
        .view(np.int64)
        .tolist()
    )
    edges_df = build_spanning_edges(
        table(spark, "fingerprint long", zip(fingerprints)), max_distance, tile_rows
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]
    assert find_connected_components(
        fingerprints, collect_sorted_rows(edges_df.distinct())
    ) == find_connected_components(fingerprints, expected)


def test_report_matches_brute_force_comparison(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = compute_reference_groups(
        collect_sorted_rows(
            queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    report_df = queries.simhash_groups(spark, data_dir)
    assert collect_sorted_rows(report_df) == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]


def test_handles_edge_case_and_long_texts(spark):
    long_text = generate_text(Random(0), 30_000)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, long_text, f"{long_text.upper()} more", "a b c d e"]
        )
    )
    groups_df = near_duplicate_groups(
        add_extra_columns(documents(spark, rows), "fingerprint", "component_id", "doc")
    )
    assert [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in collect_sorted_rows(groups_df)
    ] == compute_reference_groups(rows)


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (5, "a"),
        (5, "a"),
        (7, "A"),
        (7, "b"),
        (None, "c"),
        (None, "c"),
        (9, None),
        (8, ""),
    ]
    input_df = add_extra_columns(documents(spark, rows), "doc", "row", "fingerprint")
    expected_rows = [(None, "c"), (5, "a"), (7, "b"), (8, "")]
    assert collect_sorted_rows(drop_near_duplicates(input_df)) == [
        (*row, "doc", "row", "fingerprint") for row in expected_rows
    ]
    expected_components = [
        (None, None),
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (7, 5),
        (7, 7),
        (8, 8),
        (9, 8),
    ]
    assert (
        collect_sorted_rows(near_duplicate_groups(input_df), "doc_id", "component_id")
        == expected_components
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(near_duplicate_groups(documents(spark, []))) == []
