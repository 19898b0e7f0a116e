import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gatetally.llm import queries
from gatetally.llm.sharding import Permutation, assign_shards, write_shards
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, add_extra_columns


@given(st.integers(0, 600), st.integers())
def test_permutation_is_bijective_and_round_trips(size, seed):
    positions = Permutation(size, seed).forward(range(size))
    assert sorted(positions) == list(range(size))
    assert list(Permutation(size, seed).backward(positions)) == list(range(size))


def test_positions_are_uncorrelated_across_adjacent_indices_and_seeds():
    first, second = (
        Permutation(20_000, seed).forward(range(20_000)) for seed in (0, 1)
    )
    correlations = np.corrcoef([np.arange(19_999), first[:-1], first[1:], second[1:]])
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_permutation_supports_random_access_in_large_range():
    permutation = Permutation(10**15 + 7)
    assert list(permutation.backward(permutation.forward([0, 10**15]))) == [0, 10**15]
    with pytest.raises(ValueError, match="range"):
        permutation.forward([-1])


@pytest.mark.parametrize("partitions", [1, 7])
def test_shard_assignment_depends_only_on_key_rank(spark, partitions):
    ids = range(-100, 200, 3)
    sharded_df = assign_shards(
        documents(spark, ((doc_id, "t") for doc_id in ids)).repartition(partitions),
        8,
        seed=5,
    )
    positions = Permutation(len(ids), 5).forward(range(len(ids)))
    assert collect_sorted_rows(sharded_df, "doc_id", "slot", "shard") == [
        (doc_id, *divmod(position, 8)) for doc_id, position in zip(ids, positions)
    ]


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (1, "same id"), *[(None, "copy")] * 40]
    input_df = add_extra_columns(
        documents(spark, rows), "shard", "SLOT", "row", "key", "copy", "a.b"
    )
    sharded_df = assign_shards(input_df, 5)
    assert Counter(collect_sorted_rows(sharded_df, "doc_id", "text")) == Counter(rows)
    assert collect_sorted_rows(sharded_df, "slot", "shard") == [
        divmod(position, 5) for position in range(len(rows))
    ]
    assert set(collect_sorted_rows(sharded_df, "row", "key", "copy", "`a.b`")) == {
        ("row", "key", "copy", "a.b")
    }
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        assign_shards(input_df.repartition(3), 5)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(assign_shards(documents(spark, []), 8)) == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ((doc_id, "t") for doc_id in range(101))), 2),
        str(tmp_path / "out"),
    )
    for shard, size in enumerate([51, 50]):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_report_has_size_and_checksum_for_every_document(spark, sample_dir):
    rows = collect_sorted_rows(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    report_df = queries.shuffled_shards(spark, sample_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(report_df.drop("shard", "slot")) == expected


def compute_reference_position(index, size, seed):
    """Return the permuted position of a single index using a Feistel network with cycle walking."""
    round_keys = hashlib.shake_128(str(seed).encode()).digest(64)
    half_range = 2
    while half_range * half_range < size:
        half_range *= 2
    left, right = divmod(index, half_range)
    for offset in range(0, 64, 8):
        mixed = (
            right + int.from_bytes(round_keys[offset : offset + 8], "little")
        ) % 2**64
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            mixed = (mixed ^ mixed >> shift) * multiplier % 2**64
        left, right = right, left ^ mixed % half_range
    position = right * half_range + left
    return (
        position
        if position < size
        else compute_reference_position(position, size, seed)
    )


def test_shard_assignment_matches_reference_feistel_network(spark):
    ids = [i * i - 500 for i in range(300)]
    sharded_df = assign_shards(
        documents(spark, ((doc_id, "text") for doc_id in reversed(ids))),
        shards=7,
        seed=3,
    )
    expected = [
        (doc_id, *divmod(compute_reference_position(rank, 300, seed=3), 7))
        for rank, doc_id in enumerate(ids)
    ]
    assert collect_sorted_rows(sharded_df, "doc_id", "slot", "shard") == expected
