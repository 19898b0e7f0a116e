import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array_max, col, when

from gatetally.llm import definitions, queries
from gatetally.llm.block_search import search_blocks
from gatetally.llm.top_k import build_shards, quantize, search_shards, top_k_search
from tests.compare import collect_sorted_rows
from tests.llm.corpora import assert_matches_sql, table, add_extra_columns


def vectors(spark, rows):
    return table(spark, "vec_id long, vector array<long>", rows)


def compute_reference_top_k(query_rows, rows, k):
    results = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "largest", [1, 100, 2**29], ids=["many ties", "plain", "beyond doubles"]
)
def test_top_k_matches_brute_force_search(spark, largest):
    rng = Random(largest)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(4)])
        for vec_id in rng.sample(range(-999, 999), 900)
    ]
    shards_df = build_shards(vectors(spark, rows), shard_rows=400)
    result_df = search_shards(shards_df, vectors(spark, rows[:40]), 5, pass_cells=200)
    assert collect_sorted_rows(result_df) == compute_reference_top_k(rows[:40], rows, 5)


def test_prunes_blocks_with_upper_bound_below_kth_score():
    scores = np.array([[[1, 0], [7, 9], [2, 2], [7, 3], [5, 6]]])
    visited = []

    def score_block(block, query_indices):
        visited.append(block)
        return scores[query_indices, block]

    top_rows, top_scores = search_blocks(
        scores.max(axis=2), score_block, np.arange(10).reshape(5, 2), 2, np.zeros(1)
    )
    assert (top_rows.tolist(), top_scores.tolist(), visited) == (
        [[3, 2]],
        [[9, 7]],
        [1, 3],
    )


def test_large_magnitude_vectors_are_scored_exactly(spark):
    float_rows = [
        (0, [1.0, 0.0]),
        (1, [1e7, 0.0]),
        (2, [0.5, 0.0]),
        (50, [9e6, 0.0]),
        (3, [0.25, 2.0**100]),
    ]
    vectors_df = table(spark, "vec_id long, x array<float>", float_rows).withColumn(
        "vector", quantize(col("x"), 256)
    )
    quantized_rows = [
        (vec_id, [int(256 * x) for x in vector]) for vec_id, vector in float_rows
    ]
    assert collect_sorted_rows(
        top_k_search(vectors_df.where("vec_id % 50 = 0"), vectors_df, 5)
    ) == compute_reference_top_k(quantized_rows[::3], quantized_rows, 5)


def test_long_overflow_raises_only_for_returned_scores(spark):
    rows = [(1, [2**62 + 1, -(2**62)]), (2, [-(2**62), 0])]
    query_rows = [(0, [2**40, 2**40])]
    shards_df = build_shards(vectors(spark, rows), shard_rows=1)
    assert collect_sorted_rows(
        search_shards(shards_df, vectors(spark, query_rows), 1)
    ) == [(0, 1, 1, 2**40)]
    with pytest.raises(Exception, match="query 0 and row 2 passes 64 bits"):
        search_shards(shards_df, vectors(spark, query_rows), 2).collect()


def test_prunes_shards_of_other_clusters_without_unpacking_or_shuffling(
    spark, monkeypatch
):
    rng = Random(0)
    original_write = DataFrameWriter.parquet
    plans = []
    rows = [
        (
            vec_id,
            [rng.randint(-3, 3) + 100 * (axis == vec_id // 100) for axis in range(8)],
        )
        for vec_id in range(800)
    ]
    shards_df = build_shards(vectors(spark, rows).coalesce(1), shard_rows=100)
    masked_shards_df = shards_df.withColumn(
        "vectors", when(array_max("ids") >= 600, col("vectors"))
    )

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = search_shards(
        masked_shards_df, vectors(spark, rows[600::5]), 5, pass_cells=300
    )
    assert collect_sorted_rows(result_df) == compute_reference_top_k(
        rows[600::5], rows, 5
    )
    assert len(plans) > 4 and "Exchange" not in "".join(plans)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1, -2]),
        (1, [1, -2]),
        (2, [-3]),
        (3, []),
        (4, [2, 2, 2] * 5000),
        (7, [2**40, 0]),
    ]
    invalid_rows = [(None, [1, 1]), (5, None), (6, [1, None])]
    vectors_df = add_extra_columns(
        vectors(spark, [*valid_rows, *invalid_rows]),
        "id",
        "hash",
        "score",
        "rank",
        "shard",
    )
    assert collect_sorted_rows(
        top_k_search(vectors_df, vectors_df, 5)
    ) == compute_reference_top_k(valid_rows, valid_rows, 5)
    assert (
        collect_sorted_rows(top_k_search(vectors_df, vectors_df.limit(0), 5))
        == collect_sorted_rows(top_k_search(vectors_df.limit(0), vectors_df, 5))
        == []
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = table(
        spark, "x array<float>", [([0.999, -0.001, math.nan, -math.inf, None, 1e30],)]
    )
    assert df.select(quantize(df.x, 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
        256 * int(np.float32(1e30)),
    ]


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir),
        definitions.NEAREST_VECTORS_SQL,
        sample_dir,
    )
