import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from gatetally.operators.series import Series
from gatetally.schemas import BIGINT, TEXT, schema
from gatetally.sources.tables import create_small_df
from tests.compare import collect_sorted_rows

SERIES_SCHEMA = schema(key=TEXT, ts=BIGINT, line=BIGINT, value=BIGINT)


def generate_skewed_rows(distinct_times: int) -> list[tuple]:
    rng = random.Random(distinct_times)
    keys = ["hot"] * 500 + ["warm"] * 200 + [f"cold{i // 3}" for i in range(100)]
    return [
        (key, rng.randrange(distinct_times), line, rng.randrange(200))
        for line, key in enumerate(keys)
    ]


def compute_reference_scan(rows: list[tuple]) -> list[tuple]:
    result = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        group_rows = list(group)
        values = [row[3] for row in group_rows]
        for i, row in enumerate(group_rows):
            preceding = [None, *values[:i]]
            following = [*values[i + 1 :], None]
            rare = [None, *(value for value in values[:i] if value < 2)]
            recent = values[:i][::-1][:30]
            result.append(
                (
                    *row,
                    preceding[-1],
                    following[0],
                    rare[-1],
                    values[0],
                    sum(values[: i + 1]),
                    i + 1,
                    recent,
                )
            )
    return result


@pytest.mark.parametrize(
    ("session", "distinct_times"),
    [("spark", 50), ("slicing_spark", 50), ("slicing_spark", 1)],
)
def test_window_operations_match_reference_implementation(
    request, session, distinct_times
):
    rows = generate_skewed_rows(distinct_times)
    series = Series.of(
        create_small_df(request.getfixturevalue(session), rows, SERIES_SCHEMA),
        ["key"],
        ["ts", "line"],
    )
    value = col("value")
    result = (
        series.preceding({"before": value})
        .following({"after": value})
        .latest_before({"rare": when(value < 2, value)})
        .first({"opening": value})
        .running_sum({"total": value})
        .numbered("place")
        .recent({"recent": value}, 30)
    )
    assert series.sliced == (session == "slicing_spark")
    assert collect_sorted_rows(result.frame()) == compute_reference_scan(rows)


def test_slice_size_is_bounded_for_skewed_key_with_identical_timestamps(slicing_spark):
    series = Series.of(
        create_small_df(slicing_spark, generate_skewed_rows(1), SERIES_SCHEMA),
        ["key"],
        ["ts", "line"],
    )
    assert series.rows.groupBy("_slice").count().agg(F.max("count")).first()[0] <= 100


def test_handles_empty_input(slicing_spark):
    series = Series.of(
        create_small_df(slicing_spark, [], SERIES_SCHEMA), ["key"], ["ts", "line"]
    )
    assert series.numbered("place").frame().collect() == []


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_joined_columns_and_segment_totals_attach_to_correct_rows(request, session):
    rows = generate_skewed_rows(50)
    series = Series.of(
        create_small_df(request.getfixturevalue(session), rows, SERIES_SCHEMA),
        ["key"],
        ["ts", "line"],
    )
    markers_df = series.rows.where("value < 60").select(
        series.address().alias("at"), (-col("line")).alias("mark")
    )
    segmented = series.joined(markers_df, "at").in_stretches(
        "ten", floor(col("ts") / 10)
    )
    totals = Counter()
    for key, ts, _, value in rows:
        totals[key, ts // 10] += value
    assert collect_sorted_rows(
        segmented.with_stretch_aggregates({"total": F.sum("value")}).frame(),
        "line",
        "mark",
        "total",
    ) == [
        (line, -line if value < 60 else None, totals[key, ts // 10])
        for key, ts, line, value in rows
    ]
