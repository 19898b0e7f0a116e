import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gatetally.operators import state
from gatetally.operators.cleaning_audit import compute_raw_deltas
from gatetally.operators.decumulation import decumulate, decumulate_across_files
from gatetally.rules import CleaningRules
from tests.builders import file_date, create_readings_df, parse_series
from tests.compare import collect_sorted_rows

MAX_INT64 = 2**63 - 1

# Each case pairs cumulative readings in line order with hand-computed expected counts.
CASES = {
    "rising": ("@0 1:100/50 2:110/55 3:130/65", "@0 2:10/5 3:20/10"),
    "unsorted lines": ("@0 3:130/65 1:100/50 2:110/55", "@0 2:10/5 3:20/10"),
    "one reading": ("@0 1:100/50", ""),
    "counting backwards": ("@0 1:1000/50 2:990/55 3:970/65", "@0 2:10/5 3:20/10"),
    "a repeated reading stays": (
        "@0 1:100/0 2:110/1 2:110/1 3:130/2",
        "@0 2:10/1 2:0/0 3:20/1",
    ),
    "alternating": (
        "@0 1:100/0 2:80110/1 3:120/2 4:80135/3 5:150/4",
        "@0 3:20/1 4:25/1 5:30/1",
    ),
    "a lone reset is dropped": (
        "@0 1:900000/0 2:900010/1 3:5/2 4:25/3",
        "@0 2:10/1 4:20/1",
    ),
    "the limits are outliers": (
        "@0 1:0/0 2:6999/5999 3:13999/6000 4:14000/12000",
        "@0 2:6999/5999",
    ),
    "partners need not be adjacent": (
        "@0 1:0/0 2:10000/1 3:10010/2 4:20510/3",
        "@0 3:10/1 4:500/1",
    ),
    "a dropped row still partners": (
        "@0 1:0/0 2:9000/8000 3:9010/16100",
        "@0 3:10/100",
    ),
    "still huge after repair": ("@0 1:0/0 2:10000/1 3:40000/2 4:70100/3", "@0 4:100/1"),
    "carried a week": (
        "@0 1:100/0 2:110/1 @7 3:130/2 4:160/3",
        "@0 2:10/1 @7 3:20/1 4:30/1",
    ),
    "not carried two weeks": (
        "@0 1:100/0 2:110/1 @14 3:130/2 4:160/3",
        "@0 2:10/1 @14 4:30/1",
    ),
    "a midweek file breaks the chain": (
        "@0 1:100/0 @3 2:110/1 @7 3:130/2 4:160/3",
        "@7 4:30/1",
    ),
    "repairs start anew in each file": (
        "@0 1:0/0 2:10000/1 @7 3:20100/2 4:20110/3",
        "@7 4:10/1",
    ),
    "a dropped row is still a baseline": (
        "@0 1:0/0 2:10000/1 @7 3:10020/2",
        "@7 3:20/1",
    ),
    "a late reading recounts the baseline": (
        "@0 1:100/0 3:130/3 @7 2:110/1 4:160/4",
        "@0 3:30/3 @7 3:20/2 4:30/1",
    ),
    "the baseline is last among equals": (
        "@0 1:100/0 2:110/1 @7 2:115/1 3:130/2",
        "@0 2:10/1 @7 2:5/0 3:20/1",
    ),
    "steps beyond 64 bits": (
        f"@0 1:{MAX_INT64}/0 2:-{MAX_INT64}/1 3:9/2 4:12/3",
        "@0 4:3/1",
    ),
    "the largest step partners": (
        f"@0 1:0/0 2:{MAX_INT64}/1 3:5/2 4:9/3",
        "@0 3:5/1 4:4/1",
    ),
    "the largest step is the nearest partner": (
        f"@0 1:0/0 2:10000/1 3:0/2 4:{MAX_INT64}/3 5:{MAX_INT64 - 10020}/4",
        "@0 3:0/1",
    ),
    "steps beyond 64 bits partner": (
        f"@0 1:-{MAX_INT64}/0 2:{MAX_INT64}/1 3:{30 - MAX_INT64}/2",
        "@0 3:30/1",
    ),
}
COUNT_COLUMNS = ("file_date", "ts", "entries", "exits")


@pytest.fixture(scope="module", params=["spark", "slicing_spark"])
def counts_of_all_cases(request):
    readings_df = create_readings_df(
        request.getfixturevalue(request.param),
        {name: case[0] for name, case in CASES.items()},
    )
    return collect_sorted_rows(decumulate(readings_df), "scp", *COUNT_COLUMNS)


@pytest.mark.parametrize("name", CASES)
def test_decumulate_returns_expected_counts(counts_of_all_cases, name):
    assert [row[1:] for row in counts_of_all_cases if row[0] == name] == sorted(
        parse_series(CASES[name][1])
    )


def test_limits_and_cadence_are_configurable(spark):
    readings_df = create_readings_df(
        spark, {"00": "@0 1:0/0 2:9/1 3:19/2 @1 4:20/3 5:21/8"}
    )
    counts_df = decumulate(
        readings_df, rules=CleaningRules(entry_limit=10, exit_limit=5, cadence_days=1)
    )
    assert collect_sorted_rows(counts_df, *COUNT_COLUMNS) == parse_series(
        "@0 2:9/1 @1 4:1/1"
    )


def test_incremental_run_from_stored_state_matches_full_run(spark):
    readings_df = create_readings_df(
        spark, {name: case[0] for name, case in CASES.items()}
    )
    is_processed = col("file_date") < file_date(7)
    incremental_df = decumulate(
        readings_df.where(~is_processed),
        stored=state.get_closing_readings(readings_df.where(is_processed)),
    )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(
        decumulate(readings_df).where(~is_processed)
    )


def test_decumulate_across_files_orders_late_readings_by_timestamp(spark):
    readings_df = create_readings_df(
        spark, {"00": "@0 1:100/0 3:130/3 @21 2:110/1 4:160/4"}
    )
    assert collect_sorted_rows(
        decumulate_across_files(readings_df), *COUNT_COLUMNS
    ) == parse_series("@0 3:20/2 @21 2:10/1 4:30/1")


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 5999), min_size=1, max_size=8), min_size=2, max_size=5
    )
)
def test_healthy_counter_counts_sum_to_total_delta(spark, weeks):
    tokens, totals = [], [0]
    for week, deltas in enumerate(weeks):
        tokens.append(f"@{7 * week}")
        for delta in deltas:
            totals.append(totals[-1] + delta)
            tokens.append(f"{len(totals)}:{totals[-1]}/{-totals[-1]}")
    counts_df = decumulate(create_readings_df(spark, {"00": " ".join(tokens)}))
    total_delta = totals[-1] - totals[1]
    assert counts_df.agg(F.sum("entries"), F.sum("exits")).first() == (
        total_delta,
        total_delta,
    )


def test_raw_deltas_are_exact_beyond_int64_range(spark):
    readings_df = create_readings_df(
        spark, {"00": f"@0 1:{-MAX_INT64 - 1}/{MAX_INT64} 2:{MAX_INT64}/-1"}
    )
    assert collect_sorted_rows(
        compute_raw_deltas(readings_df), "entry_step", "exit_step"
    ) == [(2**64 - 1, 2**63)]
