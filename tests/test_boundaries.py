"""Hand-computed boundary cases for each operator, to catch errors that comparing against its SQL would miss."""

import math
from datetime import date, timedelta

import pytest

from gatetally import schemas
from gatetally.functions.clock import DAY, HOUR
from gatetally.functions.geo import EARTH_RADIUS_M
from gatetally.operators import (
    balancing,
    cleaning_audit,
    counter_faults,
    geography,
    reporting,
    resampling,
    ridership,
    trends,
)
from gatetally.plans import totals
from gatetally.schemas import BIGINT, DATE, schema
from gatetally.sources.store import TableStore
from gatetally.sources.tables import create_small_df
from tests.builders import file_date, create_readings_df, create_stations_df
from tests.compare import collect_sorted_rows

MONDAY_TS = 4 * DAY
FIRST_FILE_MIDNIGHT_TS = 1_515_196_800


def day(epoch_day: int) -> date:
    return date(1970, 1, 1) + timedelta(epoch_day)


def create_counts_df(spark, rows, file_days: int = 0):
    """Counts from ``(device_id, ts, entries, exits)``."""
    rows = [
        (i, device_id, ts, None, *counts, file_date(file_days))
        for i, (device_id, ts, *counts) in enumerate(rows)
    ]
    return create_small_df(spark, rows, schemas.TURNSTILE_COUNTS)


def create_devices_df(spark, count: int):
    """Create a devices DataFrame with one device per station, using the station ID as the device ID."""
    return create_small_df(spark, [(i, i, "00") for i in range(count)], schemas.DEVICES)


def create_station_days_df(spark, entries_by_station: dict[int, dict[int, int]]):
    rows = [
        (station_id, day(epoch_day), entries)
        for station_id, days in entries_by_station.items()
        for epoch_day, entries in days.items()
    ]
    return create_small_df(
        spark, rows, schema(station_id=BIGINT, service_date=DATE, entries=BIGINT)
    )


def create_station_pairs(spark, *distances_m: int):
    """Create isolated station pairs, with stations 2n and 2n + 1 placed ``distances_m[n]`` metres apart."""
    coordinates = [
        (lat_rad, 10 * i)
        for i, distance_m in enumerate(distances_m)
        for lat_rad in (0, distance_m / EARTH_RADIUS_M)
    ]
    return create_stations_df(
        spark, [(math.degrees(lat_rad), lon_deg) for lat_rad, lon_deg in coordinates]
    )


def test_stuck_run_requires_three_readings_and_full_day(spark):
    series_by_device = {
        "just": "@0 0:5/5 1:5/5 86400:5/5 86401:5/6",
        "ongoing": "@0 0:4/5 1:5/5 2:5/5 @7 86401:5/5",
        "a second short": "@0 0:5/5 1:5/5 86399:5/5",
        "two readings": "@0 0:5/5 999999:5/5",
    }
    runs_df = counter_faults.find_stuck_runs(
        create_readings_df(spark, series_by_device)
    )
    assert collect_sorted_rows(runs_df, "scp", "start_ts", "end_ts", "ongoing") == [
        ("just", 0, 86400, False),
        ("ongoing", 1, 86401, True),
    ]


def test_alternation_requires_three_zigzags_at_or_above_limit(spark):
    series_by_device = {
        "three": "@0 1:0/0 2:7000/0 3:0/0 4:7000/0 5:0/0",
        "two": "@0 1:0/0 2:7000/0 3:0/0 4:7000/0",
        "too small": "@0 1:0/0 2:6999/5999 3:0/0 4:6999/5999 5:0/0",
        "neighbours a limit apart": "@0 1:0/0 2:50000/0 3:7000/0 4:57000/0 5:14000/0",
    }
    alternating_df = counter_faults.find_alternating_counters(
        create_readings_df(spark, series_by_device)
    )
    assert collect_sorted_rows(
        alternating_df, "scp", "counter", "zigzags", "first_ts", "last_ts"
    ) == [("three", "entry", 3, 2, 4)]


def test_reset_requires_counter_to_drop_by_limit_and_stay_low(spark):
    series_by_device = {
        "to zero": "@0 1:7000/0 2:0/0",
        "just below": "@0 1:13999/0 2:6999/0 3:13998/0",
        "too high": "@0 1:14000/0 2:7000/0",
        "too short a drop": "@0 1:6999/0 2:0/0",
        "comes back": "@0 1:7000/0 2:0/0 3:7000/0",
        "negative": "@0 1:7000/0 2:-1/0",
    }
    assert collect_sorted_rows(
        counter_faults.find_counter_resets(create_readings_df(spark, series_by_device)),
        "scp",
    ) == [("just below",), ("to zero",)]


def test_backward_run_requires_three_decreases_and_allows_zero_deltas(spark):
    series_by_device = {
        "three": "@0 1:9/0 2:8/0 3:8/0 4:6/0 5:5/0",
        "broken": "@0 1:9/0 2:8/0 3:7/0 4:8/0 5:5/0",
    }
    runs_df = counter_faults.find_backward_runs(
        create_readings_df(spark, series_by_device)
    )
    assert collect_sorted_rows(
        runs_df, "scp", "start_ts", "end_ts", "falls", "total_drop"
    ) == [("three", 2, 5, 3, 4)]


def test_reporting_gap_requires_at_least_two_audit_intervals(spark):
    series_by_device = {
        "00": "@0 0:0/0 28799:0/0 57599:0/0 86400:0/0",
        "01": "@0 57598:0/0 57599:0/0",
    }
    gaps_df = reporting.find_reporting_gaps(create_readings_df(spark, series_by_device))
    assert collect_sorted_rows(
        gaps_df, "start_ts", "end_ts", "missed_audits", "station_readings"
    ) == [
        (28799, 57599, 1, 1),
        (57599, 86400, 2, 0),
    ]


def test_file_covers_seven_days_before_file_date(spark):
    timestamps = [
        FIRST_FILE_MIDNIGHT_TS + offset for offset in (-7 * DAY - 1, -7 * DAY, -1, 0)
    ]
    readings_df = create_readings_df(
        spark, {"00": "@0 " + " ".join(f"{ts}:0/0" for ts in timestamps)}
    )
    out_of_week_rows = collect_sorted_rows(
        reporting.find_out_of_week_readings(readings_df), "ts", "kind", "days_outside"
    )
    assert out_of_week_rows == [
        (timestamps[0], "late", 1),
        (timestamps[3], "future", 1),
    ]
    assert collect_sorted_rows(
        reporting.compute_audit_completeness(readings_df),
        "covered_blocks",
        "completeness",
    ) == [(2, 2 / 42)]


def test_commuter_windows_exclude_start_and_include_end(spark):
    seconds = [hour * HOUR + offset for hour in (6, 14, 22) for offset in (0, 1)]
    counts_df = create_counts_df(
        spark, [(0, MONDAY_TS + second, 10**i, 0) for i, second in enumerate(seconds)]
    )
    balance_df = ridership.compute_commuter_balance(
        counts_df, create_devices_df(spark, 1)
    )
    assert collect_sorted_rows(balance_df, "morning_entries", "evening_entries") == [
        (110, 11_000)
    ]


def test_level_shift_ties_resolve_to_earliest_date(spark):
    entries_by_station = {
        1: [0] * 14 + [9] + [0] * 14,
        2: [1] * 14 + [3] * 14,
        3: [1] * 14 + [3] * 13,
    }
    shifts_df = trends.detect_level_shifts(
        create_station_days_df(
            spark,
            {
                station_id: dict(enumerate(entries))
                for station_id, entries in entries_by_station.items()
            },
        )
    )
    assert collect_sorted_rows(shifts_df) == [
        (1, day(14), 14, 15, 0.0, 0.6),
        (2, day(14), 14, 14, 1.0, 3.0),
    ]


def test_anomalous_day_requires_five_samples_and_over_five_deviations(spark):
    entries_by_station = {
        1: [9, 9, 10, 11, 16],
        2: [9, 9, 10, 11, 15],
        3: [9, 10, 11, 999],
    }
    daily_df = create_station_days_df(
        spark,
        {
            station_id: dict(zip(range(0, 35, 7), entries))
            for station_id, entries in entries_by_station.items()
        },
    )
    assert collect_sorted_rows(trends.find_anomalous_days(daily_df)) == [
        (1, day(28), 16, 10.0, 1.0, 6.0)
    ]


def test_rolling_means_use_trailing_7_and_28_day_windows(spark):
    daily_df = create_station_days_df(
        spark, {1: {0: 1000, 1: 300, 21: 50, 22: 20, 28: 10}}
    )
    assert collect_sorted_rows(trends.compute_rolling_metrics(daily_df))[-1] == (
        1,
        day(28),
        10,
        15.0,
        95.0,
        1380,
        50,
        0.2,
    )


def test_midnight_interpolation_skips_outliers_and_gaps_over_one_day(spark):
    series_by_device = {
        "a day": f"@0 {DAY - 6 * HOUR}:0/0 {2 * DAY - 6 * HOUR}:6999/400",
        "a second more": f"@0 {DAY - 6 * HOUR}:0/0 {2 * DAY - 6 * HOUR + 1}:8/8",
        "exactly then": f"@0 {DAY}:7/8",
        "outlier": f"@0 {DAY - 1}:0/0 {DAY + 1}:7000/0",
    }
    estimates_df = resampling.interpolate_midnight_counters(
        create_readings_df(spark, series_by_device)
    )
    assert collect_sorted_rows(
        estimates_df, "scp", "entry_estimate", "exit_estimate"
    ) == [
        ("a day", 1749.75, 100),
        ("exactly then", 7, 8),
    ]


def test_hourly_resampling_uses_audit_interval_for_gaps_over_one_day(spark):
    counts_df = create_counts_df(
        spark,
        [(0, 4 * HOUR, 4, 0), (0, 28 * HOUR, 48, 0), (0, 52 * HOUR + 1, 14_400, 0)],
    )
    hourly_rows = collect_sorted_rows(
        resampling.resample_counts_hourly(counts_df, create_devices_df(spark, 1)),
        "hour_start",
        "entries",
    )
    expected = (
        dict.fromkeys(range(4), 1)
        | dict.fromkeys(range(4, 28), 2)
        | dict.fromkeys(range(48, 52), 3600)
    )
    assert {start // HOUR: entries for start, entries in hourly_rows} == pytest.approx(
        expected | {48: 3599, 52: 1}
    )


def test_cleaning_audit_reports_repairs_at_outlier_limit(spark):
    readings_df = create_readings_df(
        spark, {"00": "@0 1:0/0 2:7000/0 3:21000/0 4:41999/0 5:48998/0"}
    )
    assert collect_sorted_rows(
        cleaning_audit.audit_outlier_repairs(readings_df), "ts", "entries", "outcome"
    ) == [
        (2, None, "no_partner"),
        (3, 7000, "still_huge"),
        (4, 6999, "repaired"),
    ]
    assert collect_sorted_rows(cleaning_audit.compute_cleaning_funnel(readings_df)) == [
        (file_date(0), 5, 0, 1, 0, 4, 1, 1, 1, 2)
    ]
    reconciled_rows = collect_sorted_rows(
        cleaning_audit.reconcile_counters(readings_df),
        "entry_advance",
        "entries",
        "balanced",
    )
    assert reconciled_rows == [(48_998, 13_998, False)]


def test_trip_distance_is_between_500_and_5000_metres_inclusive(spark):
    counts_df = create_counts_df(spark, [(i, 0, 10 + i, 1) for i in range(8)])
    trips_df = geography.estimate_trips(
        counts_df,
        create_devices_df(spark, 8),
        create_station_pairs(spark, 499, 500, 5000, 5001),
    )
    rounded = [
        (*pair, round(value, 6)) for *pair, value in collect_sorted_rows(trips_df)
    ]
    assert rounded == [
        (2, 3, 500, 12),
        (3, 2, 500, 13),
        (4, 5, 5000, 14),
        (5, 4, 5000, 15),
    ]


def test_complex_groups_stations_within_200_metres(spark):
    counts_df = create_counts_df(spark, [(i, 0, 10**i, 0) for i in range(4)])
    complexes_df = geography.find_station_complexes(
        counts_df, create_devices_df(spark, 4), create_station_pairs(spark, 200, 201)
    )
    assert collect_sorted_rows(complexes_df) == [
        (0, 0, 2, 11),
        (1, 0, 2, 11),
        (2, 2, 1, 100),
        (3, 3, 1, 1000),
    ]


def test_balancing_iteration_fits_rows_then_columns(spark):
    cell_schema = schema(
        row=BIGINT, column=BIGINT, weight=BIGINT, row_total=BIGINT, column_total=BIGINT
    )
    cells_df = create_small_df(
        spark, [(0, 0, 1, 8, 10), (0, 1, 3, 8, 3), (1, 0, 2, 6, 10)], cell_schema
    )
    initial_factors_df = create_small_df(
        spark, [(0, 1), (1, 1)], schema(column=BIGINT, column_factor=BIGINT)
    )
    row_factors_df, column_factors_df = balancing.fit_balancing_factors(
        cells_df, initial_factors_df, iterations=1
    )
    assert (
        collect_sorted_rows(row_factors_df),
        collect_sorted_rows(column_factors_df),
    ) == ([(0, 2), (1, 3)], [(0, 1.25), (1, 0.5)])


@pytest.mark.parametrize(("after_commit", "left_behind"), [(False, 1), (True, 11)])
def test_totals_merge_is_atomic_and_safe_to_retry(
    spark, tmp_path, monkeypatch, after_commit, left_behind
):
    devices_df = create_devices_df(spark, 1)
    totals_dir = str(tmp_path)
    original_commit = TableStore.commit
    late_counts_df = create_counts_df(spark, [(0, DAY - 1, 10, 0)], file_days=7)

    def failing_commit(store: TableStore) -> None:
        if after_commit:
            original_commit(store)
        raise OSError("power cut")

    totals.add_to_totals(
        create_counts_df(spark, [(0, 0, 1, 0)]), devices_df, totals_dir
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(TableStore, "commit", failing_commit)
        totals.add_to_totals(late_counts_df, devices_df, totals_dir)
    assert collect_sorted_rows(totals.read_totals(spark, totals_dir), "entries") == [
        (left_behind,)
    ]

    totals.add_to_totals(late_counts_df, devices_df, totals_dir)
    assert collect_sorted_rows(totals.read_totals(spark, totals_dir)) == [
        (0, day(0), 11, 0, 2, file_date(7))
    ]
