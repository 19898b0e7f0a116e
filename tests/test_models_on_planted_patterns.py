"""Test that each model recovers a known pattern from a small synthetic dataset that includes edge-case rows."""

import random
from datetime import date
from itertools import accumulate

import pytest

from gatetally import schemas
from gatetally.functions.clock import AUDIT_INTERVAL, DAY
from gatetally.models import device_health, forecast, profiles
from gatetally.operators.ridership import aggregate_by_station_day
from gatetally.sources.tables import create_small_df
from tests.builders import file_date
from tests.compare import collect_sorted_rows

# Maps each fault type to a function that injects it into a week of counter deltas.
FAULTS = {
    "none": lambda deltas: deltas,
    "backwards": lambda deltas: [-delta for delta in deltas],
    "stuck": lambda deltas: deltas[:4] + [0] * 16,
    "reset": lambda deltas: [-1_000_000] + deltas,
    "jump": lambda deltas: deltas + [500_000, -499_990],
    "alternating": lambda deltas: [
        delta + 80_000 * (-1) ** i for i, delta in enumerate(deltas)
    ],
}
WEEKS = (file_date(0), file_date(7))
DEVICES = [
    (fault, f"{i:02d}") for fault in FAULTS for i in range(30 if fault == "none" else 8)
]


def create_counts_and_devices(spark, rows: list[tuple[int, int, int]]):
    """Create counts and devices (one per station) from ``(station_id, ts, entries)``, plus two orphan count rows."""
    rows = [*rows, (None, 0, 5000), (-1, DAY, 5000)]
    count_rows = [
        (i, device_id, ts, None, entries, 0, file_date(0))
        for i, (device_id, ts, entries) in enumerate(rows)
    ]
    device_rows = [(i, i, "00") for i in range(20)] + [(-1, None, "00")]
    return create_small_df(
        spark, count_rows, schemas.TURNSTILE_COUNTS
    ), create_small_df(spark, device_rows, schemas.DEVICES)


def test_forecast_captures_seasonality_and_level_shift_and_ignores_closure(spark):
    def get_baseline_entries(day: int) -> int:
        return 100 * (1 + day % 7)

    closure_rows = [
        (0, day * DAY, 0 if day == 40 else get_baseline_entries(day))
        for day in range(56)
        if day not in (3, 30, 50)
    ]
    level_shift_rows = [
        (1, day * DAY, get_baseline_entries(day) * (2 if day >= 28 else 1))
        for day in range(56)
    ]
    idle_rows = [(2, day * DAY, 0) for day in range(56)]
    short_history_rows = [(3, day * DAY, 9) for day in range(29, 56)]
    daily_df = aggregate_by_station_day(
        *create_counts_and_devices(
            spark, closure_rows + level_shift_rows + idle_rows + short_history_rows
        )
    )

    predictions = collect_sorted_rows(
        forecast.forecast_entries(daily_df, first_day=date(1970, 2, 12))
    )

    assert [(row[0], *row[2:]) for row in predictions] == [
        (
            station_id,
            factor * get_baseline_entries(day),
            (
                None
                if (station_id, day) == (0, 50)
                else factor * get_baseline_entries(day)
            ),
        )
        for station_id, factor in enumerate([1, 2, 0])
        for day in range(42, 56)
    ]


def test_clustering_recovers_daily_patterns_regardless_of_station_volume(spark):
    rng = random.Random(0)
    rows = [
        (
            station_id,
            block * AUDIT_INTERVAL,
            (station_id + 1)
            * rng.randint(*((90, 99) if block == station_id % 4 else (0, 9))),
        )
        for station_id in range(16)
        for block in range(6)
    ]
    clustered_df = profiles.cluster_profiles(
        profiles.build_station_profiles(
            *create_counts_and_devices(spark, [*rows, (16, 0, 0)])
        )
    )
    clusters = [
        cluster
        for _, cluster in collect_sorted_rows(clustered_df, "station_id", "cluster_no")
    ]
    assert sorted(clusters[:4]) == [0, 1, 2, 3]
    assert clusters == clusters[:4] * 4


@pytest.fixture(scope="module")
def faulty_readings(spark):
    """Create two weeks of readings per device, including duplicate and invalid rows. ``unit`` holds the fault type."""
    rng = random.Random(0)
    rows = []
    for fault, scp in DEVICES:
        for week in WEEKS:
            deltas = FAULTS[fault]([rng.randint(1, 900) for _ in range(20)])
            for i, total in enumerate(accumulate(deltas, initial=1_000_000)):
                rows.append(
                    ("A", fault, scp, i * AUDIT_INTERVAL, None, total, total, week)
                )
            rows += [rows[-1], ("A", fault, scp, None, None, 3, None, week)]
    return create_small_df(
        spark, [(*row, line_no) for line_no, row in enumerate(rows)], schemas.READINGS
    )


def test_classifies_all_injected_faults_in_unlabelled_week(spark, faulty_readings):
    label_rows = [("A", fault, scp, WEEKS[0], fault) for fault, scp in DEVICES]
    label_rows += [
        label_rows[0],
        ("A", "none", "01", WEEKS[0], "disputed"),
        ("A", "stuck", "00", WEEKS[0], None),
    ]
    label_rows += [
        (None, "none", "00", WEEKS[0], "stuck"),
        ("B", "unknown", "00", WEEKS[0], "haunted"),
    ]
    predictions_df = device_health.classify_issues(
        faulty_readings,
        create_small_df(spark, label_rows, schemas.ISSUE_LABELS),
        WEEKS[1],
    )
    assert collect_sorted_rows(
        predictions_df, "unit", "scp", "predicted_issue"
    ) == sorted((fault, scp, fault) for fault, scp in DEVICES)


def test_anomaly_score_is_positive_only_for_injected_faults(faulty_readings):
    scores = collect_sorted_rows(
        device_health.score_weekly_anomalies(faulty_readings), "unit", "anomaly_score"
    )
    assert len(scores) == len(DEVICES) * len(WEEKS)
    assert all((score > 0) == (fault != "none") for fault, score in scores)
