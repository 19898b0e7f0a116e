"""Test that sketches stay within their error bounds and sigma clipping is independent of the number of passes."""

import numpy as np
import pytest
from pyspark.sql.functions import unix_date

from gatetally.functions.clock import DAY
from gatetally.operators import ridership, thresholds
from gatetally.queries import catalog
from gatetally.queries.cleaning import approx_step_quantiles
from gatetally.queries.traffic import approx_active_devices
from gatetally.sources.tables import read_table
from tests.builders import create_readings_df
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_delta_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    readings_pdf = (
        run_sql(catalog.build_sql_definition("usable_readings"), data_dir)
        .to_pandas()
        .sort_values(["ts", "line_no"])
    )
    series_groups = readings_pdf.groupby(["ca", "unit", "scp", "file_date"])
    deltas_pdf = readings_pdf.assign(
        entry=series_groups.entry_counter.diff().abs(),
        exit=series_groups.exit_counter.diff().abs(),
    )
    station_groups = deltas_pdf.dropna(subset="entry").groupby(["ca", "unit"])

    rows = approx_step_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * station_groups.ngroups
    for row in rows:
        values = station_groups.get_group((row.ca, row.unit))[row.counter].to_numpy()
        quantile = row.percentile_no / 100
        assert row.step_count == len(values) and row.step_value in values
        assert np.sum(values < row.step_value) <= (quantile + 0.001) * len(values) + 1
        assert np.sum(values <= row.step_value) >= (quantile - 0.001) * len(values) - 1


def test_active_device_estimates_are_close_to_exact_counts(spark, data_dir):
    counts = (
        read_table(spark, data_dir, "turnstile_counts")
        .select("device_id", "ts", "entries", "exits")
        .collect()
    )
    active_rows = [
        (row.ts // DAY, row.device_id)
        for row in counts
        if row.device_id is not None and max(row[2:]) > 0
    ]
    rows = (
        approx_active_devices(spark, data_dir)
        .withColumn("day", unix_date("service_date"))
        .collect()
    )
    device_days = set(active_rows)
    assert sorted(row.day for row in rows) == sorted({day for day, _ in device_days})
    assert sum(row.active_rows for row in rows) == len(active_rows)
    for row in rows:
        for window_days in (1, 7, 28):
            exact_count = len(
                {
                    device_id
                    for day, device_id in device_days
                    if 0 <= row.day - day < window_days
                }
            )
            assert row[f"devices_{window_days}"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_active_device_estimates_are_accurate_and_ignore_duplicates_at_high_cardinality(
    spark,
):
    counts_df = spark.range(600_000).selectExpr(
        "id AS device_id", f"id % 3 * {DAY} AS ts", "1 AS entries", "0 AS exits"
    )
    estimates = collect_sorted_rows(
        ridership.estimate_active_devices(counts_df), "service_date", "devices_7"
    )
    assert [estimate for _, estimate in estimates] == pytest.approx(
        [200_000, 400_000, 600_000], rel=0.05
    )
    with_duplicates_df = counts_df.union(counts_df.limit(1000)).repartition(3)
    assert (
        collect_sorted_rows(
            ridership.estimate_active_devices(with_duplicates_df),
            "service_date",
            "devices_7",
        )
        == estimates
    )


def test_multi_pass_sigma_clipping_matches_sql(spark, awkward_dir):
    limits_df = thresholds.compute_sigma_clipped_limits(
        read_table(spark, awkward_dir, "readings"), steps_per_pass=2
    )
    assert_matches_sql(
        limits_df.toArrow(),
        catalog.build_sql_definition("device_thresholds"),
        awkward_dir,
    )


def test_sigma_clipping_keeps_large_constant_deltas_and_deltas_at_limit(spark):
    large_delta = 10**15 + 1
    # 81 deltas of 0 and 4 of 1 have mean 4/85 and standard deviation 18/85, so the limit is exactly 1.
    series = "@0 " + " ".join(f"{i}:{i * large_delta}/{min(i, 4)}" for i in range(86))
    limits_df = thresholds.compute_sigma_clipped_limits(
        create_readings_df(spark, {"00": series})
    )
    assert collect_sorted_rows(limits_df, "counter", "kept_steps", "threshold") == [
        ("entry", 85, large_delta),
        ("exit", 85, 1.0),
    ]


def test_delta_percentiles_are_exact_beyond_double_precision(spark):
    readings_df = create_readings_df(
        spark, {str(i): f"@0 1:0/0 2:{2**60 + i}/{i}" for i in range(1, 101)}
    )
    assert collect_sorted_rows(
        thresholds.estimate_delta_percentiles(readings_df),
        "counter",
        "percentile_no",
        "step_value",
    ) == [
        (counter, percentile, base + percentile)
        for counter, base in (("entry", 2**60), ("exit", 0))
        for percentile in (50, 90, 99)
    ]


def test_limit_sweep_repairs_deltas_beyond_int64_range(spark):
    readings_df = create_readings_df(
        spark,
        {"00": f"@0 1:{1 - 2**63}/0 2:{2**63 - 1}/1 3:{31 - 2**63}/2 4:{35 - 2**63}/3"},
    )
    assert collect_sorted_rows(thresholds.sweep_limits(readings_df, [10, 50])) == [
        ("entry", 10, 3, 2, 0, 2, 4),
        ("entry", 50, 3, 2, 1, 1, 34),
        ("exit", 10, 3, 0, 0, 0, 3),
        ("exit", 50, 3, 0, 0, 0, 3),
    ]
