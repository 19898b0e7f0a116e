"""Evaluate models on held-out data and check for data leakage and dependence on row order."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gatetally.models import device_health, forecast, profiles
from gatetally.operators.ridership import aggregate_by_station_day
from gatetally.queries import faults, traffic
from gatetally.queries.faults import FIRST_UNSEEN_FILE
from gatetally.queries.traffic import FIRST_FORECAST_DAY
from gatetally.schemas import DEVICE_KEY
from gatetally.sources.tables import read_table, read_tables
from tests.compare import collect_sorted_rows

PREDICTION_COLUMNS = (*DEVICE_KEY, "file_date", "predicted_issue")


def test_forecast_beats_station_mean_baseline_without_leakage(spark, sample_dir):
    daily_df = aggregate_by_station_day(
        *read_tables(spark, sample_dir, "turnstile_counts", "devices")
    )
    train_df = daily_df.where(col("service_date") < FIRST_FORECAST_DAY)
    station_means = dict(train_df.groupBy("station_id").avg("entries").collect())
    rows = collect_sorted_rows(traffic.forecast_station_entries(spark, sample_dir))

    eval_rows = [
        (station_means[station_id], predicted, actual)
        for station_id, _, predicted, actual in rows
        if actual is not None
    ]
    baseline, predicted, actual = np.array(eval_rows).T
    assert np.abs(predicted - actual).sum() <= 0.75 * np.abs(baseline - actual).sum()
    train_only_predictions = collect_sorted_rows(
        forecast.forecast_entries(train_df, FIRST_FORECAST_DAY)
    )
    assert [row[:3] for row in train_only_predictions] == [row[:3] for row in rows]


def test_forecast_is_complete_and_finite_on_edge_case_counts(spark, awkward_dir):
    rows = traffic.forecast_station_entries(spark, awkward_dir).collect()
    assert len(rows) == 14 * len({row.station_id for row in rows}) > 0
    assert all(0 <= row.predicted_entries < math.inf for row in rows)


def test_clusters_are_compact_and_independent_of_row_order(spark, sample_dir):
    clustered_df = traffic.cluster_station_profiles(spark, sample_dir)
    _, shares, clusters, distances = map(
        np.array, zip(*collect_sorted_rows(clustered_df))
    )
    centroids = np.array(
        [shares[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert shares.sum(axis=1) == pytest.approx(1)
    assert distances == pytest.approx(
        np.linalg.norm(shares - centroids[clusters], axis=1)
    )
    assert np.sum(distances**2) <= 0.55 * np.sum((shares - shares.mean(axis=0)) ** 2)

    reclustered_df = profiles.cluster_profiles(
        clustered_df.select("station_id", "profile").repartition(3)
    )
    assert [row[2] for row in collect_sorted_rows(reclustered_df)] == list(clusters)


@pytest.mark.parametrize("station_count", [0, 1, 3])
def test_fewer_profiles_than_clusters(spark, station_count):
    identical_profiles_df = spark.range(station_count).select(
        col("id").alias("station_id"), lit([1 / 12] * 12).alias("profile")
    )
    rows = collect_sorted_rows(
        profiles.cluster_profiles(identical_profiles_df),
        "cluster_no",
        "centre_distance",
    )
    assert rows == [(0, pytest.approx(0))] * station_count


def test_fault_classifier_is_accurate_without_label_leakage(spark, sample_dir):
    predictions_df = faults.classify_device_issues(spark, sample_dir)
    labelled_rows = collect_sorted_rows(
        predictions_df.dropna(), "predicted_issue", "reviewed_issue"
    )
    assert np.mean([predicted == label for predicted, label in labelled_rows]) >= 0.75

    readings_df, labels_df = read_tables(spark, sample_dir, "readings", "issue_labels")
    train_labels_df = labels_df.where(col("file_date") < FIRST_UNSEEN_FILE)
    train_only_predictions_df = device_health.classify_issues(
        readings_df.repartition(3), train_labels_df, FIRST_UNSEEN_FILE
    )
    assert collect_sorted_rows(
        train_only_predictions_df, *PREDICTION_COLUMNS
    ) == collect_sorted_rows(predictions_df, *PREDICTION_COLUMNS)


@pytest.mark.parametrize(
    ("kept", "possible"),
    [
        ("false", {"none"}),
        ("issue = 'jump'", {"jump"}),
        ("true", {"none", "jump", "stuck"}),
    ],
)
def test_predictions_are_limited_to_training_labels(spark, awkward_dir, kept, possible):
    readings_df, labels_df = read_tables(spark, awkward_dir, "readings", "issue_labels")
    rows = device_health.classify_issues(
        readings_df, labels_df.where(kept), FIRST_UNSEEN_FILE
    ).collect()
    assert rows and {row.predicted_issue for row in rows} <= possible


def test_faulty_weeks_score_higher_than_healthy_weeks(spark, sample_dir):
    labelled_rows = collect_sorted_rows(
        faults.score_device_weeks(spark, sample_dir).dropna(),
        "reviewed_issue",
        "anomaly_score",
    )
    healthy_scores = np.array(
        [score for issue, score in labelled_rows if issue == "none"]
    )
    faulty_scores = np.array(
        [score for issue, score in labelled_rows if issue != "none"]
    )
    assert np.mean(np.sign(faulty_scores[:, None] - healthy_scores) / 2 + 0.5) >= 0.8


def test_anomaly_scores_are_finite_and_unaffected_by_slicing(
    spark, slicing_spark, awkward_dir
):
    unsliced_rows, sliced_rows = (
        collect_sorted_rows(
            device_health.score_weekly_anomalies(
                read_table(session, awkward_dir, "readings")
            )
        )
        for session in (spark, slicing_spark)
    )
    assert unsliced_rows == sliced_rows
    assert all(0 <= row[-1] < math.inf for row in unsliced_rows)
