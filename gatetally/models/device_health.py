"""Assess weekly device health from readings, by supervised fault classification or unsupervised anomaly scoring."""

from collections.abc import Callable
from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    lit,
    log,
    log2,
    posexplode,
    when,
)

from gatetally.functions.clock import HOUR
from gatetally.functions.numbers import alias_columns, zero_if_null
from gatetally.models.training import repartition_deterministically
from gatetally.operators import counter_faults
from gatetally.operators.decumulation import build_file_series, has_outlier
from gatetally.rules import DEFAULT_RULES, CleaningRules, Counter
from gatetally.schemas import DEVICE_KEY
from gatetally.scratch import materialize

NO_ISSUE = "none"
SYMPTOMS = (
    "small_falls",
    "jumps_up",
    "jumps_down",
    "collapses",
    "zigzags",
    "idle_hours",
)

_DEVICE_WEEK_KEY = [*DEVICE_KEY, "file_date"]
_MAX_ISSUE_TYPES = 1_000


def count_weekly_symptoms(
    readings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``reading_count`` and a count for each of the ``SYMPTOMS``, per device and file."""
    entry, exit_ = rules.counters

    def on_either_counter(predicate: Callable[[Counter], Column]) -> Column:
        return predicate(entry) | predicate(exit_)

    is_decrease = on_either_counter(counter_faults.falls)
    is_outlier = has_outlier(rules)
    elapsed = col("ts") - col("ts_before")
    # Counters are often unchanged between readings seconds apart, so only longer intervals count as idle.
    idle_time = when(counter_faults.is_unchanged() & (elapsed >= HOUR), elapsed)
    symptoms = {
        "small_falls": count_if(is_decrease & ~is_outlier),
        "jumps_up": count_if(is_outlier & ~is_decrease),
        "jumps_down": count_if(is_outlier & is_decrease),
        "collapses": count_if(on_either_counter(_is_counter_collapse)),
        "zigzags": count_if(on_either_counter(counter_faults.zigzags)),
        "idle_hours": floor(zero_if_null(F.sum(idle_time)) / HOUR),
    }
    df = counter_faults.with_adjacent_readings(
        build_file_series(readings), rules
    ).frame()
    return df.groupBy(_DEVICE_WEEK_KEY).agg(
        count("*").alias("reading_count"), *alias_columns(symptoms)
    )


def _is_counter_collapse(counter: Counter) -> Column:
    """Return whether the counter lost at least half its value. This also detects resets of small counters."""
    return counter_faults.falls(counter) & col(counter.total).between(
        0, col(counter.step)
    )


def get_consensus_labels(labels: DataFrame) -> DataFrame:
    """Return the ``reviewed_issue`` for each device and file whose labels agree."""
    return (
        labels.dropna()
        .groupBy(_DEVICE_WEEK_KEY)
        .agg(
            F.min("issue").alias("reviewed_issue"), F.max("issue").alias("other_issue")
        )
        .where(col("reviewed_issue") == col("other_issue"))
        .drop("other_issue")
    )


def classify_issues(
    readings: DataFrame,
    labels: DataFrame,
    cutoff_date: date,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each device's issue in files from ``cutoff_date`` on, with a random forest trained on earlier labels."""
    weeks = materialize(
        count_weekly_symptoms(readings, rules).join(
            get_consensus_labels(labels), _DEVICE_WEEK_KEY, "left"
        )
    )
    weeks = VectorAssembler(inputCols=list(SYMPTOMS), outputCol="features").transform(
        weeks
    )
    is_new = col("file_date") >= lit(cutoff_date)
    training = weeks.where(~is_new & col("reviewed_issue").isNotNull())
    new_weeks = weeks.where(is_new)

    class_counts = dict(
        sorted(training.groupBy("reviewed_issue").count().take(_MAX_ISSUE_TYPES + 1))
    )
    if len(class_counts) > _MAX_ISSUE_TYPES:
        raise ValueError(
            f"the verdicts name more than {_MAX_ISSUE_TYPES} kinds of fault; are they free text?"
        )
    issues = list(class_counts) or [NO_ISSUE]
    if len(issues) == 1:
        new_weeks = new_weeks.withColumn("prediction", lit(0))
    else:
        training = StringIndexerModel.from_labels(
            issues, "reviewed_issue", "label"
        ).transform(training)
        classifier = RandomForestClassifier(
            numTrees=30, maxDepth=6, minInstancesPerNode=2, seed=0
        )
        new_weeks = classifier.fit(
            repartition_deterministically(
                training, _DEVICE_WEEK_KEY, sum(class_counts.values())
            )
        ).transform(new_weeks)
    predicted = get(lit(issues), col("prediction").cast("int"))
    return new_weeks.select(
        *_DEVICE_WEEK_KEY, predicted.alias("predicted_issue"), "reviewed_issue"
    )


def score_weekly_anomalies(
    readings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Score each device and file by how rare its symptoms are across all devices (based on Li et al., 2022).

    Each symptom adds the negative log of its empirical tail probability: the fraction of device-weeks with at least
    the same severity. A week without symptoms therefore scores 0. Severity is bucketed on a log2 scale, so the
    broadcast lookup table has at most 64 rows per symptom.
    """
    weeks = materialize(count_weekly_symptoms(readings, rules))
    severities = array(*(floor(log2(col(name) + 1.5)) for name in SYMPTOMS))
    observed = weeks.select(
        *_DEVICE_WEEK_KEY,
        "reading_count",
        posexplode(severities).alias("symptom", "strength"),
    )
    by_symptom = Window.partitionBy("symptom")
    surprisal = log(
        F.sum("count").over(by_symptom)
        / F.sum("count").over(by_symptom.orderBy(desc("strength")))
    )
    lookup = (
        observed.groupBy("symptom", "strength")
        .count()
        .withColumn("surprise", surprisal.cast("decimal(18, 12)"))
    )
    return (
        observed.join(broadcast(lookup), ["symptom", "strength"])
        .groupBy(*_DEVICE_WEEK_KEY, "reading_count")
        .agg(F.sum("surprise").cast("double").alias("anomaly_score"))
    )


def with_consensus_labels(weeks: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join ``reviewed_issue`` on device and file; it is null where labels are missing or conflict."""
    return weeks.join(get_consensus_labels(labels), _DEVICE_WEEK_KEY, "left")
