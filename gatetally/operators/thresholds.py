"""Statistics for tuning outlier limits: a sweep of candidate limits, delta percentiles and per-device limits."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    get,
    greatest,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
)

from gatetally.functions.numbers import sum_columns
from gatetally.operators import decumulation
from gatetally.operators.decumulation import has_delta, unpivot_counters, with_deltas
from gatetally.operators.series import Series
from gatetally.rules import DEFAULT_RULES, CleaningRules
from gatetally.schemas import DEVICE_KEY, STATION_KEY
from gatetally.scratch import materialize, replace_materialized

CANDIDATE_LIMITS = range(1000, 20_001, 1000)
PERCENTILES = (50, 90, 99)
CLIP_DEVIATIONS = 4.5

# The percentile sketch has a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

# Number of a counter's largest deltas held in memory during one clipping pass.
_DELTAS_PER_PASS = 1000

# Sketches store doubles, which represent integers exactly only up to this value.
_MAX_EXACT_SKETCH_VALUE = 2**53

_COUNTER_KEY = (*DEVICE_KEY, "counter")


def sweep_limits(
    readings: DataFrame,
    candidates: Sequence[int] = CANDIDATE_LIMITS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Report what each candidate limit would repair, drop and keep, evaluating each counter independently.

    Only rows at or above the smallest candidate are evaluated per candidate. The rest contribute the same
    under every limit, so they are aggregated once.
    """
    series = with_deltas(
        decumulation.weekly_series(readings, rules=rules), rules
    ).where(has_delta())
    exact_deltas = (
        decumulation.outlier_delta(counter, min(candidates)).alias(
            f"{counter.name}_exact"
        )
        for counter in rules.counters
    )
    is_large = greatest("entry_step", "exit_step") >= min(candidates)
    # Scan the readings once: each large-delta row forms its own group, and all other rows share the null group.
    deltas = materialize(
        series.frame()
        .groupBy(
            when(is_large, struct(*series.keys, *series.order, *exact_deltas)).alias(
                "large"
            )
        )
        .agg(F.count("*").alias("step_count"), *sum_columns("entry_step", "exit_step"))
    )
    large_deltas = deltas.dropna(subset="large").select(
        "large.*", "entry_step", "exit_step"
    )
    small_delta_stats = _sweep_small_deltas(
        deltas.where(col("large").isNull()), candidates, rules
    )
    large_delta_stats = _sweep_large_deltas(
        series.regroup(large_deltas, series.keys, series.order), candidates, rules
    )
    return (
        large_delta_stats.unionByName(small_delta_stats, allowMissingColumns=True)
        .groupBy("counter", "threshold")
        .agg(
            *sum_columns("step_count", "outliers", "repaired", "dropped", "kept_total")
        )
        .fillna(0)
    )


def _sweep_small_deltas(
    deltas: DataFrame, candidates: Sequence[int], rules: CleaningRules
) -> DataFrame:
    """Return one row of totals per counter and candidate limit, even if there are no deltas."""
    return (
        deltas.agg(*sum_columns("step_count", "entry_step", "exit_step"))
        .select(
            "step_count",
            unpivot_counters(rules, lambda counter: {"kept_total": col(counter.step)}),
        )
        .withColumn("threshold", explode(lit(list(candidates))))
    )


def _sweep_large_deltas(
    deltas: Series, candidates: Sequence[int], rules: CleaningRules
) -> DataFrame:
    """Summarise delta repairs per candidate limit. A single window tracks the previous outlier for every limit."""
    outlier_columns = {
        f"{counter.name}_partner_{limit}": when(
            col(counter.step) >= limit, col(f"{counter.name}_exact")
        )
        for counter in rules.counters
        for limit in candidates
    }
    unpivoted_counters = unpivot_counters(
        rules,
        lambda counter: {
            "step": col(counter.step),
            "exact": col(f"{counter.name}_exact"),
            "partners": array(
                *(f"{counter.name}_partner_{limit}" for limit in candidates)
            ),
        },
    )
    delta = col("step")
    threshold = col("threshold")
    repaired_delta = decumulation.repair_delta(
        delta, threshold, col("exact"), get("partners", "candidate_no")
    )
    return (
        deltas.latest_before(outlier_columns)
        .frame()
        .select(unpivoted_counters)
        .select(
            "*", posexplode(lit(list(candidates))).alias("candidate_no", "threshold")
        )
        .groupBy("counter", "threshold")
        .agg(
            F.count("*").alias("step_count"),
            count_if(delta >= threshold).alias("outliers"),
            count_if((delta >= threshold) & (repaired_delta < threshold)).alias(
                "repaired"
            ),
            F.sum(when(repaired_delta < threshold, repaired_delta)).alias("kept_total"),
        )
        .withColumn("dropped", col("outliers") - col("repaired"))
    )


def estimate_delta_percentiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each station's raw within-file deltas using fixed-size sketches.

    Falls back to exact ranking for the rare station with a percentile too large for a sketch to represent exactly.
    """
    deltas = (
        with_deltas(decumulation.build_file_series(readings)).frame().where(has_delta())
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    percentile_aggs = (
        percentile_approx(counter.step, quantiles, _PERCENTILE_ACCURACY).alias(
            counter.step
        )
        for counter in DEFAULT_RULES.counters
    )
    estimates = materialize(
        deltas.groupBy(*STATION_KEY)
        .agg(F.count("*").alias("step_count"), *percentile_aggs)
        .select(
            *STATION_KEY,
            "step_count",
            unpivot_counters(
                DEFAULT_RULES, lambda counter: {"steps": col(counter.step)}
            ),
        )
    )
    is_imprecise = array_max("steps") >= _MAX_EXACT_SKETCH_VALUE
    if not (imprecise := estimates.where(is_imprecise)).isEmpty():
        estimates = estimates.where(~is_imprecise).unionByName(
            _compute_exact_percentiles(deltas, imprecise.drop("steps"), quantiles)
        )
    percentile_values = explode(map_from_arrays(lit(list(percentiles)), "steps")).alias(
        "percentile_no", "step_value"
    )
    return estimates.select("*", percentile_values).select(
        *STATION_KEY, "counter", "percentile_no", "step_count", "step_value"
    )


def _compute_exact_percentiles(
    deltas: DataFrame, target_groups: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Compute exact nearest-rank delta percentiles for the stations and counters in ``target_groups``."""
    key = [*STATION_KEY, "counter"]
    histogram = materialize(
        deltas.select(
            *STATION_KEY,
            unpivot_counters(
                DEFAULT_RULES, lambda counter: {"step": col(counter.step)}
            ),
        )
        .groupBy(*key, "step")
        .count()
        .join(target_groups, key)
    )
    ranked = (
        Series.of(histogram, key, ["step"]).running_sum({"rank": col("count")}).frame()
    )
    percentile_aggs = (
        F.min(when(col("rank") >= quantile * col("step_count"), col("step")))
        for quantile in quantiles
    )
    return ranked.groupBy(*key, "step_count").agg(
        array(*percentile_aggs).alias("steps")
    )


def compute_sigma_clipped_limits(
    readings: DataFrame,
    num_stddevs: float = CLIP_DEVIATIONS,
    steps_per_pass: int = _DELTAS_PER_PASS,
) -> DataFrame:
    """Compute a limit per device and counter by clipping deltas above mean + ``num_stddevs`` sigma to convergence.

    The retained deltas are always those up to some cutoff, so running sums over the distinct deltas give every
    limit that clipping can reach. These are traversed from the largest delta down, so the readings are scanned
    once regardless of the number of rounds. Each pass processes at most ``steps_per_pass`` values per counter; the
    rare counter that has not converged by then continues in another pass.
    """
    series = decumulation.build_device_series(readings)
    histogram = (
        with_deltas(series.spread())
        .frame()
        .where(has_delta())
        .select(
            *DEVICE_KEY,
            unpivot_counters(
                DEFAULT_RULES, lambda counter: {"step": col(counter.step)}
            ),
        )
        .groupBy(*_COUNTER_KEY, "step")
        .count()
    )
    histogram_series = series.regroup(histogram, _COUNTER_KEY, ["step"])
    if series.sliced:
        # Repartition only if the histogram was materialized. Otherwise it keeps its existing partitioning.
        histogram_series = histogram_series.spread()
    remaining = _compute_cumulative_limits(histogram_series, num_stddevs).withColumns(
        {"step_count": col("kept_steps"), "clips": lit(0)}
    )
    converged_dfs = []
    while True:
        clipped = materialize(_run_clipping_pass(remaining, steps_per_pass))
        has_converged = col("largest_kept") <= col("threshold")
        converged_dfs.append(clipped.where(has_converged))
        unconverged = clipped.where(~has_converged).select(
            *_COUNTER_KEY,
            "step_count",
            (col("clips") + 1).alias("clips"),
            col("threshold").alias("ceiling"),
        )
        if unconverged.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs).withColumnRenamed(
                "clips", "rounds"
            )
        pending_limits = remaining.drop("step_count", "clips").join(
            unconverged, list(_COUNTER_KEY)
        )
        remaining = replace_materialized(
            remaining,
            pending_limits.where(col("step") <= col("ceiling")).drop("ceiling"),
        )


def _compute_cumulative_limits(histogram: Series, num_stddevs: float) -> DataFrame:
    """For each distinct delta, compute the count and sigma limit of all deltas less than or equal to it."""
    # Subtract the minimum delta to avoid precision loss in the variance when deltas are large but similar.
    with_minimum = histogram.first({"smallest": col("step")})
    count = col("count")
    shifted_delta = (col("step") - col("smallest")).cast("double")
    terms = {
        "kept_steps": count,
        "total": count * shifted_delta,
        "squares": count * shifted_delta * shifted_delta,
    }
    running_count, total, sum_squares = (col(name) for name in terms)
    scaled_stddev = sqrt(
        greatest(running_count * sum_squares - total * total, lit(0.0))
    )
    threshold = col("smallest") + (total + num_stddevs * scaled_stddev) / running_count
    return (
        with_minimum.running_sum(terms)
        .frame()
        .select(*_COUNTER_KEY, "step", running_count, threshold.alias("threshold"))
    )


def _run_clipping_pass(limits: DataFrame, steps_per_pass: int) -> DataFrame:
    """Run sigma clipping over each counter's ``steps_per_pass`` largest distinct deltas."""

    def clip(acc: Column, candidate: Column) -> Column:
        is_next_cutoff = (acc.step > acc.threshold) & (candidate.step <= acc.threshold)
        return when(
            is_next_cutoff, candidate.withField("clips", acc.clips + 1)
        ).otherwise(acc)

    rank = row_number().over(Window.partitionBy(*_COUNTER_KEY).orderBy(desc("step")))
    sorted_limits = sort_array(
        collect_list(struct("step", "kept_steps", "clips", "threshold")), asc=False
    )
    return (
        limits.withColumn("place", rank)
        .where(col("place") <= steps_per_pass)
        .groupBy(*_COUNTER_KEY)
        .agg(F.max("step_count").alias("step_count"), sorted_limits.alias("largest"))
        .withColumn("last", aggregate("largest", get("largest", 0), clip))
        .select(
            *_COUNTER_KEY,
            "step_count",
            "last.kept_steps",
            col("last.step").alias("largest_kept"),
            "last.clips",
            "last.threshold",
        )
    )
