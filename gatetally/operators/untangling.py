"""Separate interleaved counters and recover the traffic masked by their jumps.

A faulty device alternates between several registers. The standard repair subtracts one jump from the next, which
assigns two intervals of traffic to each interval and roughly doubles the count. This module separates the registers:

1. Each counter's weekly *rate* is estimated between the readings closest in value, so jumps do not inflate it.
2. A *move* is a delta that exceeds that rate or opposes the counter's direction. All other deltas are traffic.
3. A device's moves are split into overlapping fixed-size windows. In each, ``registers`` links the segments between
   moves by counter value, into any number of registers, and computes the traffic within the moves.
4. A move that no link spans is a reset or a permanent jump, and its traffic is unknown.

The readings are shuffled twice: to detect the moves, and to join the classified moves back.
Only the moves are sent to Python, and a device that alternates constantly is still spread over many tasks. When an
episode crosses a window boundary, its total can be off by the traffic of one or two intervals.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    nullifzero,
    percentile_approx,
    sequence,
    signum,
    sqrt,
    try_divide,
    try_subtract,
    when,
)

from gatetally.functions.clock import DAY, WEEK, period_index
from gatetally.functions.numbers import zero_if_null
from gatetally.operators import registers
from gatetally.operators.decumulation import (
    build_device_series,
    passes_cleaning,
    weekly_series,
    with_repairs,
    with_deltas,
)
from gatetally.operators.series import Series
from gatetally.operators.state import get_file_order_columns
from gatetally.rules import DEFAULT_RULES, CleaningRules, Counter
from gatetally.schemas import DEVICE_KEY
from gatetally.scratch import materialize
from gatetally.session import limit_codegen_method_size, get_parallelism
from gatetally.shipping import ship_package

# A counter's rate is this quantile of its per-interval traffic in a week, plus a small idle allowance.
# The peak quantile also covers a rush that occurs only once a day.
_RATE_QUANTILE = 0.8
_PEAK_QUANTILE = 0.95
_IDLE_RATE = 10

# Number of preceding readings to search for one from the same register when estimating the rate.
_RATE_READINGS = 6

# Alternation requires switching away, back and away again. A single spike has only two moves.
_MIN_ALTERNATION_MOVES = 3

_WINDOW_MOVES = 2048

# Per-counter metrics passed to ``registers`` for each move, in addition to the jump.
_COUNTER_METRICS = ("usual", "leeway", "direction", "in_backward_run")


def untangle(
    readings: DataFrame, surge: float = 3, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each usable reading with its ``register`` (0 for the main one) and traffic since the previous reading.

    ``source`` is 'step' for a regular delta and 'untangled' for a register switch. It is 'unknown', with null
    traffic, for a device's first reading, for jumps that are never reversed, such as resets, and where the traffic
    would reach a limit in ``rules``. Deltas of up to ``surge`` times a counter's rate are treated as traffic.
    """
    columns = [
        *_get_reading_key_columns(readings),
        *DEVICE_KEY,
        "ts",
        "register",
        "entries",
        "exits",
        "source",
    ]
    series = build_device_series(readings.drop("description"))
    return _apply_register_assignments(
        series, _classify_moves(series, surge, rules), rules
    ).select(columns)


def repair_overcount(
    readings: DataFrame, surge: float = 3, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compare standard cleaning totals with untangled totals for each device and file with alternating registers.

    Both are summed over the same intervals: those covered by standard cleaning whose true traffic is known.
    Moves are classified for all devices; only devices that can appear in the result are then cleaned both ways.
    """
    series = build_device_series(readings.drop("description"))
    moves = _classify_moves(series, surge, rules)
    series = series.only(_find_alternating_devices(moves))
    readings = series.frame().withColumn("description", lit(None).cast("string"))

    join_keys = [
        *_get_reading_key_columns(readings),
        "ts_before",
        *(counter.before for counter in rules.counters),
    ]
    count_columns = [counter.passages for counter in rules.counters]
    repaired = with_repairs(
        with_deltas(weekly_series(readings, rules=rules), rules), rules
    ).frame()
    repaired = repaired.where(~col("is_baseline")).select(
        *join_keys,
        *(
            when(passes_cleaning(rules), col(name))
            .otherwise(0)
            .alias(f"repaired_{name}")
            for name in count_columns
        ),
    )
    return (
        _apply_register_assignments(series, moves, rules)
        .where(col("source") != "unknown")
        .join(repaired, join_keys)
        .groupBy(*DEVICE_KEY, "file_date")
        .agg(
            count_if(col("episode_moves") >= _MIN_ALTERNATION_MOVES).alias("switches"),
            *(F.sum(name).alias(f"untangled_{name}") for name in count_columns),
            *(F.sum(f"repaired_{name}").alias(name) for name in count_columns),
        )
        .where(col("switches") >= _MIN_ALTERNATION_MOVES)
        .withColumns(
            {
                f"excess_{name}": col(name) - col(f"untangled_{name}")
                for name in count_columns
            }
        )
    )


def _find_alternating_devices(moves: DataFrame) -> DataFrame:
    """Return the devices that reach the minimum number of register switches in at least one file."""
    switches = moves.where(col("episode_moves") >= _MIN_ALTERNATION_MOVES).select(
        "address.*"
    )
    device_files = (
        switches.groupBy(*DEVICE_KEY, "file_date")
        .count()
        .where(col("count") >= _MIN_ALTERNATION_MOVES)
    )
    return device_files.select(*DEVICE_KEY).distinct()


def _get_reading_key_columns(readings: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a reading, even among readings from the same line."""
    return ["file_date", *get_file_order_columns(readings)]


def _classify_moves(series: Series, surge: float, rules: CleaningRules) -> DataFrame:
    """Return the materialized output of ``_assign_registers``, keyed by each reading's ``address`` in the series."""
    moves = _extract_moves(
        _with_expected_traffic(series, surge, rules), surge, rules
    ).select(
        *series.keys,
        *series.order,
        "address",
        "ts_before",
        "is_step",
        *(
            _metric_column(counter, metric)
            for counter in rules.counters
            for metric in ("counter", "before", *_COUNTER_METRICS)
        ),
    )
    with limit_codegen_method_size(moves.sparkSession):
        return materialize(
            _assign_registers(series.regroup(moves, series.keys, series.order), rules)
        )


def _apply_register_assignments(
    series: Series, moves: DataFrame, rules: CleaningRules
) -> DataFrame:
    annotated = with_deltas(series.joined(moves, "address"), rules)

    def get_flow(counter: Counter) -> Column:
        # ``is_step`` is non-null only for moves. All other readings are steps.
        return when(~col("is_step"), _metric_column(counter, "flow")).otherwise(
            col(counter.step)
        )

    is_known = coalesce(
        _all_counters(rules, lambda counter: get_flow(counter) < counter.limit),
        lit(False),
    )
    traffic = {
        counter.passages: when(is_known, get_flow(counter))
        for counter in rules.counters
    }
    source = (
        when(~is_known, "unknown")
        .when(col("register").isNotNull(), "untangled")
        .otherwise("step")
    )
    filled = annotated.latest_before({"stayed_on": col("register")}).frame()
    return filled.withColumns(
        {
            **traffic,
            "source": source,
            "register": coalesce("register", "stayed_on", lit(0)),
        }
    )


def _with_expected_traffic(
    series: Series, surge: float, rules: CleaningRules
) -> DataFrame:
    """Add each counter's weekly ``direction``, and the ``usual`` and ``plausible`` traffic for each interval.

    ``leeway``, the tolerance around the usual traffic, grows slowly with time, so a long gap cannot match every value.
    """
    intervals = zero_if_null(try_divide("elapsed", "usual_interval"))
    quantile_levels = {"median": 0.5, "pace": _RATE_QUANTILE, "peak": _PEAK_QUANTILE}
    lags = range(1, _RATE_READINGS + 1)

    def compute_deltas(counter: Counter) -> dict[str, Column]:
        """Return the delta since each recent reading, and the deltas of the previous and next intervals."""
        total = col(counter.total)
        recent = _metric_column(counter, "recent")
        return {
            **{
                f"change_{lag}": _difference(total, get(recent, lag - 1))
                for lag in lags
            },
            "earlier_change": _difference(col(counter.before), get(recent, 1)),
            "later_change": _difference(col(counter.after), total),
        }

    def compute_min_abs_delta(counter: Counter) -> Column:
        return least(*(F.abs(_metric_column(counter, f"change_{lag}")) for lag in lags))

    def estimate_traffic(counter: Counter) -> Column:
        """Return the delta per interval since the recent reading closest in value."""
        deltas_by_lag = {lag: _metric_column(counter, f"change_{lag}") for lag in lags}
        rates = (
            when(F.abs(delta) == _metric_column(counter, "nearest"), delta / lag)
            for lag, delta in deltas_by_lag.items()
        )
        return when(_metric_column(counter, "nearest") < counter.limit, least(*rates))

    def build_weekly_aggregates(counter: Counter) -> dict[str, Column]:
        """Aggregate weekly traffic. Quantiles exclude zero-traffic intervals so idle days do not pull them to zero."""
        return {
            "quantiles": percentile_approx(
                F.abs(nullifzero(_metric_column(counter, "traffic"))),
                list(quantile_levels.values()),
            ),
            "lean": F.sum(signum(_metric_column(counter, "traffic"))),
        }

    def extract_weekly_metrics(counter: Counter) -> dict[str, Column]:
        quantiles = {
            name: zero_if_null(get(_metric_column(counter, "quantiles"), i))
            for i, name in enumerate(quantile_levels)
        }
        return {
            **quantiles,
            "direction": when(_metric_column(counter, "lean") < 0, -1).otherwise(1),
        }

    def compute_surge_rate(counter: Counter) -> Column:
        return least(
            surge * (_metric_column(counter, "pace") + _IDLE_RATE),
            lit(counter.limit - 1),
        )

    def compute_tolerance(counter: Counter) -> Column:
        peak_limit = least(
            2 * _metric_column(counter, "peak"),
            surge * compute_surge_rate(counter),
            lit(counter.limit - 1),
        )
        return greatest(compute_surge_rate(counter), peak_limit) * least(
            sqrt(greatest(intervals, lit(1.0))), lit(surge)
        )

    median_interval = percentile_approx(nullifzero("elapsed"), 0.5)
    # Weeks start on Saturday to match the weekly files.
    weeks = series.in_stretches("week", period_index(col("ts") - 2 * DAY, WEEK))
    return (
        with_deltas(weeks.spread(), rules)
        .following({counter.after: col(counter.total) for counter in rules.counters})
        .recent(
            _metric_columns(rules, "recent", lambda counter: col(counter.total)),
            _RATE_READINGS,
        )
        .with_columns(
            {
                "elapsed": _difference(col("ts"), col("ts_before")),
                **_several(rules, compute_deltas),
            }
        )
        .with_columns(_metric_columns(rules, "nearest", compute_min_abs_delta))
        .with_columns(_metric_columns(rules, "traffic", estimate_traffic))
        .with_stretch_aggregates(
            {
                "usual_interval": median_interval,
                **_several(rules, build_weekly_aggregates),
            }
        )
        .with_columns({"address": series.address()})
        .frame()
        .withColumns(_several(rules, extract_weekly_metrics))
        .withColumns(
            _metric_columns(
                rules,
                "usual",
                lambda counter: _metric_column(counter, "median") * intervals,
            )
        )
        .withColumns(
            _metric_columns(
                rules,
                "plausible",
                lambda counter: compute_surge_rate(counter)
                * greatest(intervals, lit(1.0)),
            )
        )
        .withColumns(_metric_columns(rules, "leeway", compute_tolerance))
    )


def _extract_moves(
    readings: DataFrame, surge: float, rules: CleaningRules
) -> DataFrame:
    """Return readings with a move on either counter. ``is_step`` flags moves that count as traffic unless reversed."""

    def get_forward_delta(counter: Counter) -> Column:
        return _metric_column(counter, "change_1") * _metric_column(
            counter, "direction"
        )

    def get_adjacent_deltas(counter: Counter) -> list[Column]:
        return [
            zero_if_null(_metric_column(counter, name))
            * _metric_column(counter, "direction")
            for name in ("earlier_change", "later_change")
        ]

    def is_move(counter: Counter) -> Column:
        # Even a plausible delta may cancel out an adjacent backward jump.
        may_cancel = reduce(
            or_,
            (
                delta.between(-get_forward_delta(counter), -1)
                for delta in get_adjacent_deltas(counter)
            ),
        )
        return (
            ~get_forward_delta(counter).between(0, _metric_column(counter, "plausible"))
            | may_cancel
        )

    def is_in_backward_run(counter: Counter) -> Column:
        return reduce(
            or_,
            (
                delta.between(-_metric_column(counter, "plausible"), -1)
                for delta in get_adjacent_deltas(counter)
            ),
        )

    def is_traffic(counter: Counter) -> Column:
        burst_limit = least(
            surge**2 * _metric_column(counter, "plausible"), lit(counter.limit)
        )
        max_delta = when(
            (get_forward_delta(counter) > 0) | is_in_backward_run(counter), burst_limit
        ).otherwise(0)
        return col(counter.step) <= greatest(
            max_delta, _metric_column(counter, "plausible")
        )

    backward_run_flags = _metric_columns(rules, "in_backward_run", is_in_backward_run)
    return readings.where(_any_counter(rules, is_move)).withColumns(
        {"is_step": _all_counters(rules, is_traffic), **backward_run_flags}
    )


def _assign_registers(moves: Series, rules: CleaningRules) -> DataFrame:
    """Return each move with its ``flow`` in an episode and, for switches, its ``register`` and ``episode_moves``."""
    spark = moves.rows.sparkSession
    ship_package(spark)
    first_window, last_window = (
        floor((col("move_no") + sign * 2 * registers.MAX_LINK_MOVES) / _WINDOW_MOVES)
        for sign in (-1, 1)
    )
    windows = moves.numbered("move_no").frame()
    windows = windows.withColumn(
        "window", explode(sequence(greatest(first_window, lit(0)), last_window))
    )
    windows = windows.withColumn(
        "is_own", col("window") == floor(col("move_no") / _WINDOW_MOVES)
    )
    flow_fields = ", ".join(f"{counter.name}_flow long" for counter in rules.counters)
    schema = f"{windows.select('address').schema.toDDL()}, is_step boolean, register int, episode_moves int, {flow_fields}"
    # Moves are few but expensive to process, so fix the partition count to stop AQE from coalescing by size.
    groups = windows.repartition(get_parallelism(spark), *DEVICE_KEY, "window").groupBy(
        *DEVICE_KEY, "window"
    )
    return groups.applyInArrow(
        lambda window: _assign_window_registers(window, rules), schema
    )


def _assign_window_registers(window: pa.Table, rules: CleaningRules) -> pa.Table:
    window = window.sort_by("move_no")

    def stack_metric(metric: str) -> np.ndarray:
        return np.column_stack(
            [
                window[f"{counter.name}_{metric}"].to_numpy()
                for counter in rules.counters
            ]
        )

    timestamps, is_step = (window[name].to_numpy() for name in ("ts", "is_step"))
    metrics = {name: stack_metric(name) for name in _COUNTER_METRICS}
    jumps = stack_metric("counter") - stack_metric("before")
    moves = registers.Moves(jumps, days=timestamps / DAY, is_step=is_step, **metrics)
    is_duplicate_ts = timestamps == window["ts_before"].to_numpy()
    is_step = is_step.copy()
    flows, (register, episode_moves) = np.full(jumps.shape, np.nan), np.zeros(
        (2, len(window)), np.int32
    )
    for episode in registers.find_episodes(moves):
        is_step[episode.moves], flows[episode.moves] = False, episode.traffic
        switches = np.diff(episode.registers) != 0
        # Two readings with the same timestamp but different values are a conflict, not a second register.
        if (
            switches.sum() >= _MIN_ALTERNATION_MOVES
            or not is_duplicate_ts[episode.moves].any()
        ):
            register[episode.moves], episode_moves[episode.moves] = (
                episode.registers[1:],
                switches * switches.sum(),
            )

    columns = {"address": window["address"], "is_step": is_step}
    for name, values in (("register", register), ("episode_moves", episode_moves)):
        columns[name] = pa.array(values, mask=episode_moves == 0)
    for counter, values in zip(rules.counters, flows.T):
        columns[f"{counter.name}_flow"] = pa.array(
            values.clip(max=counter.limit), pa.int64(), from_pandas=True
        )
    return pa.table(columns).filter(window["is_own"])


def _difference(later: Column, earlier: Column) -> Column:
    """Subtract two bigints and return a double that is exact for small differences and safe from 64-bit overflow."""
    return coalesce(
        try_subtract(later, earlier).cast("double"), later.cast("double") - earlier
    )


def _metric_column(counter: Counter, metric: str) -> Column:
    return col(f"{counter.name}_{metric}")


def _metric_columns(
    rules: CleaningRules, metric: str, value: Callable[[Counter], Column]
) -> dict[str, Column]:
    """Build one column per counter, using the names that ``_metric_column`` expects."""
    return {f"{counter.name}_{metric}": value(counter) for counter in rules.counters}


def _several(
    rules: CleaningRules, build_metrics: Callable[[Counter], dict[str, Column]]
) -> dict[str, Column]:
    """Build multiple metric columns per counter, named as in ``_metric_columns``."""
    return {
        f"{counter.name}_{name}": value
        for counter in rules.counters
        for name, value in build_metrics(counter).items()
    }


def _all_counters(
    rules: CleaningRules, predicate: Callable[[Counter], Column]
) -> Column:
    return reduce(and_, map(predicate, rules.counters))


def _any_counter(
    rules: CleaningRules, predicate: Callable[[Counter], Column]
) -> Column:
    return reduce(or_, map(predicate, rules.counters))
