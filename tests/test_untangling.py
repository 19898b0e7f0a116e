import random
from collections import Counter
from collections.abc import Container
from itertools import accumulate, groupby, product

import pytest
from pyspark.sql.functions import col, floor

from gatetally.functions.clock import DAY, HOUR
from gatetally.operators import untangling
from gatetally.operators.decumulation import decumulate, weekly_series
from gatetally.operators.registers import (
    NEW_REGISTER_COST,
    NO_LINK,
    find_min_cost_links,
)
from gatetally.operators.state import filter_valid_readings
from gatetally.operators.untangling import repair_overcount, untangle
from gatetally.queries.cleaning import untangle_interleaved_counters
from gatetally.sources.tables import read_table
from tests.builders import create_readings_df
from tests.compare import collect_sorted_rows, run_sql

# Ground-truth counts per interval: high traffic, with a zero at one even and one odd index.
TRAFFIC = [
    0 if i in (14, 21) else random.Random(i).randrange(50, 900) for i in range(40)
]
TOTALS = list(accumulate(TRAFFIC, initial=500_000))[1:]
ALTERNATING_REGISTERS = [int(10 < i < 30 and i % 2 == 1) for i in range(40)]


def text(entries: list[int], exits: list[int]) -> str:
    return " ".join(
        f"@{i // 20 * 7} {i}:{entry}/{exit_}"
        for i, (entry, exit_) in enumerate(zip(entries, exits))
    )


def apply_register_offset(offset: int, registers: list[int]) -> list[int]:
    return [total + offset * register for total, register in zip(TOTALS, registers)]


STICKY_REGISTERS = [
    int(i in (5, 6, 7, 11, 14, 15, 16, 17, 18, 19, 20)) for i in range(40)
]
DEVICES = {
    "above": (
        ALTERNATING_REGISTERS,
        text(
            apply_register_offset(80_000, ALTERNATING_REGISTERS),
            apply_register_offset(9_000, ALTERNATING_REGISTERS),
        ),
    ),
    "below, on one counter": (
        ALTERNATING_REGISTERS,
        text(apply_register_offset(-80_000, ALTERNATING_REGISTERS), TOTALS),
    ),
    "under the limits": (
        ALTERNATING_REGISTERS,
        text(
            apply_register_offset(4_500, ALTERNATING_REGISTERS),
            apply_register_offset(4_200, ALTERNATING_REGISTERS),
        ),
    ),
    "lingering": (
        STICKY_REGISTERS,
        text(
            apply_register_offset(80_000, STICKY_REGISTERS),
            apply_register_offset(80_000, STICKY_REGISTERS),
        ),
    ),
    "sound": ([0] * 40, text(TOTALS, TOTALS)),
}


@pytest.fixture(scope="module", params=["spark", "slicing_spark"])
def untangled(request):
    readings_df = create_readings_df(
        request.getfixturevalue(request.param),
        {name: case[1] for name, case in DEVICES.items()},
    )
    return collect_sorted_rows(
        untangle(readings_df), "scp", "ts", "register", "entries", "exits"
    )


@pytest.mark.parametrize("name", DEVICES)
def test_recovers_registers_and_traffic(untangled, name):
    _, _, registers, entries, exits = zip(*(row for row in untangled if row[0] == name))
    assert list(registers) == DEVICES[name][0]
    assert list(entries) == list(exits) == [None, *TRAFFIC[1:]]


def test_standard_decumulation_overcounts_interleaved_readings(spark):
    readings_df = create_readings_df(
        spark, {name: DEVICES[name][1] for name in ("above", "sound")}
    )
    repaired_totals = collect_sorted_rows(
        decumulate(readings_df)
        .where("scp = 'above'")
        .groupBy("file_date")
        .sum("entries")
    )
    true_totals = [sum(TRAFFIC[1:20]), sum(TRAFFIC[20:])]
    switch_counts = [len(range(11, 20)), len(range(20, 31))]
    assert all(
        entries > 1.25 * true_total
        for (_, entries), true_total in zip(repaired_totals, true_totals)
    )
    assert collect_sorted_rows(
        repair_overcount(readings_df), "scp", "file_date", "switches", "excess_entries"
    ) == [
        ("above", file_date, count, entries - true_total)
        for (file_date, entries), true_total, count in zip(
            repaired_totals, true_totals, switch_counts
        )
    ]


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_overcount_runs_standard_repair_only_on_alternating_devices(
    request, session, monkeypatch
):
    input_row_counts = []

    def weekly_series_spy(readings, rules):
        input_row_counts.extend(collect_sorted_rows(readings.groupBy("scp").count()))
        return weekly_series(readings, rules=rules)

    monkeypatch.setattr(untangling, "weekly_series", weekly_series_spy)
    readings_df = create_readings_df(
        request.getfixturevalue(session),
        {name: DEVICES[name][1] for name in ("above", "sound")},
    )
    weekly_rows = collect_sorted_rows(
        repair_overcount(readings_df), "scp", "switches", "untangled_entries"
    )
    assert weekly_rows == [
        ("above", 9, sum(TRAFFIC[1:20])),
        ("above", 11, sum(TRAFFIC[20:])),
    ]
    assert input_row_counts == [("above", 40)]


def test_untangle_temporarily_caps_codegen_method_size_at_jit_limit(spark, monkeypatch):
    session = spark.newSession()
    config_key = "spark.sql.codegen.hugeMethodLimit"
    observed_limits = []

    def materialize_spy(df):
        observed_limits.append(int(session.conf.get(config_key)))
        return df

    monkeypatch.setattr(untangling, "materialize", materialize_spy)
    untangle(create_readings_df(session, {"00": DEVICES["above"][1]}))
    assert observed_limits == [8000]
    assert session.conf.get(config_key, None) is None


@pytest.mark.parametrize("report", [untangle, repair_overcount])
def test_readings_on_same_line_are_distinguished_by_slot(spark, report):
    readings_df = create_readings_df(
        spark, {name: case[1] for name, case in DEVICES.items()}
    )
    line_no = col("line_no")
    multi_slot_df = readings_df.withColumns(
        {"line_no": floor(line_no / 8), "slot": (line_no % 8).cast("int")}
    )
    assert collect_sorted_rows(
        report(multi_slot_df).drop("line_no", "slot")
    ) == collect_sorted_rows(report(readings_df).drop("line_no"))


def test_handles_independent_counters_resets_and_high_traffic(spark):
    readings_df = create_readings_df(
        spark,
        {
            "busy": "@0 1:0/0 2:3500/10 3:7100/20 4:10200/30",
            "outage before a jump": "@0 1:0/0 2:4000/3000 3:84000/3010 4:4000/3020",
            "reset": "@0 1:900000/0 2:5/1 3:25/2",
            "two turnstiles": "@0 1:100/0 2:90000/0 3:110/0 4:90500/0 5:120/0 6:91000/0",
        },
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            untangle(readings_df), "scp", "ts", "entries", "source"
        )
    ] == [
        *[(None, "unknown"), (3500, "step"), (3600, "step"), (3100, "step")],
        *[(None, "unknown"), (4000, "step"), (0, "untangled"), (0, "untangled")],
        *[(None, "unknown"), (None, "unknown"), (20, "step")],
        *[(None, "unknown"), (None, "unknown")]
        + [(10, "untangled"), (500, "untangled")] * 2,
    ]


def test_edge_case_readings_each_produce_one_row_within_traffic_limits(
    spark, awkward_dir
):
    rows = untangle_interleaved_counters(spark, awkward_dir).collect()
    readings_df = filter_valid_readings(read_table(spark, awkward_dir, "readings"))
    assert sorted((row.file_date, row.line_no) for row in rows) == collect_sorted_rows(
        readings_df, "file_date", "line_no"
    )
    assert {row.source for row in rows} == {"step", "untangled", "unknown"}
    assert all(
        0 <= row.entries < 14_000 and 0 <= row.exits < 12_000
        for row in rows
        if row.source != "unknown"
    )

    switch_counts = Counter(
        (row.ca, row.unit, row.scp, row.file_date)
        for row in rows
        if row.source == "untangled"
    )
    weekly_rows = repair_overcount(readings_df).collect()
    assert weekly_rows and all(
        3 <= week.switches <= switch_counts[week[:4]] for week in weekly_rows
    )


def format_audit_series(entries: list[int], first_day: int = 2, file: int = 0) -> str:
    """Format readings at four-hour intervals, starting on a Saturday by default."""
    return f"@{file} " + " ".join(
        f"{first_day * DAY + i * 4 * HOUR}:{entry}/0" for i, entry in enumerate(entries)
    )


def generate_steady_readings(
    offset: int = 0,
    away: Container[int] = range(5, 15, 2),
    pace: int = 100,
    noisy: int = -1,
) -> list[int]:
    """Generate 20 cumulative readings whose true traffic totals 1,900 at the default rate."""
    return [
        500_000 + pace * i + offset * (i in away) + 250 * (i == noisy)
        for i in range(20)
    ]


def apply_offsets(offsets: dict[int, int]) -> list[int]:
    return [
        total + offsets.get(i, 0) for i, total in enumerate(generate_steady_readings())
    ]


TWO_OFFSETS = apply_offsets({3: 80_000, 5: 80_000, 7: 80_000, 11: 75_000, 13: 75_000})
HARD_CASES = {
    "two offsets": TWO_OFFSETS,
    "two close offsets": apply_offsets(
        {3: 80_000, 5: 80_000, 7: 80_000, 11: 80_300, 13: 80_300}
    ),
    "unequal lone spikes": apply_offsets({5: 20_000, 9: 15_000}),
    "three registers in turn": apply_offsets(
        {i: (0, 80_000, 200_000)[(i - 1) % 3] for i in range(4, 16)}
    ),
    "four close registers in turn": apply_offsets(
        {i: (0, 2000, -1500, 4000)[i % 4] for i in range(4, 19)}
    ),
    "a register that stays away": apply_offsets(
        {i: (-9_000, 30_000)[i % 2] for i in range(5, 17)}
    ),
    "a small offset": generate_steady_readings(2500),
    "a tiny offset": generate_steady_readings(-450),
    "alternating all week": generate_steady_readings(2500, away=range(1, 19, 2)),
    "a stay of 56 hours": generate_steady_readings(80_000, away=range(3, 17)),
    "a long stay at a small offset": generate_steady_readings(2500, away=range(3, 17)),
    "noise on the other register": generate_steady_readings(80_000, noisy=9),
    "noise on the main register": generate_steady_readings(80_000, noisy=8),
    "counting backwards": generate_steady_readings(80_000, pace=-100),
    "an offset beyond doubles": generate_steady_readings(2**62 + 1),
}


@pytest.fixture(scope="module")
def hard_cases(spark):
    readings_df = create_readings_df(
        spark,
        {name: format_audit_series(entries) for name, entries in HARD_CASES.items()},
    )
    return collect_sorted_rows(
        untangle(readings_df), "scp", "ts", "register", "entries"
    )


@pytest.mark.parametrize("name", HARD_CASES)
def test_recovers_true_total(hard_cases, name):
    _, _, registers, entries = zip(*(row for row in hard_cases if row[0] == name))
    assert sum(entries[1:]) == 1900
    assert registers[5] == 1 and registers[-1] == 0


def test_gap_and_conflicting_duplicate_do_not_trigger_register_switch(spark):
    before_gap = generate_steady_readings()
    after_gap = [total + 5334 for total in generate_steady_readings()]
    duplicate = f"{16 * DAY}:{before_gap[-1] + 30}/0"
    readings_df = create_readings_df(
        spark,
        {
            "00": f"{format_audit_series(before_gap)} {format_audit_series(after_gap, first_day=16, file=14)} {duplicate}"
        },
    )
    _, registers, sources, entries = zip(
        *collect_sorted_rows(
            untangle(readings_df), "ts", "register", "source", "entries"
        )[1:]
    )
    assert (set(registers), set(sources), sum(entries)) == (
        {0},
        {"step"},
        1900 + 3434 + 1900,
    )


def test_unrelated_jumps_weeks_apart_are_not_register_switches(spark):
    entries = [
        500_000 + 100 * i - 17_500 * (i >= 10) + 9_400 * (i >= 300) for i in range(320)
    ]
    untangled_df = untangle(
        create_readings_df(spark, {"00": format_audit_series(entries)})
    )
    assert collect_sorted_rows(untangled_df.groupBy("register", "source").count()) == [
        (0, "step", 317),
        (0, "unknown", 3),
    ]


def test_overcount_ignores_gaps_and_isolated_spikes(spark):
    week_series = format_audit_series(
        generate_steady_readings(80_000), first_day=16, file=14
    )
    devices = {
        "after a gap": f"{format_audit_series([497_400, 497_500])} {week_series}",
        "alone": week_series,
        "lone spikes": format_audit_series(generate_steady_readings(80_000, away=[5])),
        "two offsets": format_audit_series(TWO_OFFSETS),
    }
    assert collect_sorted_rows(
        repair_overcount(create_readings_df(spark, devices)),
        "scp",
        "switches",
        "excess_entries",
    ) == [
        ("after a gap", 10, 800),
        ("alone", 10, 800),
        ("two offsets", 10, 5400),
    ]


def test_stale_readings_around_reset_add_no_spurious_traffic(spark):
    entries_with_reset = [
        15_000_000 + 30 * i if i < 10 else 30 * i - 290 for i in range(30)
    ]
    stale_reading = f"{2 * DAY + 20 * 4 * HOUR}:14996000/0"
    devices = {
        "an old clock": f"@0 {-300 * DAY}:3000/0 {format_audit_series(entries_with_reset)}",
        "a stale copy": f"@0 {stale_reading} {format_audit_series(entries_with_reset)}",
    }
    totals_df = (
        untangle(create_readings_df(spark, devices))
        .groupBy("scp")
        .sum("entries", "register")
    )
    assert [row[1:] for row in collect_sorted_rows(totals_df)] == [(28 * 30, 0)] * 2


def test_min_cost_links_match_brute_force_optimum():
    rng = random.Random(0)
    for _ in range(300):
        costs = [
            {link: 3 * rng.random() for link in range(segment) if rng.random() < 0.5}
            for segment in range(7)
        ]

        def compute_total_cost(links):
            used_links = [link for link in links if link != NO_LINK]
            link_costs = (
                NEW_REGISTER_COST if link == NO_LINK else candidate_costs[link]
                for candidate_costs, link in zip(costs, links)
            )
            return (
                sum(link_costs)
                if len(set(used_links)) == len(used_links)
                else float("inf")
            )

        min_cost = min(
            map(
                compute_total_cost,
                product(*([NO_LINK, *candidate_costs] for candidate_costs in costs)),
            )
        )
        assert compute_total_cost(find_min_cost_links(costs)) == pytest.approx(min_cost)


def generate_device_readings(
    rng: random.Random,
) -> tuple[list[int], list[int], set[int]]:
    """Simulate two weeks of a counter with daily seasonality, register switches and resets.

    Return the cumulative readings, the true traffic per interval and the reset indices.
    """
    rate = rng.choice([5, 60, 400, 1500])
    direction = rng.choice([1, 1, 1, -1])
    traffic = [
        int(rate * (0.1, 0.5, 1.5, 1.2, 1.6, 0.7)[i % 6] * rng.uniform(0.6, 1.4))
        for i in range(84)
    ]
    offsets, reset_indices, base_offset = [], set(), 10**9
    while len(offsets) < 50:
        offsets += [base_offset] * rng.randint(2, 8)
        if rng.random() < 0.25:
            reset_indices.add(len(offsets))
            base_offset -= rng.randrange(10**7, 10**8)
        else:
            multipliers = rng.sample([*range(-60, 0), *range(1, 60)], rng.randint(1, 4))
            register_offsets = [
                base_offset,
                *(
                    base_offset + 30 * (rate + 10) * multiplier
                    for multiplier in multipliers
                ),
            ]
            for _ in range(rng.randint(1, 8)):
                offsets += [rng.choice(register_offsets)] * rng.choice([1, 1, 1, 2, 3])
    offsets += [base_offset] * (84 - len(offsets))
    return (
        [
            offset + direction * total
            for offset, total in zip(offsets, accumulate(traffic))
        ],
        traffic,
        reset_indices,
    )


def test_recovers_true_total_with_random_register_switches_and_resets(spark):
    devices = {
        str(seed): generate_device_readings(random.Random(seed)) for seed in range(600)
    }
    readings_df = create_readings_df(
        spark,
        {name: format_audit_series(totals) for name, (totals, _, _) in devices.items()},
    )
    mismatches = {}
    for name, rows in groupby(
        collect_sorted_rows(untangle(readings_df), "scp", "ts", "entries"),
        lambda row: row[0],
    ):
        _, traffic, reset_indices = devices[name]
        actual_entries = [entries for _, _, entries in rows]
        misclassified_indices = {
            i for i, entries in enumerate(actual_entries) if entries is None
        } ^ {0, *reset_indices}
        excess = sum(
            (actual_entries[i] or 0) - traffic[i]
            for i in range(1, len(traffic))
            if i not in reset_indices
        )
        if misclassified_indices or excess:
            mismatches[name] = misclassified_indices, excess
    assert mismatches == {}


def test_recovers_sample_totals_with_synthetic_register_offsets(spark, sample_dir):
    counts_sql = """
        SELECT device_id, ts, min(entries) AS entries FROM turnstile_counts
        WHERE device_id IS NOT NULL AND entries BETWEEN 0 AND 6999
        GROUP BY device_id, ts QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts) <= 150 ORDER BY ALL
    """
    devices, expected_totals = {}, set()
    for device, rows in groupby(
        run_sql(counts_sql, sample_dir).to_pylist(), lambda row: str(row["device_id"])
    ):
        timestamps, traffic = zip(*((row["ts"], row["entries"]) for row in rows))
        rng = random.Random(device)
        register_offsets = [
            0,
            *(
                rng.choice([-1, 1]) * int(10 ** rng.uniform(4, 7))
                for _ in range(rng.randint(1, 3))
            ),
        ]
        offsets = [
            (
                rng.choice(register_offsets)
                if i % 50 > 25 and i < len(timestamps) - 9
                else 0
            )
            for i in range(len(timestamps))
        ]
        totals = (
            10**9 + offset + total
            for offset, total in zip(offsets, accumulate(traffic))
        )
        devices[device] = "@0 " + " ".join(
            f"{ts}:{total}/0" for ts, total in zip(timestamps, totals)
        )
        expected_totals.add((device, sum(traffic[1:])))
    actual_totals = collect_sorted_rows(
        untangle(create_readings_df(spark, devices)).groupBy("scp").sum("entries")
    )
    assert (
        len(expected_totals.intersection(actual_totals))
        > 0.95 * len(expected_totals)
        > 0
    )


def test_untangles_continuously_alternating_device_across_windows(slicing_spark):
    registers = [i % 3 for i in range(7000)]
    entries = [
        500_000 + 100 * i + 40_000 * register for i, register in enumerate(registers)
    ]
    rows = collect_sorted_rows(
        untangle(
            create_readings_df(slicing_spark, {"00": format_audit_series(entries)})
        ),
        "ts",
        "register",
        "entries",
    )
    assert [row[1:] for row in rows] == [
        (0, None),
        *((register, 100) for register in registers[1:]),
    ]
