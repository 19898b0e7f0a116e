"""Tests for recounting warehouse ridership from synthetic text files with known ground-truth traffic."""

from datetime import UTC, date, datetime, timedelta
from itertools import accumulate
from pathlib import Path
from random import Random

import pytest
from gatetally.queries import catalog
from gatetally.queries.loads import recount_station_ridership
from tests.builders import file_date, file_name
from tests.compare import assert_matches_sql

# Seven weeks of audits. The first four files use the legacy format, with up to eight readings per line.
FILE_DATES = [date(2014, 9, 20) + timedelta(weeks=week) for week in range(7)]
LEGACY_FILES, PER_FILE = 4, 42
TIMES = [
    datetime(2014, 9, 13, tzinfo=UTC) + timedelta(hours=4 * i)
    for i in range(PER_FILE * len(FILE_DATES))
]
# Registers interleave twice: within the first file, and from the last legacy file into the first modern one.
REGISTERS = [i % 2 if 10 < i < 30 or 156 < i < 180 else 0 for i in range(len(TIMES))]
# An exact offset requires a zero-traffic interval in each switch direction. All of these are in legacy files.
TRAFFIC = [
    0 if i in (14, 21, 160, 165) else Random(i).randrange(50, 900)
    for i in range(len(TIMES))
]
TOTALS = [
    500_000 + total + 80_000 * register
    for total, register in zip(accumulate(TRAFFIC), REGISTERS)
]


def write_files(output_dir: Path) -> None:
    for week, day in enumerate(FILE_DATES):
        audits = list(zip(TIMES, TOTALS))[week * PER_FILE : (week + 1) * PER_FILE]
        if week < LEGACY_FILES:
            groups = [
                f"{time:%m-%d-%y,%H:%M:%S},REGULAR,{total},0" for time, total in audits
            ]
            lines = [
                ",".join(["A1,R1,00", *groups[start : start + 8]])
                for start in range(0, PER_FILE, 8)
            ]
        else:
            groups = [
                f"{time:%m/%d/%Y,%H:%M:%S},REGULAR,{total},0" for time, total in audits
            ]
            lines = ["header", *(f"A1,R1,00,MAIN ST,N,X,{group}" for group in groups)]
        (output_dir / file_name(day)).write_text("\n".join(lines))


def test_recount_includes_all_stored_traffic_and_mostly_matches_it(
    spark, sample_dir, tmp_path
):
    recount_station_ridership(spark, sample_dir).write.parquet(f"{tmp_path}/report")
    report_df = spark.read.parquet(f"{tmp_path}/report")
    daily_totals_sql = f"""
        SELECT ca, unit, epoch_ms(ts * 1000)::DATE AS service_date,
               sum(entries)::BIGINT AS stored_entries, sum(exits)::BIGINT AS stored_exits
        FROM ({catalog.build_sql_definition("build_warehouse")})
        GROUP BY ALL
        HAVING stored_entries + stored_exits > 0
    """
    stored_df = report_df.select(
        "ca", "unit", "service_date", "stored_entries", "stored_exits"
    )
    assert_matches_sql(
        stored_df.where("stored_entries + stored_exits > 0").toArrow(),
        daily_totals_sql,
        sample_dir,
    )

    clean_df = report_df.where("switches = 0 AND unknown_intervals = 0")
    assert (
        clean_df.where("entries = stored_entries AND exits = stored_exits").count()
        > 0.9 * clean_df.count()
        > 0
    )
