"""All input lines in these tests, including the malformed ones, are synthetic."""

from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from gatetally.functions import fields, file_names
from gatetally.operators.parsing import parse_lines
from gatetally.schemas import BIGINT, DATE, TEXT, schema
from gatetally.sources.tables import create_small_df

LEGACY = date(2014, 10, 11)
MODERN = date(2014, 10, 18)
LINES_SCHEMA = schema(file_date=DATE, line_no=BIGINT, raw_line=TEXT)

# The expected output for each line lists readings, formatted as "ts:entry/exit", or reject reasons.
CASES = {
    "two groups": (
        LEGACY,
        "A,R,0,10-04-14,00:00:00,REGULAR,000100,050,10-04-14,04:00:00,REGULAR,000110,055",
        "1412380800:100/50 1412395200:110/55",
    ),
    "keys only": (LEGACY, "A,R,0", ""),
    "junk": (LEGACY, "junk", "bad_column_count"),
    "blank": (LEGACY, " \0", "bad_column_count"),
    "cut short": (
        LEGACY,
        "A,R,0,10-04-14,00:00:00,REGULAR,100,50,10-04-14",
        "bad_column_count",
    ),
    "a bad group spares its neighbour": (
        LEGACY,
        "A,R,0,13-04-14,00:00:00,REGULAR,x,2,10-04-14,04:00:00,REGULAR,3,4",
        "bad_timestamp 1412395200:3/4",
    ),
    "empty counter": (LEGACY, "A,R,0,04-21-12,00:00:00,REGULAR,100,", "bad_counter"),
    "short numbers and signs": (
        LEGACY,
        "A,R,0,10/4/2014,4:0:0,REGULAR,-5,+6",
        "1412395200:-5/6",
    ),
    "padding": (
        MODERN,
        "A,R,0,MAIN,N,X,03/20/2018,04:00:00,REGULAR,0000100,0000050  \t\x0c",
        "1521518400:100/50",
    ),
    "NULs": (
        MODERN,
        "A,R,0,MAIN,N,X,03/2\x000/2018,04:00:00,REGULAR,1,2 \0",
        "1521518400:1/2",
    ),
    "quoted comma": (
        MODERN,
        'A,R,0,"MAIN, ST",N,X,03/20/2018,04:00:00,REGULAR,1,2',
        "bad_column_count",
    ),
    "legacy line in a modern file": (
        MODERN,
        "A,R,0,10-04-14,00:00:00,REGULAR,1,2",
        "bad_column_count",
    ),
    "an hour that New York skips": (
        MODERN,
        "A,R,0,MAIN,N,X,03/11/2018,02:30:00,REGULAR,1,2",
        "1520735400:1/2",
    ),
}


@pytest.fixture(scope="module")
def parsed_cases(spark):
    lines = [
        (file_date, line_no, raw_line)
        for line_no, (file_date, raw_line, _) in enumerate(CASES.values(), 1)
    ]
    return (
        parse_lines(create_small_df(spark, lines, LINES_SCHEMA))
        .orderBy("slot")
        .collect()
    )


@pytest.mark.parametrize("name", CASES)
def test_parses_line_into_readings_or_rejects(parsed_cases, name):
    _, raw_line, expected = CASES[name]
    rows = [row for row in parsed_cases if row.line_no == list(CASES).index(name) + 1]
    assert [
        row.reason or f"{row.ts}:{row.entry_counter}/{row.exit_counter}" for row in rows
    ] == expected.split()
    assert all(row.raw_line == raw_line for row in rows if row.reason)


def test_skips_header_only_in_modern_files(spark):
    parsed_df = parse_lines(
        create_small_df(spark, [(LEGACY, 0, "junk"), (MODERN, 0, "junk")], LINES_SCHEMA)
    )
    assert [row.file_date for row in parsed_df.collect()] == [LEGACY]


def evaluate(spark, column_func, inputs: list[tuple]) -> list:
    columns = [f"text{i}" for i in range(len(inputs[0]))]
    df = create_small_df(spark, inputs, schema(**dict.fromkeys(columns, TEXT)))
    return [row[0] for row in df.select(column_func(*map(col, columns))).collect()]


def test_epoch_seconds_matches_strptime(spark):
    def parse_with_strptime(date_text: str, time_text: str) -> int | None:
        for date_format in ("%m-%d-%y", "%m/%d/%Y"):
            try:
                parsed = datetime.strptime(
                    f"{date_text} {time_text}", f"{date_format} %H:%M:%S"
                )
            except ValueError:
                continue
            return int(parsed.replace(tzinfo=UTC).timestamp())
        return None

    months = ["0", "2", "02", "12", "13"]
    days = ["0", "1", "29", "31", "001"]
    date_parts = product(months, days, ["0", "00", "68", "69", "0000", "1500", "2016"])
    dates = [sep.join(parts) for parts in date_parts for sep in "-/"] + [
        "",
        "1-2/18",
        " 1-2-18",
        "1-2-18  ",
        "2018-01-02",
    ]
    times = [
        "0:0:0",
        "  23:59:59",
        "24:00:00",
        "1:60:0",
        "1:1:60",
        "1:1",
        "1:1:1 ",
        "1:1:1.5",
        "001:1:1",
        "",
    ]
    inputs = list(product(dates, times))
    assert evaluate(spark, fields.epoch_seconds, inputs) == [
        parse_with_strptime(*pair) for pair in inputs
    ]


def test_counter_value_accepts_only_64_bit_decimal_integers(spark):
    valid = {
        "0": 0,
        "\t-07 ": -7,
        "+" + "0" * 40 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "",
        "-",
        "1.0",
        "1e3",
        "0x1F",
        "1 2",
        "1_0",
        "+-1",
        "٣",
        "1\x0b",
        "1\u2028",
        "1L",
        str(2**63),
    ]
    values = evaluate(
        spark, fields.counter_value, [(text,) for text in [*valid, *invalid]]
    )
    assert values == [*valid.values(), *[None] * len(invalid)]


def test_file_names_require_full_match_in_spark_and_python(spark):
    valid = {
        "turnstile_160229.txt": date(2016, 2, 29),
        "turnstile_991231.txt": date(2099, 12, 31),
    }
    invalid = [
        "turnstile_170229.txt",
        "turnstile_1801.txt",
        "Turnstile_180106.txt",
        "turnstile_180106xtxt",
    ]
    invalid += [
        "d/turnstile_180106.txt",
        "turnstile_180106.txt.tmp",
        "turnstile_180106.txt\n",
        "turnstile_18010٦.txt",
    ]
    names = [*valid, *invalid]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert (
        evaluate(spark, file_names.file_date, [(name,) for name in names]) == expected
    )
    assert list(map(file_names.date_in_name, names)) == expected
