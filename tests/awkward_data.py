"""Generate a small edge-case dataset. All data, including the corrupted text, is synthetic.

One hot device has about a third of the readings, with duplicate timestamps. IDs require 64 bits, and some timestamps
predate 1970. Stations cluster at a single point, at a pole and along the date line. Nulls appear wherever allowed.
"""

import random
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gatetally.functions.clock import DAY, HOUR, WEEK
from gatetally.functions.file_names import MODERN_LAYOUT_SINCE
from gatetally.sources.tables import SCHEMAS, table_path
from tests.builders import degrees, file_date, file_name

_LARGE_INT = 2**53 + 1
_STATION_KEYS = [(f"A{i}", f"R{i // 2 if i < 8 else i}") for i in range(30)] + [
    ("", ""),
    ("Ä", "😀"),
    ("Ä", "\uffee"),
]
_HOT_DEVICE_KEY = ("A0", "R0", "00")
_DEVICE_KEYS = [
    (*key, scp)
    for key in _STATION_KEYS[:5] + _STATION_KEYS[-5:]
    for scp in ("00", "01")
]
_DEVICE_KEYS += [("a1", "R0", "00"), ("A1", "R0", "00 "), ("ä", "😀", "00")]
_TEXTS = ["REGULAR"] * 6 + ["RECOVER AUD", "", " pad ", 'say "é" \\', "null", None]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    stations = list(_generate_stations(rng))
    devices = [
        (_LARGE_INT + 6 * i + int(scp), row[0], scp)
        for i, row in enumerate(stations[1:])
        for scp in ("00", "01")
    ]
    devices += [(-7, None, "00"), (0, 12345, "00"), (5, stations[0][0], "00")]
    tables = {
        "stations": stations,
        "devices": devices,
        "turnstile_counts": _generate_counts(
            rng, [row[0] for row in devices[2:]] + [None, 99]
        ),
        "previous_readings": _generate_device_state(
            rng, [row[0] for row in devices[1:]] + [98]
        ),
        "readings": _generate_readings(rng),
        "weekly_lines": _generate_lines(rng),
        "index_pages": _generate_pages(rng),
        "landed_files": _listing(),
        "station_map": _generate_station_sheet(rng),
        "issue_labels": _generate_labels(rng),
    }
    tables["weekly_lines"] = list(tables["weekly_lines"])
    tables["corrected_lines"] = _generate_revised_lines(tables["weekly_lines"])
    for name, rows in tables.items():
        records = [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name])),
            table_path(str(output_dir), name),
        )


def _to_midnight_ts(day: date) -> int:
    return (day - date(1970, 1, 1)).days * DAY


def _generate_station_attributes(rng: random.Random) -> tuple:
    nearby = (44 + rng.uniform(0, 0.012), -40 + rng.uniform(-0.008, 0.008))
    near_date_line = (
        rng.uniform(-0.003, 0.003),
        rng.choice([-1, 1]) * rng.uniform(179.996, 180),
    )
    near_pole = (rng.uniform(89.995, 90), rng.uniform(-180, 180))
    coordinates = rng.choice(
        [nearby] * 4
        + [near_date_line, near_pole, (0, 0), (44, -40)] * 2
        + [(None, 3), (91, 0)]
    )
    name = rng.choice(["MAIN ST", "a,b", ' "Q" ', "two\nlines", "É" * 250, "", None])
    return (
        name,
        rng.choice(["AB", "b-a1b", "ß", "", None]),
        rng.choice(["X", "", None]),
        *map(degrees, coordinates),
    )


def _generate_stations(rng: random.Random) -> Iterator[tuple]:
    for i, key in enumerate(_STATION_KEYS[:-4]):
        yield _LARGE_INT + 3 * i if i else -2, *key, *_generate_station_attributes(rng)


def _generate_station_sheet(rng: random.Random) -> Iterator[tuple]:
    for row_no in range(40):
        yield 7 * row_no, *rng.choice(
            [*_STATION_KEYS[:15], (None, "R1"), ("a1", "R0"), ("Z", "Z")]
        ), *_generate_station_attributes(rng)


def _generate_counts(rng: random.Random, device_ids: list) -> Iterator[tuple]:
    rows = []
    for device_id in device_ids:
        max_count = rng.choice([0, 3, 500, 4000])
        for day_offset in range(rng.choice([0, 0, 0, 30, 55]), 63):
            service_date = date(2017, 10, 21) + timedelta(day_offset)
            for _ in range(30 if device_id == 5 else rng.choice([0, 1, 1, 2])):
                hour = rng.choice([0, 6, 14, 22, rng.randrange(24)])
                ts = _to_midnight_ts(service_date) + hour * HOUR + rng.choice([0, 0, 1])
                counts = (
                    rng.choice([0, rng.randint(0, max_count), max_count]),
                    rng.randint(0, max_count),
                )
                source_file_date = date(2017, 10, 28) + timedelta(
                    7 * min(8, day_offset // 7 + (rng.random() < 0.05))
                )
                rows.append(
                    (device_id, ts, rng.choice(_TEXTS), *counts, source_file_date)
                )
    rows += (
        rng.choices(rows, k=60)
        + [(5, -HOUR - 1, None, 7000, -1, date(2017, 12, 23))] * 3
    )
    return ((_LARGE_INT + 2 * i, *row) for i, row in enumerate(rows))


def _generate_device_state(rng: random.Random, device_ids: list) -> Iterator[tuple]:
    for device_id in device_ids:
        day = rng.choice(
            [file_date(-7)] * 3
            + [file_date(0), file_date(10), file_date(300), date(2014, 9, 27)]
        )
        yield device_id, _to_midnight_ts(day) + rng.choice([-HOUR, DAY]), rng.choice(
            _TEXTS
        ), 49_000, 49_500, day


def _generate_counter_reports(
    rng: random.Random, file_dates: list[date]
) -> Iterator[tuple]:
    """Yield ``(file_date, device, ts, entry, exit)`` tuples covering every known counter fault."""
    for device_key in _DEVICE_KEYS:
        counters = [50_000, 50_000]
        for day in file_dates:
            if device_key != _HOT_DEVICE_KEY and rng.random() < 0.2:
                continue
            increment, offset = rng.choice(
                [(900, 0)] * 3 + [(-300, 0), (0, 0), (90, 80_000), (7001, 0)]
            )
            ts_offsets = sorted(
                rng.randrange(85) * 2 * HOUR
                for _ in range(
                    70 if device_key == _HOT_DEVICE_KEY else rng.randint(1, 14)
                )
            )
            for i, ts_offset in enumerate(ts_offsets):
                counters = [
                    counter + rng.choice([increment, int(increment * rng.random())])
                    for counter in counters
                ]
                if rng.random() < 0.03:
                    counters = [
                        rng.choice([0, 5, 3 * 2**32]),
                        rng.choice([7, counters[1] + 6000]),
                    ]
                ts = (
                    _to_midnight_ts(day)
                    - WEEK
                    + ts_offset
                    + rng.choice([0] * 30 + [1, -WEEK, WEEK])
                )
                yield day, device_key, (
                    -DAY - 5 if rng.random() < 0.005 else ts
                ), counters[0] + offset * (i % 2), counters[1]


def _generate_readings(rng: random.Random) -> Iterator[tuple]:
    reports = list(
        _generate_counter_reports(
            rng, [file_date(days) for days in (0, 7, 14, 18, 21, 35, 84, 91)]
        )
    )
    reports += rng.choices(reports, k=40)
    rng.shuffle(reports)
    for line_no, (day, device_key, *values) in enumerate(reports):
        ts, entry_counter, exit_counter = (
            None if rng.random() < 0.02 else value for value in values
        )
        yield *device_key, ts, rng.choice(
            _TEXTS
        ), entry_counter, exit_counter, day, 2**32 + 3 * line_no
    yield "only", "unusable", "00", None, None, 1, 1, file_date(98), 0


def _generate_labels(rng: random.Random) -> Iterator[tuple]:
    for _ in range(60):
        day = rng.choice([file_date(0), file_date(7), file_date(91), None])
        yield *rng.choice([*_DEVICE_KEYS, (None, "R0", "00")]), day, rng.choice(
            ["none", "none", "jump", "stuck", None]
        )


def _generate_lines(rng: random.Random) -> Iterator[tuple]:
    file_dates = [date(2014, 10, day) for day in (4, 11, 18)] + [
        file_date(days) for days in (0, 7, 14, 18, 21, 28)
    ]
    lines_by_file = {file_name(day): [] for day in file_dates}
    for day, device_key, ts, entry_counter, exit_counter in _generate_counter_reports(
        rng, file_dates
    ):
        formatted_ts = datetime.fromtimestamp(ts, UTC).strftime(
            rng.choice(["%m-%d-%y,%H:%M:%S", "%m/%d/%Y , %H:%M:%S"])
        )
        reading_fields = f"{formatted_ts},{rng.choice(_TEXTS)},{entry_counter:+012d},\t{exit_counter}"
        station_fields = f"{rng.choice(['OLD ST', 'NEW ST'])},AB,X"
        value_fields = (
            [station_fields, reading_fields]
            if day >= MODERN_LAYOUT_SINCE
            else [reading_fields] * rng.randint(0, 3)
        )
        lines_by_file[file_name(day)].append(
            _maybe_corrupt_line(rng, ",".join([*device_key, *value_fields]))
        )
    for invalid_name in (
        "notes.txt",
        "old/turnstile_180106.txt",
        "TURNSTILE_180106.TXT",
        "turnstile_180230.txt",
        "ü .txt",
    ):
        lines_by_file[invalid_name] = lines_by_file["turnstile_180106.txt"][:5]
    lines_by_file["turnstile_180210.txt"] = [""]
    for name, lines in lines_by_file.items():
        yield from ((name, i * i, line) for i, line in enumerate(lines))


def _generate_revised_lines(lines: list[tuple]) -> Iterator[tuple]:
    """Yield lines for files that are unchanged, modified at the same size, truncated with a moved device, withdrawn or new."""
    for name, line_no, line in lines:
        if name in ("turnstile_141004.txt", "notes.txt") or (
            name == "turnstile_180124.txt" and not line_no
        ):
            yield name, line_no, line
        elif name == "turnstile_141011.txt":
            yield name, line_no, line.replace("+0000000", "+0000001")
        elif name == "turnstile_180203.txt" and line_no < 120**2:
            yield name, line_no, line.replace("A0,R0,00,", "A0,R99,00,")
            yield "turnstile_180217.txt", line_no, line


def _maybe_corrupt_line(rng: random.Random, line: str) -> str:
    pos = rng.randrange(len(line))
    corrupted_lines = [
        line[:pos],
        line[:pos] + "\0" + line[pos:],
        line[:pos] + "," + line[pos:],
        line + "9" * 20,
    ]
    corrupted_lines += [f"\t{line}\x0b\0 ", "", line.replace(":00:", ":60:", 1)]
    return rng.choice(corrupted_lines) if rng.random() < 0.1 else line


def _generate_pages(rng: random.Random) -> Iterator[tuple]:
    anchors = ['<a href="d/{}">', "<A HREF={} >", "<a\ntitle='>' href = '{}'>"]
    anchors += ['<a href="{}?x">', "<!-- <a href={}> -->"]
    for page_id in range(12):
        names = [
            file_name(file_date(days))
            for days in (-35, -7, 0, 4, 7, 14, 18, 21, 28, 63)
        ]
        html = "".join(
            rng.choice(anchors).format(name)
            for name in rng.choices(names, k=rng.randrange(20))
        )
        fetched_at = rng.choice([datetime(2018, 3, 11, 2, page_id), None])
        page = (
            _LARGE_INT + page_id,
            f"https://host{page_id % 3}.example/open/index.html",
            fetched_at,
            html or None,
        )
        yield from [page] * rng.randint(1, 3)


def _listing() -> Iterator[tuple]:
    yield from (
        (file_name(file_date(days)), None if days else 0, None)
        for days in (-60, -14, -5, 0, 26, 27, 35)
    )
    for name in (
        "old/turnstile_180113.txt",
        "turnstile_180120.txt\n",
        "turnstile_181340.txt",
    ):
        yield name, 9, None
