"""Command-line interface with one subcommand per job. Run it via ``spark-submit`` or ``python -m gatetally``."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gatetally.operators.integrity import check_warehouse
from gatetally.plans import export
from gatetally.plans.database_load import load_into_database, map_database_stations
from gatetally.plans.download import download
from gatetally.plans.load import load_folder
from gatetally.plans.mapping import map_stations
from gatetally.plans.recount import recount, recount_stations
from gatetally.plans.refresh import refresh
from gatetally.plans.repair import deduplicate_counts
from gatetally.plans.warehouse import COUNTS, DEVICES, MAIN_TABLES, STATIONS, Warehouse
from gatetally.queries.catalog import get_all_queries
from gatetally.rules import DEFAULT_RULES, CleaningRules, DateRange, NoFilesInRange
from gatetally.session import build_session
from gatetally.sources.database import Database
from gatetally.sources.publishers import fetch_index_pages, web_publisher
from gatetally.sources.tables import read_table
from gatetally.streaming.files import watch_folder

_OPTIONS = {
    "--index-url": dict(
        required=True,
        action="append",
        help="a page that links the weekly files; may be repeated",
    ),
    "--folder": dict(required=True, help="the folder of weekly text files"),
    "--warehouse": dict(required=True, help="the warehouse's folder"),
    "--sheet": dict(
        required=True, help="the mapping sheet, as a .csv file or a Parquet dataset"
    ),
    "--data": dict(required=True, help="a folder of Parquet datasets"),
    "--target": dict(required=True, help="the folder to export to"),
    "--namespace": dict(
        required=True, help="a namespace (database) of the session's catalog"
    ),
    "--url": dict(required=True, help="a JDBC connection string"),
    "--properties": dict(
        type=Path, help="a JSON file with the user, password and other JDBC options"
    ),
    "--start": dict(help="the first file date, YYYY-MM-DD (default: no bound)"),
    "--end": dict(help="the last file date, YYYY-MM-DD (default: no bound)"),
    "--entry-limit": dict(
        type=int,
        default=DEFAULT_RULES.entry_limit,
        help="entry steps from here on are outliers",
    ),
    "--exit-limit": dict(
        type=int,
        default=DEFAULT_RULES.exit_limit,
        help="exit steps from here on are outliers",
    ),
    "--recheck": dict(
        action="store_true",
        help="also read loaded files whose size and time are unchanged",
    ),
    "--intervals": dict(
        action="store_true",
        help="give one row per reading instead of one per station and day",
    ),
    "--with-sheet": dict(help="a mapping sheet to apply after the load"),
    "--every": dict(
        help='keep running and look this often, such as "10 minutes" (default: catch up and stop)'
    ),
    "--output": dict(
        help="write the result to this new Parquet folder instead of showing its first rows"
    ),
    "name": dict(
        choices=sorted(get_all_queries()),
        metavar="name",
        help="a name from the list that 'queries' prints",
    ),
}
_DATE_OPTIONS = ("--start", "--end")
_LIMIT_OPTIONS = ("--entry-limit", "--exit-limit")


def _download(spark: SparkSession, given: Namespace) -> DataFrame:
    """Download the linked weekly files that are missing from the folder."""
    date_range = _parse_date_range(given)
    return download(
        fetch_index_pages(spark, given.index_url),
        web_publisher(spark),
        given.folder,
        date_range,
    )


def _load(spark: SparkSession, given: Namespace) -> Sequence:
    """Load new and changed weekly files, and list their dates."""
    return load_folder(
        spark,
        given.folder,
        given.warehouse,
        _parse_date_range(given),
        _build_cleaning_rules(given),
        recheck=given.recheck,
    )


def _load_database(spark: SparkSession, given: Namespace) -> Sequence:
    """Load new weekly files into the station, device, turnstile and previous tables of a database."""
    return load_into_database(
        _open_database(spark, given),
        given.folder,
        _parse_date_range(given),
        given.with_sheet,
        _build_cleaning_rules(given),
    )


def _map_stations(spark: SparkSession, given: Namespace) -> DataFrame:
    """Update station names and coordinates in the warehouse from a mapping sheet."""
    return map_stations(spark, given.sheet, given.warehouse)


def _map_database(spark: SparkSession, given: Namespace) -> DataFrame:
    """Update station names and coordinates in a database from a mapping sheet, without loading weekly files."""
    return map_database_stations(_open_database(spark, given), given.sheet)


def _publish(spark: SparkSession, given: Namespace) -> None:
    """Publish the current warehouse snapshot to the catalog as station, device, turnstile and previous."""
    _open_existing_warehouse(spark, given).publish(given.namespace)


def _refresh(spark: SparkSession, given: Namespace) -> DataFrame:
    """Download and load weekly files, map stations, then report daily ridership."""
    date_range = _parse_date_range(given)
    rules = _build_cleaning_rules(given)
    pages = fetch_index_pages(spark, given.index_url)
    return refresh(
        pages,
        web_publisher(spark),
        given.folder,
        given.warehouse,
        given.sheet,
        date_range,
        rules,
    )


def _watch(spark: SparkSession, given: Namespace) -> None:
    """Load weekly files as they land in a folder."""
    watch_folder(
        spark, given.folder, given.warehouse, given.every, _build_cleaning_rules(given)
    ).awaitTermination()


def _import_tables(spark: SparkSession, given: Namespace) -> None:
    """Initialize a warehouse from four externally populated tables."""
    tables = {
        table.name: read_table(spark, given.data, table.name) for table in MAIN_TABLES
    }
    Warehouse(spark, given.warehouse).adopt(tables)


def _import_database(spark: SparkSession, given: Namespace) -> None:
    """Initialize a warehouse from the four tables of an exported database."""
    database = _open_database(spark, given)
    Warehouse(spark, given.warehouse).adopt(
        {table.name: database.read(table) for table in MAIN_TABLES}
    )


def _check_integrity(spark: SparkSession, given: Namespace) -> DataFrame:
    """Count referential integrity violations, invalid counts and duplicate rows."""
    return check_warehouse(
        *map(_open_existing_warehouse(spark, given).read, MAIN_TABLES),
        _build_cleaning_rules(given),
    )


def _recount(spark: SparkSession, given: Namespace) -> DataFrame:
    """Recompute counts for loaded files with interleaved registers separated, and compare with the stored counts."""
    report_fn = recount if given.intervals else recount_stations
    return report_fn(
        _open_existing_warehouse(spark, given),
        _parse_date_range(given),
        _build_cleaning_rules(given),
    )


def _deduplicate_counts(spark: SparkSession, given: Namespace) -> DataFrame:
    """Deduplicate count rows that differ only by id, keeping the earliest."""
    return deduplicate_counts(spark, _open_existing_warehouse(spark, given).root)


def _list_unused_folders(spark: SparkSession, given: Namespace) -> Sequence:
    """List warehouse folders that contain no current data."""
    return _open_existing_warehouse(spark, given).unused_paths()


def _export_csv(spark: SparkSession, given: Namespace) -> Sequence:
    """Export the counts as CSV partitioned by month, and list the output folders."""
    return export.export_csv(
        *map(_open_existing_warehouse(spark, given).read, (COUNTS, DEVICES, STATIONS)),
        given.target,
    )


def _export_database(spark: SparkSession, given: Namespace) -> None:
    """Export the four main tables to a relational database."""
    export.export_database(
        *map(_open_existing_warehouse(spark, given).read, MAIN_TABLES),
        _open_database(spark, given),
        _parse_date_range(given),
    )


def _query(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a predefined query."""
    return get_all_queries()[given.name](spark, given.data)


_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "download": (_download, ["--index-url", "--folder", *_DATE_OPTIONS, "--output"]),
    "load": (
        _load,
        ["--folder", "--warehouse", *_DATE_OPTIONS, *_LIMIT_OPTIONS, "--recheck"],
    ),
    "load-database": (
        _load_database,
        [
            "--folder",
            "--url",
            "--properties",
            *_DATE_OPTIONS,
            *_LIMIT_OPTIONS,
            "--with-sheet",
        ],
    ),
    "map-stations": (_map_stations, ["--sheet", "--warehouse", "--output"]),
    "map-database": (_map_database, ["--sheet", "--url", "--properties", "--output"]),
    "publish": (_publish, ["--warehouse", "--namespace"]),
    "refresh": (
        _refresh,
        [
            "--index-url",
            "--folder",
            "--warehouse",
            "--sheet",
            *_DATE_OPTIONS,
            *_LIMIT_OPTIONS,
            "--output",
        ],
    ),
    "watch": (_watch, ["--folder", "--warehouse", "--every", *_LIMIT_OPTIONS]),
    "adopt": (_import_tables, ["--data", "--warehouse"]),
    "adopt-database": (_import_database, ["--url", "--properties", "--warehouse"]),
    "check": (_check_integrity, ["--warehouse", *_LIMIT_OPTIONS, "--output"]),
    "recount": (
        _recount,
        ["--warehouse", *_DATE_OPTIONS, *_LIMIT_OPTIONS, "--intervals", "--output"],
    ),
    "remove-replays": (_deduplicate_counts, ["--warehouse", "--output"]),
    "unused": (_list_unused_folders, ["--warehouse"]),
    "export-csv": (_export_csv, ["--warehouse", "--target"]),
    "export-database": (
        _export_database,
        ["--warehouse", "--url", "--properties", *_DATE_OPTIONS],
    ),
    "query": (_query, ["name", "--data", "--output"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in get_all_queries().items():
            print(f"{name:31} {inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gatetally").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        result = handler(SparkSession.getActiveSession() or build_session(), args)
    except (NoFilesInRange, FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"gatetally {args.command}: {error}", file=sys.stderr)
        return 1

    if not isinstance(result, DataFrame):
        for line in result or ():
            print(line)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "gatetally", description="Turn turnstile counters into ridership tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def _parse_date_range(given: Namespace) -> DateRange:
    return DateRange.parse(given.start, given.end)


def _build_cleaning_rules(given: Namespace) -> CleaningRules:
    return CleaningRules(given.entry_limit, given.exit_limit)


def _open_database(spark: SparkSession, given: Namespace) -> Database:
    return Database(
        spark,
        given.url,
        json.loads(given.properties.read_text()) if given.properties else {},
    )


def _open_existing_warehouse(spark: SparkSession, given: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, given.warehouse)
    if not warehouse.version:
        raise FileNotFoundError(f"no warehouse at {given.warehouse}")
    return warehouse
