"""Queries for discovering, downloading and parsing weekly files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatetally.functions import file_names
from gatetally.operators import manifest, parsing
from gatetally.operators.evaluation import repartition_if_small
from gatetally.plans.download import download
from gatetally.plans.warehouse import REJECTS
from gatetally.queries.workspace import unpack_weekly_files, create_working_warehouse
from gatetally.rules import DEFAULT_DATES
from gatetally.scratch import new_scratch_path
from gatetally.sources.publishers import create_archive_publisher
from gatetally.sources.tables import read_table, read_tables
from gatetally.sources.text import list_weekly_files, read_lines


def file_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the weekly file links from each saved index page."""
    return manifest.extract_file_links(read_table(spark, data_dir, "index_pages"))


def select_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downloaded weekly files, with a load order for those in the default date range."""
    return manifest.load_order(
        read_table(spark, data_dir, "landed_files"), DEFAULT_DATES
    )


def manifest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total links, links in the default date range and new files per index page."""
    return manifest.count_links_per_page(
        *read_tables(spark, data_dir, "index_pages", "landed_files"), DEFAULT_DATES
    )


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks missing from the download folder, with their availability and the impact of each gap."""
    return manifest.find_missing_weeks(
        *read_tables(spark, data_dir, "index_pages", "landed_files")
    )


def download_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download missing files in the default date range from the line archive and report each linked file's status."""
    pages, landed_files, lines = read_tables(
        spark, data_dir, "index_pages", "landed_files", "weekly_lines"
    )
    return download(
        pages,
        create_archive_publisher(lines),
        new_scratch_path(spark, "download"),
        DEFAULT_DATES,
        landed_files,
    )


def scan_weekly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the weekly text files with its file name, line index, file date and layout."""
    lines = read_lines(
        spark, list_weekly_files(spark, unpack_weekly_files(spark, data_dir))
    )
    layout = file_names.layout_for_date(col("file_date")).alias("layout")
    return lines.select(
        "file_name", col("line_no").alias("line_index"), "file_date", layout, "raw_line"
    )


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines in either file layout into typed cumulative readings."""
    return parsing.select_readings(
        parsing.parse_lines(_read_weekly_lines(spark, data_dir))
    )


def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unparseable lines and readings to the quarantine table and return its contents."""
    warehouse = create_working_warehouse(spark, data_dir)
    warehouse.replace(
        REJECTS,
        parsing.select_rejects(
            parsing.parse_lines(_read_weekly_lines(spark, data_dir))
        ),
    )
    warehouse.commit()
    return warehouse.read(REJECTS)


def file_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each weekly file for review before loading."""
    return parsing.profile_files(_read_weekly_lines(spark, data_dir))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dated history of each station's name, lines and division from the weekly files."""
    return parsing.build_label_history(_read_weekly_lines(spark, data_dir))


def _read_weekly_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.weekly_lines(
        repartition_if_small(read_table(spark, data_dir, "weekly_lines"), "line_no")
    )
