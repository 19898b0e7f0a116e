"""Download weekly files that are linked from index pages but missing from the download folder."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gatetally import schemas
from gatetally.operators import manifest
from gatetally.rules import DEFAULT_DATES, DateRange, NoFilesInRange
from gatetally.sources.publishers import Publisher
from gatetally.sources.tables import create_small_df
from gatetally.sources.text import count_lines, list_weekly_files

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = schemas.schema(
    file_name=schemas.TEXT,
    file_date=schemas.DATE,
    status=schemas.TEXT,
    byte_count=schemas.BIGINT,
)


def download(
    pages: DataFrame,
    publisher: Publisher,
    folder: str,
    dates: DateRange = DEFAULT_DATES,
    external_listing: DataFrame | None = None,
) -> DataFrame:
    """Fetch the linked files in the date range that are in neither ``folder`` nor ``external_listing``.

    Returns one row per linked file, with a ``status`` of 'present', 'fetched' or 'unavailable'. Line and byte
    counts are taken from the fetched files as written. Only distinct file names, at most one per day of the range,
    are collected to the driver.
    """
    spark = pages.sparkSession
    in_range = dates.covers(col("file_date"))
    links = (
        manifest.get_published_files(pages)
        .where(in_range)
        .select("file_name", "file_date", "file_url")
        .collect()
    )
    if not links:
        raise NoFilesInRange(f"no page links a weekly file dated from {dates}")

    existing_names = {file.name for file in list_weekly_files(spark, folder, dates)}
    if external_listing is not None:
        existing_names |= {
            row.file_name
            for row in manifest.get_landed_weekly_files(external_listing)
            .where(in_range)
            .collect()
        }
    missing_urls = {
        link.file_name: link.file_url
        for link in links
        if link.file_name not in existing_names
    }
    fetched_names = set(publisher(missing_urls, folder)) if missing_urls else set()
    log.info(
        "%d files linked, %d missing, %d fetched",
        len(links),
        len(missing_urls),
        len(fetched_names),
    )

    fetched_files = {
        file.name: file
        for file in list_weekly_files(spark, folder, dates)
        if file.name in fetched_names
    }
    outcomes = [
        (
            (name, file_date, "fetched", fetched_files[name].size_bytes)
            if name in fetched_files
            else (
                name,
                file_date,
                "present" if name in existing_names else "unavailable",
                None,
            )
        )
        for name, file_date, _ in links
    ]
    return (
        create_small_df(spark, outcomes, _OUTCOME_SCHEMA)
        .join(count_lines(spark, list(fetched_files.values())), "file_name", "left")
        .select("file_name", "file_date", "status", "line_count", "byte_count")
    )
