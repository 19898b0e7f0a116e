"""Track which weekly files are published, which have landed and which still need to be fetched.

A weekly file's name encodes a date within one century, so there are at most 36,525 of them. That bounds every
window in this module, since they all run over distinct file names.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_sort,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    lit,
    next_day,
    posexplode,
    regexp_extract,
    sequence,
    transform,
    unix_date,
    when,
)

from gatetally.functions import file_names, markup
from gatetally.functions.numbers import zero_if_null
from gatetally.operators.evaluation import with_columns_no_pushdown
from gatetally.rules import DateRange, NoFilesInRange


def extract_link_occurrences(pages: DataFrame) -> DataFrame:
    """Return one row per anchor linking to a weekly file, with the page's columns and the anchor's index."""
    anchors = pages.withColumn("folder", regexp_extract("url", r"(?s)\A.*/", 0)).select(
        "*",
        posexplode(markup.extract_anchor_attributes(col("html"))).alias(
            "anchor_no", "anchor"
        ),
    )
    links = anchors.withColumn("href", markup.href(col("anchor"))).withColumns(
        {
            "file_name": file_names.base_name(col("href")),
            "file_url": concat("folder", "href"),
        }
    )
    dated_links = with_columns_no_pushdown(
        links, {"file_date": file_names.file_date(col("file_name"))}
    )
    return dated_links.where(col("file_date").isNotNull()).drop(
        "html", "anchor", "folder"
    )


def extract_file_links(pages: DataFrame) -> DataFrame:
    """Return each page's distinct links to weekly files, with their occurrence counts.

    Pages are deduplicated by counting distinct anchor indexes, which avoids shuffling their HTML.
    """
    return (
        extract_link_occurrences(pages)
        .groupBy("page_id", "href", "file_name", "file_date", "file_url")
        .agg(count_distinct("anchor_no").alias("occurrences"))
    )


def get_published_files(pages: DataFrame) -> DataFrame:
    """Return one row per linked file, with its lexicographically smallest URL and when it was first and last seen."""
    return (
        extract_link_occurrences(pages)
        .groupBy("file_name", "file_date")
        .agg(
            F.min("file_url").alias("file_url"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def get_landed_weekly_files(listing: DataFrame) -> DataFrame:
    """Return the weekly files at the top level of the directory listing."""
    files = listing.select(
        col("file_path").alias("file_name"),
        file_names.file_date(col("file_path")).alias("file_date"),
        "size_bytes",
    )
    return files.where(col("file_date").isNotNull())


def exclude_landed_files(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the rows whose ``file_name`` is not in the landing directory."""
    return files.join(get_landed_weekly_files(listing), "file_name", "left_anti")


def load_order(listing: DataFrame, date_range: DateRange) -> DataFrame:
    """Return all landed weekly files, numbering those in range by date. Raise ``NoFilesInRange`` if none qualify."""
    files = get_landed_weekly_files(listing).withColumn(
        "in_range", date_range.covers(col("file_date"))
    )
    if files.where("in_range").isEmpty():
        raise NoFilesInRange(f"no landed file is dated from {date_range}")
    row_number = F.row_number().over(
        Window.partitionBy("in_range").orderBy("file_date")
    )
    return files.withColumn("load_order", when(col("in_range"), row_number))


def count_links_per_page(
    pages: DataFrame, listing: DataFrame, date_range: DateRange
) -> DataFrame:
    """Count each page's weekly file links, in-range links, and in-range files that have not landed."""
    in_range = date_range.covers(col("file_date"))
    landed = get_landed_weekly_files(listing).select(
        "file_name", lit(True).alias("landed")
    )
    link_counts = (
        extract_link_occurrences(pages)
        .groupBy("page_id", "file_name", "file_date")
        .agg(count_distinct("anchor_no").alias("links"))
        .join(landed, "file_name", "left")
    )
    return (
        link_counts.unionByName(pages.select("page_id"), allowMissingColumns=True)
        .groupBy("page_id")
        .agg(
            zero_if_null(F.sum("links")).alias("links_found"),
            zero_if_null(F.sum(when(in_range, col("links")))).alias("links_in_range"),
            count_if(in_range & col("landed").isNull()).alias("files_new"),
        )
    )


def find_missing_weeks(pages: DataFrame, listing: DataFrame) -> DataFrame:
    """Find Saturdays with no landed file, between the earliest and latest published or landed dates.

    ``breaks_baseline`` flags a gap's last week if the next file has landed and therefore has no baseline.
    """
    published = extract_link_occurrences(pages).select(
        "file_date", lit(True).alias("published")
    )
    landed = get_landed_weekly_files(listing).select(
        "file_date", lit(True).alias("landed")
    )
    date_summary = published.unionByName(landed, allowMissingColumns=True).agg(
        next_day(date_sub(F.min("file_date"), 1), "Saturday").alias("first"),
        F.max("file_date").alias("last"),
        collect_set(when(col("published"), col("file_date"))).alias("published_dates"),
        collect_set(when(col("landed"), col("file_date"))).alias("landed_dates"),
    )
    weeks = sequence(unix_date("first"), unix_date("last"), lit(7))
    missing_weeks = (
        date_summary.where(col("first") <= col("last"))
        .withColumn(
            "missing",
            array_except(transform(weeks, date_from_unix_date), "landed_dates"),
        )
        .select("*", posexplode(array_sort("missing")).alias("missing_no", "file_date"))
    )
    gap_weeks = count("*").over(Window.partitionBy("gap")).cast("int")
    flagged_weeks = missing_weeks.select(
        "file_date",
        array_contains("published_dates", col("file_date")).alias("published"),
        array_contains("landed_dates", date_add("file_date", 7)).alias(
            "breaks_baseline"
        ),
        date_sub("file_date", col("missing_no") * 7).alias("gap"),
    )
    return flagged_weeks.withColumn("gap_weeks", gap_weeks).drop("gap")
