"""Sources of weekly files: the publisher's website or an archive table of raw lines."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from http.client import IncompleteRead
from urllib.error import HTTPError, URLError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, localtimestamp, udf

from gatetally import schemas
from gatetally.scratch import materialize
from gatetally.session import run_concurrently
from gatetally.shipping import ship_package
from gatetally.sources.tables import create_small_df
from gatetally.sources.text import write_text_files, write_text_stream

Publisher = Callable[[Mapping[str, str], str], list[str]]
"""Takes URLs keyed by file name and a target folder. Writes the available files in full and returns their names."""

_TIMEOUT_SECONDS = 120
_CHUNK_BYTES = 2**20
_NOT_FOUND_STATUS_CODES = (404, 410)


def create_archive_publisher(lines: DataFrame) -> Publisher:
    """Create a publisher that reconstructs files from a DataFrame of archived lines."""
    return lambda urls_by_name, folder: write_text_files(
        lines.where(col("file_name").isin(list(urls_by_name))), folder
    )


def web_publisher(spark: SparkSession, max_connections: int = 8) -> Publisher:
    """Create a publisher that downloads files by URL, at most ``max_connections`` at a time.

    Each response is read and written by the same task, so a file is stored once and never sorted or held in memory.
    Dead links and empty responses produce no file. Any other error, including a truncated transfer, fails the task so
    that Spark retries it. If retries are exhausted, the error is raised after all other downloads finish.
    """

    def download_file(url: str, folder: str, name: str) -> bool:
        chunks = spark.range(1, numPartitions=1).mapInArrow(
            partial(_stream_url, url), "lines binary"
        )
        return write_text_stream(
            chunks.select(col("lines").cast("string")), folder, name
        )

    def download_files(urls_by_name: Mapping[str, str], folder: str) -> list[str]:
        ship_package(spark)
        downloads = (
            partial(download_file, url, folder, name)
            for name, url in urls_by_name.items()
        )
        return [
            name
            for name, downloaded in zip(
                urls_by_name,
                run_concurrently(spark, *downloads, at_once=max_connections),
            )
            if downloaded
        ]

    return download_files


def fetch_index_pages(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """Fetch the publisher's index pages once. ``html`` is null for a page that doesn't exist."""
    ship_package(spark)
    urls_df = create_small_df(
        spark,
        enumerate(urls, 1),
        schemas.schema(page_id=schemas.BIGINT, url=schemas.TEXT),
    )
    html = udf(_fetch_page_text, "string", useArrow=True)("url")
    return materialize(
        urls_df.withColumns({"fetched_at": localtimestamp(), "html": html})
    )


def _open(url: str):
    """Open a URL and return the response, or None if the resource is not found."""
    try:
        return urlopen(url, timeout=_TIMEOUT_SECONDS)
    except URLError as error:
        not_found = (
            error.code in _NOT_FOUND_STATUS_CODES
            if isinstance(error, HTTPError)
            else isinstance(error.reason, FileNotFoundError)
        )
        if not_found:
            return None
        raise


def _fetch_page_text(url: str) -> str | None:
    response = _open(url)
    if response is None:
        return None
    with response:
        return response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


def _stream_url(url: str, _: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    response = _open(url)
    if response is not None:
        with response:
            yield from _iter_line_batches(response)


def _iter_line_batches(response) -> Iterator[pa.RecordBatch]:
    """Yield single-row batches, each holding a chunk of complete lines without the trailing newline."""
    received_bytes = 0
    while chunk := response.read(_CHUNK_BYTES) + response.readline():
        yield pa.record_batch({"lines": [chunk.removesuffix(b"\n")]})
        received_bytes += len(chunk)
    missing_bytes = (
        int(response.headers.get("Content-Length", received_bytes)) - received_bytes
    )
    if missing_bytes > 0:
        raise IncompleteRead(b"", missing_bytes)
