"""Read and write folders of weekly text files, preserving line order regardless of file size."""

import logging
import math
import os
import posixpath
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce
from hashlib import sha1
from itertools import accumulate
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    struct,
    when,
)

from gatetally import schemas
from gatetally.functions import file_names
from gatetally.functions.numbers import zero_if_null
from gatetally.rules import ALL_DATES, DateRange
from gatetally.scratch import materialize
from gatetally.session import overridden, run_concurrently
from gatetally.sources.filesystem import FileSystem
from gatetally.sources.tables import create_empty_df

log = logging.getLogger(__name__)

LINES_SCHEMA = schemas.schema(
    file_name=schemas.TEXT,
    file_date=schemas.DATE,
    line_no=schemas.BIGINT,
    raw_line=schemas.TEXT,
)

# Each split's offset record takes about 100 bytes; above this limit, use a shuffle join instead of a broadcast.
_MAX_BROADCAST_SPLITS = 1_000_000

# Maximum file name length on common file systems.
_MAX_NAME_BYTES = 255

# Bytes per task: an average for scan and sort tasks, and an upper limit for copy tasks.
TASK_BYTES_CONFIG_KEY = "spark.gatetally.text.bytesPerTask"
_DEFAULT_TASK_BYTES = 32 * 2**20

# Per-line overhead of the sort key (file name hash and line number).
_SORT_KEY_BYTES = 48


class WeeklyFile(NamedTuple):
    file_date: date
    name: str
    path: str
    size_bytes: int
    modified_ms: int


def list_weekly_files(
    spark: SparkSession, folder: str, date_range: DateRange = ALL_DATES
) -> list[WeeklyFile]:
    """List a folder's weekly files within the date range, oldest first. Subfolders and other files are ignored."""
    files = []
    for entry in FileSystem(spark, folder).entries(folder):
        file_date = file_names.date_in_name(entry.name)
        if file_date and file_date in date_range and not entry.is_folder:
            files.append(
                WeeklyFile(
                    file_date,
                    entry.name,
                    entry.path,
                    entry.size_bytes,
                    entry.modified_ms,
                )
            )
    return sorted(files)


def read_lines(spark: SparkSession, files: Sequence[WeeklyFile]) -> DataFrame:
    """Read every line unchanged, with its file name, file date and zero-based ``line_no``.

    The text is read once and materialized. Spark reads large files in splits and does not provide line numbers, so
    each line's position is offset by the line counts of the preceding splits.
    """
    if not files:
        return create_empty_df(spark, LINES_SCHEMA)
    lines, max_splits = _scan(spark, files)
    return _add_line_numbers(materialize(lines), files, max_splits)


@contextmanager
def scanning(spark: SparkSession, files: Sequence[WeeklyFile]) -> Iterator[DataFrame]:
    """Yield the same rows as ``read_lines`` without materializing them. Use only inside the ``with`` block.

    An initial scan only computes split statistics, which is cheaper than materializing the lines. Inside the block,
    both scans use the same split boundaries even if the cluster is resized. The task count scales with input size.
    """
    if not files:
        yield create_empty_df(spark, LINES_SCHEMA)
        return
    config_key = "spark.sql.files.minPartitionNum"
    min_partitions = int(
        spark.conf.get(config_key, None) or spark.sparkContext.defaultParallelism
    )
    required_partitions = math.ceil(
        sum(file.size_bytes for file in files) / _get_task_bytes(spark)
    )
    with overridden(spark, config_key, str(max(min_partitions, required_partitions))):
        lines, max_splits = _scan(spark, files)
        yield _add_line_numbers(lines, files, max_splits)


def _scan(spark: SparkSession, files: Sequence[WeeklyFile]) -> tuple[DataFrame, int]:
    """Return the lines tagged with their split and sequence number, and an upper bound on the split count."""
    text_df = spark.read.text([file.path for file in files])
    lines = text_df.select(
        "_metadata.file_name",
        struct("_metadata.file_block_start", "_metadata.file_block_length").alias(
            "split"
        ),
        monotonically_increasing_id().alias("serial"),
        "value",
    )
    return lines, text_df.rdd.getNumPartitions() + len(files)


def _add_line_numbers(
    lines: DataFrame, files: Sequence[WeeklyFile], max_splits: int
) -> DataFrame:
    splits = _compute_split_stats(lines)
    if max_splits <= _MAX_BROADCAST_SPLITS:
        splits = broadcast(splits)
    offset_from_end = col("last_serial") - col("serial")
    line_no = when(
        offset_from_end.between(0, col("length") - 1),
        col("last_line_no") - offset_from_end,
    )
    file_changed_error = raise_error(
        concat("file_name", lit(" changed while it was being read"))
    )
    columns = {
        "line_no": line_no.otherwise(file_changed_error),
        "raw_line": _restore_byte_order_mark(lines.sparkSession, files),
    }
    return (
        lines.join(splits, ["file_name", "split"], "left")
        .withColumns(columns)
        .select(LINES_SCHEMA.names)
    )


def _compute_split_stats(lines: DataFrame) -> DataFrame:
    splits = lines.groupBy("file_name", "split").agg(
        count("*").alias("length"), F.max("serial").alias("last_serial")
    )
    last_line_no = (
        F.sum("length").over(Window.partitionBy("file_name").orderBy("split")) - 1
    )
    return splits.withColumns(
        {
            "file_date": file_names.file_date(col("file_name")),
            "last_line_no": last_line_no,
        }
    )


def _restore_byte_order_mark(
    spark: SparkSession, files: Sequence[WeeklyFile]
) -> Column:
    """Return the raw line, restoring the byte order mark (BOM) that Spark strips from a file's first line."""
    fs = FileSystem(spark, files[0].path)
    bom_file_names = [
        file.name
        for file in files
        if fs.read_bytes(file.path, len(BOM_UTF8)) == BOM_UTF8
    ]
    is_bom_stripped = col("file_name").isin(bom_file_names) & (col("line_no") == 0)
    return when(is_bom_stripped, concat(lit(BOM_UTF8.decode()), "value")).otherwise(
        col("value")
    )


def count_lines(spark: SparkSession, files: Sequence[WeeklyFile]) -> DataFrame:
    """Return ``file_name`` and ``line_count`` for each non-empty file."""
    if files:
        lines = spark.read.text([file.path for file in files]).select(
            "_metadata.file_name"
        )
    else:
        lines = create_empty_df(spark, LINES_SCHEMA)
    return lines.groupBy("file_name").agg(count("*").alias("line_count"))


def write_text_files(
    lines: DataFrame, folder: str, supersede: bool = False
) -> list[str]:
    """Write ``(file_name, line_no, raw_line)`` as one UTF-8 file per name, and return the names written.

    Each file is staged and renamed only once complete. Existing files are skipped or, with ``supersede``, moved to
    the ``_superseded`` subfolder and replaced. Invalid file names are skipped with a warning. The number of sort
    tasks scales with input size. The sorted part files are then merged by file system concatenation or, on a mounted
    disk, by parallel tasks that each copy a bounded byte range. If neither is supported, a single task copies each
    file.
    """
    spark = lines.sparkSession
    fs = FileSystem(spark, folder)
    line_bytes = zero_if_null(octet_length("raw_line")) + _SORT_KEY_BYTES
    sizes = dict(lines.groupBy("file_name").agg(F.sum(line_bytes)).collect())
    names = sorted(sizes)
    if invalid_names := [name for name in names if not _is_valid_file_name(name)]:
        log.warning("no file directly inside %s can be named %s", folder, invalid_names)
    names = [
        name
        for name in filter(_is_valid_file_name, names)
        if supersede or not fs.exists(f"{folder}/{name}")
    ]
    backup_folder = f"{folder}/_superseded/{uuid4().hex}"

    with fs.temporary_folder(folder, "_incoming") as staging_folder:
        # A mount table does not support concatenation, but the underlying file system may.
        resolved_folder = fs.resolved(staging_folder)
        merge_parts, part_format = _choose_merge_strategy(spark, resolved_folder)
        # Partition by hash, because a file name may not be preserved as a partition folder name.
        lines = lines.where(col("file_name").isin(names)).withColumn(
            "file", F.sha1("file_name")
        )
        sorted_lines = _range_partition_and_sort(
            lines, sum(sizes[name] for name in names)
        )
        writer = _create_part_writer(
            sorted_lines.select("file", "raw_line")
        ).partitionBy("file")
        writer.save(f"{staging_folder}/parts", **part_format)

        def merge_and_publish(name: str) -> None:
            merged_path = posixpath.relpath(
                merge_parts(
                    f"{resolved_folder}/parts/file={sha1(name.encode()).hexdigest()}"
                ),
                resolved_folder,
            )
            if supersede and fs.exists(f"{folder}/{name}"):
                fs.make_folder(backup_folder)
                fs.publish(f"{folder}/{name}", f"{backup_folder}/{name}")
            fs.publish(f"{staging_folder}/{merged_path}", f"{folder}/{name}")

        run_concurrently(
            spark,
            *(partial(merge_and_publish, name) for name in names),
            at_once=spark.sparkContext.defaultParallelism,
        )
    return names


def write_text_stream(lines: DataFrame, folder: str, name: str) -> bool:
    """Stream rows in order through a single task to a staging file, and rename it once complete.

    Return whether a file was written; empty input produces no file.
    """
    fs = FileSystem(lines.sparkSession, folder)
    with fs.temporary_folder(folder, "_incoming") as staging_folder:
        _create_part_writer(lines.coalesce(1)).text(f"{staging_folder}/whole")
        [part_path] = _list_part_files(fs, f"{staging_folder}/whole")
        if has_lines := bool(fs.read_bytes(part_path, 1)):
            fs.publish(part_path, f"{folder}/{name}")
    return has_lines


def _is_valid_file_name(name: str) -> bool:
    return (
        name not in ("", ".", "..")
        and not {"/", "\0"} & set(name)
        and len(name.encode()) <= _MAX_NAME_BYTES
    )


def _get_task_bytes(spark: SparkSession) -> int:
    task_bytes = int(spark.conf.get(TASK_BYTES_CONFIG_KEY, str(_DEFAULT_TASK_BYTES)))
    if task_bytes <= 0:
        raise ValueError(f"{TASK_BYTES_CONFIG_KEY} must be positive, not {task_bytes}")
    return task_bytes


def _range_partition_and_sort(lines: DataFrame, size_bytes: int) -> DataFrame:
    """Sort the lines, scaling the partition count with data size. By default Spark caps it at a fixed number."""
    spark = lines.sparkSession
    required_partitions = math.ceil(size_bytes / _get_task_bytes(spark))
    if required_partitions > 1:
        partitioned_lines = lines.repartitionByRange(
            max(required_partitions, spark.sparkContext.defaultParallelism),
            "file",
            "line_no",
        )
    else:
        partitioned_lines = lines.repartitionByRange("file", "line_no")
    return partitioned_lines.sortWithinPartitions("file", "line_no")


def _create_part_writer(lines: DataFrame) -> DataFrameWriter:
    return lines.write.options(maxRecordsPerFile=0, compression="none", lineSep="\n")


def _list_part_files(files: FileSystem, folder: str) -> list[str]:
    """List a folder's part files, sorted by partition index."""
    parts = [entry for entry in files.entries(folder) if entry.name.startswith("part-")]
    return [
        part.path
        for part in sorted(parts, key=lambda part: int(part.name.split("-")[1]))
    ]


def _choose_merge_strategy(
    spark: SparkSession, folder: str
) -> tuple[Callable[[str], str], dict[str, str]]:
    """Return a function that merges part files under the folder, and the write options it requires."""
    fs = FileSystem(spark, folder)
    if fs.can_concatenate(folder):
        return partial(_concatenate_parts, fs), {"format": "text"}
    if fs.mounted_path(folder):
        return partial(_copy_parts_in_parallel, spark, fs), {"format": "text"}
    return partial(_copy_parts_sequentially, spark, fs), {
        "format": "parquet",
        "compression": "zstd",
    }


def _concatenate_parts(files: FileSystem, folder: str) -> str:
    """Merge a folder's text part files using the file system's concat operation."""
    parts = _list_part_files(files, folder)
    if len(parts) == 1:
        return parts[0]
    files.concatenate(parts, f"{folder}/whole")
    return f"{folder}/whole"


def _copy_parts_in_parallel(spark: SparkSession, files: FileSystem, folder: str) -> str:
    """Merge text part files on a mounted disk, using idempotent tasks that write disjoint byte ranges of one file.

    Parts have similar line counts but can differ in size, so large ones are copied in several chunks.
    """
    parts = _list_part_files(files, folder)
    if len(parts) == 1:
        return parts[0]
    sizes = {entry.path: entry.size_bytes for entry in files.entries(folder)}
    max_chunk_bytes = _get_task_bytes(spark)
    offsets = accumulate((sizes[part] for part in parts), initial=0)
    chunks = [
        (files.mounted_path(part), start, offset + start)
        for part, offset in zip(parts, offsets)
        for start in range(0, sizes[part], max_chunk_bytes)
    ]
    merged_path = files.mounted_path(f"{folder}/whole")

    def read_range(path: str, offset: int, num_bytes: int) -> bytes:
        with open(path, "rb") as source:
            source.seek(offset)
            return source.read(num_bytes)

    def copy_chunk(part_path: str, source_offset: int, target_offset: int) -> None:
        with open(os.open(merged_path, os.O_WRONLY | os.O_DSYNC), "wb") as target:
            target.seek(target_offset)
            target.write(read_range(part_path, source_offset, max_chunk_bytes))

    def verify_chunk(part_path: str, source_offset: int, target_offset: int) -> None:
        """Check for lost writes: mounts that only emulate a disk may keep just the last writer's bytes."""
        expected = read_range(part_path, source_offset, max_chunk_bytes)
        if read_range(merged_path, target_offset, len(expected)) != expected:
            raise OSError(
                f"{merged_path} lost bytes; its mount must let several tasks write to one file"
            )

    files.write_bytes(f"{folder}/whole", b"")
    chunks_rdd = spark.sparkContext.parallelize(chunks, len(chunks))
    chunks_rdd.foreach(lambda chunk: copy_chunk(*chunk))
    chunks_rdd.foreach(lambda chunk: verify_chunk(*chunk))
    return f"{folder}/whole"


def _copy_parts_sequentially(
    spark: SparkSession, files: FileSystem, folder: str
) -> str:
    """Stream a folder's Parquet part files through one task into a text file, without sorting or shuffling."""
    part_dfs = map(
        spark.read.schema("raw_line string").parquet, _list_part_files(files, folder)
    )
    _create_part_writer(reduce(DataFrame.union, part_dfs).coalesce(1)).text(
        f"{folder}/whole"
    )
    return _list_part_files(files, f"{folder}/whole")[0]
