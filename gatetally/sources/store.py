"""A folder-based table store with atomic multi-table commits.

Spark's overwrite modes delete before writing and cover only one table, so an interrupted job can leave counts
inconsistent with their state. Here every write goes to a new folder, and a commit publishes one small file that
lists the current folders of all tables::

    _commits/0000000007.json
    stations/write=3f2a.../part-...parquet
    turnstile_counts/write=9c41.../file_date=2018-01-06/part-...parquet

Nothing is overwritten or deleted. Readers see a consistent snapshot, and uncommitted writes stay invisible.
A store supports one writer at a time.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gatetally.sources.filesystem import FileSystem
from gatetally.sources.tables import create_empty_df


@dataclass(frozen=True)
class Table:
    """A table definition. Partition values are dates or longer periods, and never null."""

    name: str
    schema: StructType
    partition_by: str | None = None


class TableStore:
    """A snapshot of the tables under ``root`` at the latest commit, plus this instance's uncommitted writes.

    ``notes`` holds JSON-serializable job metadata and is committed with the tables. Reopen the store after
    a failure.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        last_commit = self._files.last_match(f"{self.root}/_commits/*.json")
        snapshot = (
            json.loads(self._files.read_bytes(last_commit.path)) if last_commit else {}
        )
        self.version: int = snapshot.get("version", 0)
        self.notes: dict[str, Any] = snapshot.get("notes", {})
        self._schemas: dict[str, str] = snapshot.get("schemas", {})
        self._folders: dict[str, list[str]] = snapshot.get("folders", {})

    def create(self, table: Table) -> None:
        """Create the table if it does not exist. Raise ValueError if its stored schema differs."""
        declared_schema = table.schema.simpleString()
        if self._schemas.setdefault(table.name, declared_schema) != declared_schema:
            raise ValueError(
                f"{table.name} is stored as {self._schemas[table.name]}, not {declared_schema}"
            )
        self._folders.setdefault(table.name, [])

    def folders(self, table: Table) -> list[str]:
        """Return the current folders relative to the table root, such as ``write=9c41.../file_date=2018-01-06``."""
        return self._folders.get(table.name, [])

    def paths(self, table: Table, partitions: Collection | None = None) -> list[str]:
        """Return the table's data paths, optionally limited to the given partitions."""
        folders = self.folders(table)
        if partitions is not None:
            folders = _filter_partition_folders(folders, partitions)
        return [f"{self.root}/{table.name}/{folder}" for folder in folders]

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the table's current snapshot. Later writes don't change the result."""
        paths = self.paths(table, partitions)
        if not paths:
            return create_empty_df(self.spark, table.schema)
        rows = (
            self.spark.read.schema(table.schema)
            .option("basePath", f"{self.root}/{table.name}")
            .parquet(*paths)
        )
        return rows.select(table.schema.names)

    def append(self, table: Table, rows: DataFrame) -> None:
        self.replace(table, rows, partitions=())

    def replace(
        self, table: Table, rows: DataFrame, partitions: Collection | None = None
    ) -> None:
        """Replace the whole table or the given partitions with ``rows``, even if that leaves a partition empty."""
        self.create(table)
        new_folders = self._write(table, rows)
        folders = self._folders[table.name]
        replaced_folders = (
            folders
            if partitions is None
            else _filter_partition_folders(folders, partitions)
        )
        self._folders[table.name] = sorted(
            {*folders, *new_folders} - {*replaced_folders}
        )

    def merge(
        self, table: Table, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite only the affected partitions, applying ``merge_fn`` to the union of their existing and new rows.

        ``rows`` is evaluated twice; materialize it first if it is expensive to compute.
        """
        rows = rows.select(table.schema.names)
        affected_partitions = get_partition_values(rows, table.partition_by)
        self.replace(
            table,
            merge_fn(self.read(table, affected_partitions).unionByName(rows)),
            affected_partitions,
        )

    def commit(self) -> None:
        """Commit all writes atomically. Raise FileExistsError if another writer has committed in the meantime."""
        version = self.version + 1
        snapshot = {
            "version": version,
            "schemas": self._schemas,
            "folders": self._folders,
            "notes": self.notes,
        }
        staging_path = f"{self.root}/_commits/{uuid4().hex}.draft"
        self._files.write_bytes(staging_path, json.dumps(snapshot, indent=1).encode())
        self._files.publish(staging_path, f"{self.root}/_commits/{version:010d}.json")
        self.version = version

    def unused_paths(self) -> list[str]:
        """List folders that the current snapshot does not reference. They are safe to delete once no job is running."""
        unused = []
        for name, folders in self._folders.items():
            current_folders, current_writes = set(folders), {
                folder.partition("/")[0] for folder in folders
            }
            for write_folder in self._files.entries(f"{self.root}/{name}"):
                if write_folder.name not in current_writes:
                    unused.append(write_folder.path)
                elif write_folder.name not in current_folders:
                    partitions = (
                        entry
                        for entry in self._files.entries(write_folder.path)
                        if entry.is_folder
                    )
                    unused += [
                        entry.path
                        for entry in partitions
                        if f"{write_folder.name}/{entry.name}" not in current_folders
                    ]
        return unused

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        folder = f"write={uuid4()}"
        path = f"{self.root}/{table.name}/{folder}"
        rows.select(table.schema.names).write.parquet(
            path, partitionBy=table.partition_by
        )
        if table.partition_by is None:
            return [folder]
        return [
            f"{folder}/{entry.name}"
            for entry in self._files.entries(path)
            if entry.is_folder
        ]


def get_partition_values(rows: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a date or period column. The date range bounds their cardinality."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())


def _filter_partition_folders(folders: list[str], partitions: Collection) -> list[str]:
    partition_values = {str(value) for value in partitions}
    return [
        folder for folder in folders if folder.rpartition("=")[2] in partition_values
    ]
