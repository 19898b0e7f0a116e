"""Catalog views that expose the current snapshot of a store's tables to Spark SQL.

Each view selects from an external Parquet table, ``NAME_editions``, whose partitions are all the folders the view
has ever exposed. The views look up their current folders in the single-row view ``current_editions``, so one
``ALTER VIEW`` updates them all atomically. That row is constant and the filter uses only partition columns, so other
folders are never scanned, and a query's own date filter prunes partitions as usual.
"""

from collections.abc import Mapping
from hashlib import sha1

from gatetally.sources.filesystem import FileSystem
from gatetally.sources.store import Table, TableStore

_SOURCE = "gatetally.source"
_SHOWN = "gatetally.shown"
_CURRENT_EDITIONS = "current_editions"


class StoreViews:
    """Manages the catalog views in a namespace for the given tables of ``store``."""

    def __init__(
        self, store: TableStore, namespace: str, tables: Mapping[str, Table]
    ) -> None:
        self._spark, self._tables = store.spark, tables
        self._folders = {name: store.folders(table) for name, table in tables.items()}
        self._namespace = ".".join(map(_quote_identifier, namespace.split(".")))
        self._source = FileSystem(store.spark, store.root).qualified(store.root)
        self._mark = f"TBLPROPERTIES ('{_SOURCE}' = {sql_text(self._source)})"
        self._current = self._full_name(_CURRENT_EDITIONS)

    def check_names(self) -> None:
        """Raise FileExistsError if a name conflicts with a catalog object that does not belong to this store."""
        for name in (
            self._current,
            *map(self._full_name, self._tables),
            *map(self._editions, self._tables),
        ):
            if (
                self._spark.catalog.tableExists(name)
                and self._properties(name).get(_SOURCE) != self._source
            ):
                raise FileExistsError(f"{name} exists and does not show {self._source}")

    def create(self) -> None:
        """Create any missing catalog objects and point the views at the current snapshot."""
        self._spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self._namespace}")
        for name in self._tables:
            self._declare_editions(name)
            self._add_partitions(name)
        self._spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self._current} {self._mark} AS {self._listing()}"
        )
        self.refresh()
        for name in self._tables:
            self._declare_view(name)

    def refresh(self) -> None:
        """Point the views at the current snapshot, skipping those that are up to date or missing from this catalog."""
        properties = self._properties(self._current)
        digest = sha1(self._listing().encode()).hexdigest()
        if properties.get(_SOURCE) != self._source or properties.get(_SHOWN) == digest:
            return
        for name in self._tables:
            self._add_partitions(name)
        self._spark.sql(f"ALTER VIEW {self._current} AS {self._listing()}")
        self._spark.sql(
            f"ALTER VIEW {self._current} SET TBLPROPERTIES ('{_SHOWN}' = '{digest}')"
        )

    def _declare_editions(self, name: str) -> None:
        table = self._tables[name]
        columns = f"{table.schema.toDDL()}, write STRING"
        partition_columns = ", ".join(_get_partition_columns(table))
        location = sql_text(f"{self._source}/{table.name}")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._editions(name)} ({columns}) USING parquet"
            f" PARTITIONED BY ({partition_columns}) LOCATION {location} {self._mark}"
        )

    def _declare_view(self, name: str) -> None:
        table = self._tables[name]
        columns = ", ".join(map(_quote_identifier, table.schema.names))
        folder_expr = " || '/' || ".join(
            f"'{column}=' || {column}" for column in _get_partition_columns(table)
        )
        is_current = f"array_contains((SELECT {_quote_identifier(name)} FROM {self._current}), {folder_expr})"
        self._spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self._full_name(name)} {self._mark}"
            f" AS SELECT {columns} FROM {self._editions(name)} WHERE {is_current}"
        )

    def _add_partitions(self, name: str) -> None:
        if (
            self._folders[name]
            and self._properties(self._editions(name)).get(_SOURCE) == self._source
        ):
            partitions = " ".join(
                f"PARTITION ({_format_partition_spec(folder)})"
                for folder in self._folders[name]
            )
            self._spark.sql(
                f"ALTER TABLE {self._editions(name)} ADD IF NOT EXISTS {partitions}"
            )

    def _listing(self) -> str:
        """Build a single-row query that lists each view's current folders."""
        folder_literals = {
            name: ", ".join(map(sql_text, folders))
            for name, folders in self._folders.items()
        }
        columns = (
            f"CAST(array({folders}) AS ARRAY<STRING>) AS {_quote_identifier(name)}"
            for name, folders in folder_literals.items()
        )
        return f"SELECT {', '.join(columns)}"

    def _full_name(self, name: str) -> str:
        return f"{self._namespace}.{_quote_identifier(name)}"

    def _editions(self, name: str) -> str:
        return self._full_name(f"{name}_editions")

    def _properties(self, name: str) -> dict[str, str]:
        exists = self._spark.catalog.tableExists(name)
        return (
            dict(self._spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
            if exists
            else {}
        )


def sql_text(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _get_partition_columns(table: Table) -> list[str]:
    return ["write", table.partition_by] if table.partition_by else ["write"]


def _format_partition_spec(folder: str) -> str:
    return ", ".join(
        f"{name} = {sql_text(value)}"
        for name, value in (segment.split("=") for segment in folder.split("/"))
    )
