"""Warehouse tables: stations, devices, counts, carry-over state, and the auxiliary tables maintained by the load."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from gatetally import schemas
from gatetally.functions.numbers import zero_if_null
from gatetally.operators import dimensions
from gatetally.operators.numbering import with_unused_ids
from gatetally.scratch import materialize
from gatetally.session import run_concurrently, compute_task_count
from gatetally.sources.store import Table, TableStore
from gatetally.sources.views import StoreViews

STATIONS = Table("stations", schemas.STATIONS)
DEVICES = Table("devices", schemas.DEVICES)
COUNTS = Table("turnstile_counts", schemas.TURNSTILE_COUNTS, "file_date")
STATE = Table("previous_readings", schemas.PREVIOUS_READINGS)
MAIN_TABLES = (STATIONS, DEVICES, COUNTS, STATE)

# Catalog view names for the main tables.
PUBLISHED_NAMES = {
    "station": STATIONS,
    "device": DEVICES,
    "turnstile": COUNTS,
    "previous": STATE,
}

# Quarantine table for lines and readings that could not be parsed.
REJECTS = Table("rejects", schemas.REJECTS, "file_date")

# All parsed rows, retained so that a week can be reprocessed when the previous week arrives late.
PARSED = Table(
    "parsed_rows",
    StructType(
        [
            *schemas.PARSED_READINGS,
            *(schemas.REJECTS[name] for name in ("reason", "field_count", "raw_line")),
        ]
    ),
    "file_date",
)

# State history: each device's closing reading in every loaded file.
CLOSINGS = Table(
    "closing_readings",
    StructType(
        [*schemas.PARSED_READINGS, *schemas.schema(reading_count=schemas.BIGINT)]
    ),
    "file_date",
)

# Initial state imported with adopted tables, used in place of files that were loaded externally.
OPENING_STATE = Table("opening_state", schemas.PREVIOUS_READINGS)

# Any id below this leaves enough headroom for a billion tasks to allocate 2**33 ids each.
_ID_BLOCK_HEADROOM = 2**59


class Warehouse(TableStore):
    """A warehouse stored in a folder. Missing tables are created empty on the next commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        for table in (*MAIN_TABLES, REJECTS, PARSED, CLOSINGS, OPENING_STATE):
            self.create(table)

    def commit(self) -> None:
        super().commit()
        self.refresh_views()

    def publish(self, namespace: str) -> None:
        """Publish the main tables as the views ``station``, ``device``, ``turnstile`` and ``previous`` in a namespace.

        The namespace is created if missing and recorded in the metadata, so later commits from any session with the
        same catalog refresh the views. Publishing is idempotent, and names used by other objects are rejected.
        """
        self._views(namespace).check_names()
        if namespace not in self.notes.get("namespaces", []):
            self.notes.setdefault("namespaces", []).append(namespace)
            self.commit()
        self._views(namespace).create()

    def refresh_views(self) -> None:
        """Refresh the published views, atomically within each namespace."""
        for namespace in self.notes.get("namespaces", []):
            self._views(namespace).refresh()

    def _views(self, namespace: str) -> StoreViews:
        committed = TableStore(self.spark, self.root)
        return StoreViews(committed, namespace, PUBLISHED_NAMES)

    def adopt(self, tables: Mapping[str, DataFrame]) -> None:
        """Bootstrap a new warehouse by copying externally populated main tables, keyed by table name."""
        if self.version:
            raise FileExistsError(f"{self.root} holds a warehouse already")
        writers = {
            STATIONS.name: [partial(self.replace, STATIONS)],
            DEVICES.name: [partial(self.replace, DEVICES)],
            COUNTS.name: [lambda df: self._store_counts(_repartition_by_file(df))],
            STATE.name: [
                partial(self.replace, STATE),
                partial(self.replace, OPENING_STATE),
            ],
        }
        run_concurrently(
            self.spark,
            *(
                partial(write, df)
                for name, df in tables.items()
                for write in writers[name]
            ),
        )
        self.commit()

    def add_stations(self, observations: DataFrame) -> DataFrame:
        """Insert newly observed stations and return the station table with a ``created`` flag."""
        return self._extend(
            STATIONS,
            dimensions.build_station_inserts(self.read(STATIONS), observations),
        )

    def add_devices(self, observations: DataFrame) -> DataFrame:
        """Insert new stations, then new devices, and return the device table with a ``created`` flag."""
        stations = self.add_stations(observations)
        return self._extend(
            DEVICES,
            dimensions.build_device_inserts(self.read(DEVICES), stations, observations),
        )

    def _extend(self, table: Table, inserts: dimensions.DimensionInserts) -> DataFrame:
        if inserts.ids:
            self.append(table, inserts.rows)
        created = col(table.schema.names[0]).between(
            inserts.ids.start, inserts.ids.stop - 1
        )
        return self.read(table).withColumn("created", created)

    def replace_counts(self, counts: DataFrame, file_dates: Collection[date]) -> None:
        """Overwrite the counts for the given file dates, assigning each row a unique id.

        Normally each task allocates a block of ids above the high-water mark. If adopted ids leave no headroom for
        that, the counts are written an extra time to assign dense ids.
        """
        max_id = self.notes.get("largest_count_id", 0)
        if max_id < _ID_BLOCK_HEADROOM:
            counts = counts.withColumn(
                "count_id", monotonically_increasing_id() + (max_id + 1)
            )
        else:
            counts = with_unused_ids(
                counts.select(COUNTS.schema.names[1:]),
                "count_id",
                self.read(COUNTS),
                max_id,
            )
        self._store_counts(counts, file_dates)

    def _store_counts(
        self, counts: DataFrame, file_dates: Collection[date] | None = None
    ) -> None:
        write_metrics = Observation()
        self.replace(
            COUNTS,
            counts.observe(
                write_metrics, zero_if_null(F.max("count_id")).alias("largest")
            ),
            file_dates,
        )
        self.notes["largest_count_id"] = max(
            write_metrics.get["largest"], self.notes.get("largest_count_id", 0)
        )

    def directory(self) -> DataFrame:
        """Return the device lookup with station keys and attributes, materialized so the planner knows its size."""
        return materialize(
            dimensions.build_device_lookup(self.read(STATIONS), self.read(DEVICES))
        )

    def keyed_counts(self, file_dates: Collection[date] | None = None) -> DataFrame:
        """Return the stored counts with the ids and natural keys of their devices and stations."""
        counts = dimensions.with_natural_keys(
            self.read(COUNTS, file_dates), self.directory()
        )
        return counts.select("station_id", "device_id", *schemas.DEVICE_COUNTS.names)


def _repartition_by_file(counts: DataFrame) -> DataFrame:
    """Repartition counts by file date, scaling the partition count with the number of rows.

    A rebalance never splits the rows that one task read for a file date, and counts stored by date arrive in long runs.
    """
    spark = counts.sparkSession
    num_tasks = compute_task_count(spark, counts.count())
    if num_tasks <= 1:
        return counts.hint("rebalance", "file_date")
    return counts.repartitionByRange(
        max(num_tasks, spark.sparkContext.defaultParallelism), "file_date", "count_id"
    )
