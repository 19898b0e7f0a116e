"""Read Parquet datasets and create small in-memory DataFrames with explicit schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatetally import schemas

SCHEMAS = {
    "weekly_lines": schemas.WEEKLY_LINES,
    "corrected_lines": schemas.WEEKLY_LINES,
    "readings": schemas.READINGS,
    "index_pages": schemas.INDEX_PAGES,
    "landed_files": schemas.LANDED_FILES,
    "station_map": schemas.STATION_MAP,
    "issue_labels": schemas.ISSUE_LABELS,
    "stations": schemas.STATIONS,
    "devices": schemas.DEVICES,
    "turnstile_counts": schemas.TURNSTILE_COUNTS,
    "previous_readings": schemas.PREVIOUS_READINGS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few rows, such as one per file."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
