"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gatetally.llm.queries import SCHEMAS
from gatetally.sources.tables import create_small_df, table_path
from tests.compare import collect_sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï ÇØDÉ 漢字 🙂 a b",
    "nul\0byte\r\nand\x0bbreaks\x0c",
    "x" * 70_000,
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, StructType.fromDDL(schema))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.withColumns({name: lit(name) for name in names})


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(f"FROM ({sql}) ORDER BY ALL NULLS FIRST")
        assert actual_df.columns == expected.columns
        assert collect_sorted_rows(actual_df) == expected.fetchall()
