"""Tests for querying a published warehouse through its four catalog names."""

from itertools import groupby

import pytest
from gatetally.plans.mapping import map_stations
from gatetally.plans.warehouse import PUBLISHED_NAMES, Warehouse
from gatetally.queries.workspace import working_namespace
from tests.builders import parse_series
from tests.compare import collect_sorted_rows

FIRST_EDITION = {"00": "@0 1:100/0 2:110/1 @7 3:130/3"}
SECOND_EDITION = {"00": "@0 1:100/0 2:125/1", "01": "@0 1:5/5"}
FIRST_COUNTS = parse_series("@0 2:10/1 @7 3:20/2")
SECOND_COUNTS = parse_series("@0 2:25/1 @7 3:5/2")


@pytest.fixture
def namespace(spark):
    with working_namespace(spark) as name:
        yield name


def counts(session, namespace):
    return collect_sorted_rows(
        session.sql(f"SELECT file_date, ts, entries, exits FROM {namespace}.turnstile")
    )


def test_publish_is_idempotent_and_preserves_empty_table_schemas(
    spark, namespace, tmp_path
):
    for root in (str(tmp_path), tmp_path.as_uri()):
        Warehouse(spark, root).publish(namespace)
        assert Warehouse(spark, root).version == 1
    for name, table in PUBLISHED_NAMES.items():
        published_df = spark.table(f"{namespace}.{name}")
        assert published_df.schema == table.schema and published_df.isEmpty()


def test_publish_rejects_name_conflict_with_existing_view(spark, namespace, tmp_path):
    spark.sql(f"CREATE VIEW {namespace}.previous AS SELECT 1 AS mine")
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path)).publish(namespace)
    assert [
        table.name
        for table in spark.catalog.listTables(namespace)
        if not table.isTemporary
    ] == ["previous"]
