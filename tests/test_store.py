from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gatetally.schemas import BIGINT, DATE, schema
from gatetally.scratch import materialize, scratch_scope, get_checkpoint_dir
from gatetally.sources.store import Table, TableStore
from gatetally.sources.tables import create_small_df
from tests.builders import file_date
from tests.compare import collect_sorted_rows

WEEKS_TABLE = Table("weeks", schema(week=DATE, value=BIGINT), "week")
ONE = file_date(0)
TWO = file_date(7)
THREE = file_date(14)


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace(
        WEEKS_TABLE, create_small_df(spark, [(ONE, 1), (TWO, 2)], WEEKS_TABLE.schema)
    )
    store.commit()
    return store


def test_writes_and_metadata_are_invisible_until_committed(spark, store):
    store.append(WEEKS_TABLE, create_small_df(spark, [(ONE, 3)], WEEKS_TABLE.schema))
    store.notes["done"] = True
    old_snapshot = TableStore(spark, store.root)
    store.commit()
    new_snapshot = TableStore(spark, store.root)
    assert (
        collect_sorted_rows(old_snapshot.read(WEEKS_TABLE)),
        old_snapshot.notes,
    ) == ([(ONE, 1), (TWO, 2)], {})
    assert (
        collect_sorted_rows(new_snapshot.read(WEEKS_TABLE)),
        new_snapshot.notes,
    ) == ([(ONE, 1), (ONE, 3), (TWO, 2)], {"done": True})


def test_replace_can_empty_partition_and_reports_old_path_without_deleting_it(
    spark, store
):
    [old_path] = store.paths(WEEKS_TABLE, [TWO])
    store.replace(
        WEEKS_TABLE,
        create_small_df(spark, [(THREE, 3)], WEEKS_TABLE.schema),
        [TWO, THREE],
    )
    assert collect_sorted_rows(store.read(WEEKS_TABLE)) == [(ONE, 1), (THREE, 3)]
    assert store.unused_paths() == [f"file:{old_path}"]
    assert Path(old_path).is_dir()


def test_merge_rewrites_only_affected_partitions(spark, store):
    unaffected_paths = store.paths(WEEKS_TABLE, [ONE])
    updates_df = create_small_df(spark, [(TWO, 5), (THREE, 1)], WEEKS_TABLE.schema)
    store.merge(
        WEEKS_TABLE,
        updates_df,
        lambda df: df.groupBy("week").agg(F.sum("value").alias("value")),
    )
    assert collect_sorted_rows(store.read(WEEKS_TABLE)) == [
        (ONE, 1),
        (TWO, 7),
        (THREE, 1),
    ]
    assert store.paths(WEEKS_TABLE, [ONE]) == unaffected_paths


def test_rejects_conflicting_concurrent_commit(spark, store):
    concurrent_store = TableStore(spark, store.root)
    store.commit()
    with pytest.raises(FileExistsError):
        concurrent_store.commit()


def test_rejects_schema_mismatch(store):
    with pytest.raises(ValueError, match="is stored as"):
        store.create(replace(WEEKS_TABLE, schema=schema(week=DATE)))


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_path] = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in scoped_path
    assert not Path(scoped_path.removeprefix("file://")).exists()
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
