"""Check that task count scales with row count, even with few cores and shuffle partitions. All data is synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gatetally import schemas
from gatetally.plans.warehouse import COUNTS, Warehouse
from gatetally.session import TASK_ROWS_SETTING, shuffles_sized_for, compute_task_count
from gatetally.sources.tables import create_small_df
from gatetally.streaming.files import watch_folder
from tests.builders import file_date, file_name, create_session, write_weekly_files
from tests.compare import collect_sorted_rows

TASK_ROWS = 200


@pytest.fixture
def small_tasks(spark):
    return create_session(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)})


@pytest.fixture
def many(spark) -> int:
    """Return a row count that exceeds the capacity of one task per core."""
    return 3 * TASK_ROWS * spark.sparkContext.defaultParallelism


def build_count_rows(ids: range) -> list[tuple]:
    return [(i, i % 3, i, "REGULAR", 1, 2, file_date(0)) for i in ids]


def get_max_rows_per_task(warehouse_dir: Path) -> int:
    rows_by_task = Counter()
    for part_file in (warehouse_dir / COUNTS.name).glob("write=*/*/part-*.parquet"):
        rows_by_task[
            part_file.parents[1].name, part_file.name.split("-")[1]
        ] += pq.read_metadata(part_file).num_rows
    return max(rows_by_task.values())


def test_adopt_splits_large_partition_across_tasks(small_tasks, tmp_path, many):
    rows = build_count_rows(range(many))
    warehouse = Warehouse(small_tasks, str(tmp_path))

    warehouse.adopt(
        {
            COUNTS.name: create_small_df(
                small_tasks, rows, schemas.TURNSTILE_COUNTS
            ).coalesce(1)
        }
    )

    assert collect_sorted_rows(warehouse.read(COUNTS)) == rows
    assert warehouse.notes["largest_count_id"] == many - 1
    assert get_max_rows_per_task(tmp_path) <= 2 * TASK_ROWS


def test_rejects_zero_rows_per_task(spark):
    with pytest.raises(ValueError, match="must be positive"):
        compute_task_count(create_session(spark, {TASK_ROWS_SETTING: "0"}), 1)


def test_shuffle_sizing_restores_config_on_error(small_tasks, many):
    original_conf = small_tasks.conf.getAll
    with pytest.raises(OSError), shuffles_sized_for(small_tasks, many):
        assert small_tasks.conf.getAll != original_conf
        raise OSError
    assert small_tasks.conf.getAll == original_conf


def test_watch_folder_splits_large_file_across_tasks(small_tasks, tmp_path, many):
    input_dir = tmp_path / "files"
    warehouse_dir = tmp_path / "warehouse"
    write_weekly_files(input_dir, {str(i): "@0 1:5/5 2:6/7" for i in range(many)})

    watch_folder(small_tasks, str(input_dir), str(warehouse_dir)).awaitTermination()

    assert (
        collect_sorted_rows(
            Warehouse(small_tasks, str(warehouse_dir)).read(COUNTS), "entries", "exits"
        )
        == [(1, 2)] * many
    )
    assert get_max_rows_per_task(warehouse_dir) <= TASK_ROWS
