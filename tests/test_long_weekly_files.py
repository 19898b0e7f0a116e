"""Test that loads return the same rows when weekly files exceed the per-task byte limit."""

import pytest

from gatetally.queries import catalog
from gatetally.sources.filesystem import FileSystem
from gatetally.sources.text import TASK_BYTES_CONFIG_KEY
from tests.builders import create_session
from tests.compare import assert_matches_sql

TASK_BYTES = 6000

LOADS = [
    "build_warehouse",
    "load_weekly_files",
    "load_late_file",
    "reload_corrected_files",
    "backfill_older_files",
    "publish_warehouse_catalog",
    "resume_interrupted_load",
    "stream_weekly_load",
]


@pytest.fixture
def part_sizes(monkeypatch) -> list[int]:
    """Record the sizes of text part files written by tasks, simulating a mounted disk without concat support."""
    sizes, original_entries = [], FileSystem.entries

    def recording_entries(self, folder):
        entries = original_entries(self, folder)
        sizes.extend(
            entry.size_bytes
            for entry in entries
            if entry.name.startswith("part-") and entry.name.endswith(".txt")
        )
        return entries

    monkeypatch.setattr(FileSystem, "entries", recording_entries)
    monkeypatch.setattr(FileSystem, "can_concatenate", lambda self, folder: False)
    return sizes


@pytest.mark.parametrize("name", LOADS)
def test_load_writes_part_files_within_task_byte_limit(
    spark, awkward_dir, part_sizes, name
):
    small_task_session = create_session(spark, {TASK_BYTES_CONFIG_KEY: str(TASK_BYTES)})

    result = catalog.get_all_queries()[name](small_task_session, awkward_dir).toArrow()

    assert max(part_sizes) <= TASK_BYTES
    assert_matches_sql(result, catalog.build_sql_definition(name), awkward_dir)
