import random
from collections import Counter
from uuid import uuid4

import pytest

from gatetally import schemas
from gatetally.sources.filesystem import FileSystem
from gatetally.sources.tables import create_small_df
from gatetally.sources.text import (
    TASK_BYTES_CONFIG_KEY,
    list_weekly_files,
    read_lines,
    scanning,
    write_text_files,
)
from tests.builders import create_session
from tests.compare import collect_sorted_rows
from tests.costs import collect_stage_metrics

FIRST = "turnstile_141011.txt"
SECOND = "turnstile_180106.txt"


def test_read_lines_preserves_line_numbers_across_splits(spark, tmp_path):
    rng = random.Random(0)
    lines = [rng.choice(["", "same", " é\0\t", "x" * 5000, str(i)]) for i in range(120)]
    (tmp_path / FIRST).write_bytes(
        ("\ufeff" + "\r\n".join([*lines, "no line end"])).encode()
    )
    (tmp_path / SECOND).write_bytes("".join(f"{line}\n" for line in lines).encode())
    small_split_session = create_session(
        spark, {"spark.sql.files.maxPartitionBytes": "4096"}
    )

    lines_df = read_lines(small_split_session, list_weekly_files(spark, str(tmp_path)))

    expected = {FIRST: ["\ufeff" + lines[0], *lines[1:], "no line end"], SECOND: lines}
    assert collect_sorted_rows(lines_df, "file_name", "line_no", "raw_line") == [
        (name, i, line)
        for name, file_lines in expected.items()
        for i, line in enumerate(file_lines)
    ]


def test_list_weekly_files_ignores_directories_and_nonmatching_names(spark, tmp_path):
    (tmp_path / FIRST).mkdir()
    for name in (SECOND, f"{SECOND}.tmp", f"{FIRST}/{SECOND}", "notes.txt"):
        (tmp_path / name).touch()
    assert [file.name for file in list_weekly_files(spark, str(tmp_path))] == [SECOND]
    assert list_weekly_files(spark, str(tmp_path / "missing")) == []


@pytest.mark.parametrize("can_concatenate", [True, False])
def test_write_preserves_line_order(spark, tmp_path, monkeypatch, can_concatenate):
    monkeypatch.setattr(
        FileSystem, "can_concatenate", lambda self, folder: can_concatenate
    )
    no_coalesce_session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    lines = [f' "{i}",é\0' if i % 7 else "" for i in range(900)]
    rows = [(FIRST, 5 * i, line) for i, line in enumerate(lines)] + [
        (SECOND, 0, "new"),
        ("../escape.txt", 0, "x"),
    ]
    random.Random(0).shuffle(rows)
    output_dir = tmp_path / "a folder"
    output_dir.mkdir()
    (output_dir / SECOND).write_text("old")

    written_names = write_text_files(
        create_small_df(no_coalesce_session, rows, schemas.WEEKLY_LINES),
        str(output_dir),
    )

    assert written_names == [FIRST]
    assert (output_dir / FIRST).read_bytes() == "".join(
        f"{line}\n" for line in lines
    ).encode()
    assert (output_dir / SECOND).read_text() == "old"
    assert sorted(path.name for path in tmp_path.rglob("*")) == [
        "a folder",
        FIRST,
        SECOND,
    ]


def test_write_accepts_unusual_file_names_and_logs_invalid_names(
    spark, tmp_path, caplog
):
    names = sorted(["ü .txt", "a=b:%20*.txt", "_hidden", "x" * 250, FIRST])
    lines_df = create_small_df(
        spark,
        [(name, 0, name) for name in [*names, "../escape.txt"]],
        schemas.WEEKLY_LINES,
    )

    assert write_text_files(lines_df, str(tmp_path)) == names

    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        name: f"{name}\n" for name in names
    }
    assert "../escape.txt" in caplog.text
    assert [file.name for file in list_weekly_files(spark, str(tmp_path))] == [FIRST]


@pytest.fixture
def long_file(spark, monkeypatch):
    """Disable file concatenation and return the DataFrame and expected bytes of a file written by multiple tasks."""
    monkeypatch.setattr(FileSystem, "can_concatenate", lambda self, folder: False)
    no_coalesce_session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rows = [(FIRST, i, f"\ufeff{i},é") for i in range(900)]
    return (
        create_small_df(no_coalesce_session, rows, schemas.WEEKLY_LINES),
        "".join(f"{row[2]}\n" for row in rows).encode(),
    )


def test_write_to_mounted_disk_avoids_single_task_copy(spark, tmp_path, long_file):
    lines_df, expected_bytes = long_file
    stages = collect_stage_metrics(
        spark, lambda: write_text_files(lines_df, str(tmp_path))
    )
    assert (tmp_path / FIRST).read_bytes() == expected_bytes
    assert not any(
        stage.rows_read or stage.rows_written for stage in stages if stage.tasks == 1
    )


def test_write_to_stream_only_store_produces_same_content(
    tmp_path, monkeypatch, long_file
):
    monkeypatch.setattr(FileSystem, "mounted_path", lambda self, path: None)
    lines_df, expected_bytes = long_file
    write_text_files(lines_df, str(tmp_path))
    assert (tmp_path / FIRST).read_bytes() == expected_bytes


@pytest.fixture
def mount_table(spark, tmp_path):
    """Return a session with a small per-task byte limit and a ViewFS URI that resolves to ``tmp_path``."""
    table_name = f"mounts{uuid4().hex}"
    settings = {
        f"fs.viewfs.mounttable.{table_name}.link./shared": tmp_path.as_uri(),
        TASK_BYTES_CONFIG_KEY: "5000",
    }
    return create_session(spark, settings), f"viewfs://{table_name}/shared"


@pytest.mark.parametrize("one_machine", [True, False])
def test_write_to_viewfs_avoids_single_task_copy(
    spark, tmp_path, monkeypatch, mount_table, one_machine
):
    monkeypatch.setattr(
        "gatetally.sources.filesystem.runs_on_one_machine", lambda spark: one_machine
    )
    session, viewfs_uri = mount_table
    rows = [(FIRST, i, f"{i},é") for i in range(900)]
    lines_df = create_small_df(session, rows, schemas.WEEKLY_LINES)

    stages = collect_stage_metrics(
        spark, lambda: write_text_files(lines_df, f"{viewfs_uri}/a folder")
    )

    assert not any(
        stage.rows_read or stage.rows_written for stage in stages if stage.tasks == 1
    )
    written_files = {
        path.name: path.read_bytes() for path in (tmp_path / "a folder").iterdir()
    }
    assert written_files == {FIRST: "".join(f"{row[2]}\n" for row in rows).encode()}


def test_overwrite_on_viewfs_replaces_file_and_checksum(mount_table):
    session, viewfs_uri = mount_table
    for line_count in (1, 900):
        rows = [(FIRST, i, f"{i} of {line_count}") for i in range(line_count)]

        write_text_files(
            create_small_df(session, rows, schemas.WEEKLY_LINES),
            viewfs_uri,
            supersede=True,
        )

        assert (
            collect_sorted_rows(
                read_lines(session, list_weekly_files(session, viewfs_uri)),
                *schemas.WEEKLY_LINES.names,
            )
            == rows
        )


@pytest.mark.parametrize("line_count", [1000, 3000])
def test_sort_task_count_scales_with_input_size(spark, tmp_path, line_count):
    small_task_session = create_session(spark, {TASK_BYTES_CONFIG_KEY: "5000"})
    rows = [(FIRST, i, f"{i:099}") for i in range(line_count)] + [(SECOND, 0, None)]
    lines_df = create_small_df(small_task_session, rows, schemas.WEEKLY_LINES)

    stages = collect_stage_metrics(
        spark, lambda: write_text_files(lines_df, str(tmp_path))
    )

    expected_text = "".join(f"{row[2]}\n" for row in rows[:-1])
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        FIRST: expected_text,
        SECOND: "\n",
    }
    [sort_stage] = [stage for stage in stages if stage.rows_written]
    assert len(expected_text) / sort_stage.tasks <= 5000


def test_part_file_with_long_lines_is_copied_in_bounded_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(FileSystem, "can_concatenate", lambda self, folder: False)
    small_task_session = create_session(spark, {TASK_BYTES_CONFIG_KEY: "1001"})
    lines = ["first", "".join(f"é{i}" for i in range(4000)), "x" * 1000, "last"]
    lines_df = create_small_df(
        small_task_session,
        [(FIRST, i, line) for i, line in enumerate(lines)],
        schemas.WEEKLY_LINES,
    )

    verify_stage, copy_stage, *_ = collect_stage_metrics(
        spark, lambda: write_text_files(lines_df, str(tmp_path))
    )

    expected_bytes = "".join(f"{line}\n" for line in lines).encode()
    assert (tmp_path / FIRST).read_bytes() == expected_bytes
    assert verify_stage.tasks == copy_stage.tasks >= len(expected_bytes) / 1001


def test_write_rejects_negative_task_bytes(spark, tmp_path):
    lines_df = create_small_df(
        create_session(spark, {TASK_BYTES_CONFIG_KEY: "-1"}),
        [(FIRST, 0, "x")],
        schemas.WEEKLY_LINES,
    )
    with pytest.raises(ValueError, match="must be positive"):
        write_text_files(lines_df, str(tmp_path))
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("splits_per_core", [2, 4])
def test_scan_task_count_scales_with_input_size(spark, tmp_path, splits_per_core):
    small_task_session = create_session(
        spark, {TASK_BYTES_CONFIG_KEY: "5000", "spark.sql.files.openCostInBytes": "0"}
    )
    lines = [
        f"{i:099}"
        for i in range(50 * splits_per_core * spark.sparkContext.defaultParallelism)
    ]
    (tmp_path / FIRST).write_text("".join(f"{line}\n" for line in lines))

    with scanning(
        small_task_session, list_weekly_files(spark, str(tmp_path))
    ) as lines_df:
        rows = collect_sorted_rows(
            lines_df.selectExpr("line_no", "raw_line", "spark_partition_id()")
        )

    assert [row[:2] for row in rows] == list(enumerate(lines))
    # Allow one extra line: a task also reads the line that starts at the end of its split.
    assert max(Counter(row[2] for row in rows).values()) <= 51
