from datetime import date

import pytest

from gatetally.cli import main
from gatetally.plans.warehouse import Warehouse
from gatetally.queries.catalog import get_all_queries
from gatetally.sources.tables import read_table
from tests.builders import write_weekly_files
from tests.compare import collect_sorted_rows


def test_refresh_runs_end_to_end_and_is_idempotent(spark, tmp_path, capsys):
    site_dir = tmp_path / "site"
    sheet_path = tmp_path / "sheet.csv"
    warehouse_dir = tmp_path / "warehouse"
    write_weekly_files(site_dir, {"00": "@0 1:100/0 2:110/1 @7 3:130/3"})
    (site_dir / "index.html").write_text(
        "".join(f'<a href="{path.name}">' for path in site_dir.iterdir())
    )
    sheet_path.write_text(
        "Booth,Remote,Station,Line Name,Division,Latitude,Longitude\nA1,R1,MAIN ST,N,X,1,2\n"
    )
    refresh_args = [
        "refresh",
        f"--index-url={site_dir.as_uri()}/index.html",
        f"--folder={tmp_path}/files",
    ]
    refresh_args += [f"--warehouse={warehouse_dir}", f"--sheet={sheet_path}"]

    for report_dir in (tmp_path / "first", tmp_path / "second"):
        assert main([*refresh_args, f"--output={report_dir}"]) == 0
        rows = collect_sorted_rows(
            spark.read.parquet(str(report_dir)),
            "station_name",
            "service_date",
            "entries",
            "exits",
        )
        assert rows == [("MAIN ST", date(1970, 1, 1), 30, 3)]
        assert Warehouse(spark, str(warehouse_dir)).version == 2

    assert (
        main(["check", f"--warehouse={warehouse_dir}", f"--output={tmp_path}/checks"])
        == 0
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/checks"), "violations")
        == [(0,)] * 8
    )
    assert (
        main(["export-csv", f"--warehouse={warehouse_dir}", f"--target={tmp_path}/csv"])
        == 0
    )
    assert capsys.readouterr().out.strip().endswith("service_month=1970-01")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["load", "--folder=nowhere"], "holds no weekly file"),
        (
            ["load", "--folder=nowhere", "--start=2018-02-01", "--end=2018-01-01"],
            "starts after it ends",
        ),
        (["check"], "no warehouse at"),
    ],
)
def test_invalid_input_exits_with_error_message(
    spark, tmp_path, capsys, arguments, complaint
):
    assert main([*arguments, f"--warehouse={tmp_path}"]) == 1
    assert complaint in capsys.readouterr().err


def test_queries_are_listed_and_run_by_name(spark, sample_dir, capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )
    assert main(["query", "preview_state", f"--data={sample_dir}"]) == 0
    assert "entry_counter" in capsys.readouterr().out
