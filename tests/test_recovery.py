"""Check that jobs that number, slice or sort rows stay deterministic when Spark recomputes stages."""

import pytest

from gatetally.queries import catalog, cleaning, files, loads
from tests.compare import assert_matches_sql
from tests.outages import losing_shuffle_files


@pytest.mark.parametrize(
    ("query", "session"),
    [
        (files.scan_weekly_files, "spark"),
        (loads.load_weekly_files, "spark"),
        (cleaning.decumulate, "slicing_spark"),
    ],
)
def test_lost_shuffle_files_do_not_change_the_result(
    request, data_root, query, session
):
    spark = request.getfixturevalue(session)
    data_dir = str(data_root / "sf0.001")
    with losing_shuffle_files(spark):
        result = query(spark, data_dir).toArrow()
    assert_matches_sql(result, catalog.build_sql_definition(query.__name__), data_dir)
