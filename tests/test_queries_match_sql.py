"""Check that every deterministic query matches its SQL definition on sample data and edge-case data.

The edge-case data runs with slicing forced on, so every query covers the sliced and unsliced ``Series`` code paths.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gatetally.queries import catalog
from tests.compare import assert_matches_sql

QUERIES = {
    name: query
    for name, query in catalog.get_all_queries().items()
    if catalog.has_sql(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, slicing_spark, sample_dir, awkward_dir):
    """Yield futures for the selected comparisons, run concurrently because each leaves most cores idle."""
    setups = {"sample": (spark, sample_dir), "awkward": (slicing_spark, awkward_dir)}

    def compare_with_sql(name: str, data: str) -> None:
        session, data_dir = setups[data]
        assert_matches_sql(
            QUERIES[name](session, data_dir).toArrow(),
            catalog.build_sql_definition(name),
            data_dir,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()
