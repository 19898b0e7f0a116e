import pytest

import corpus_pipeline
from gatetally.llm import queries
from tests.compare import collect_sorted_rows
from tests.outages import losing_shuffle_files

SHUFFLE_JOBS = [
    queries.shuffled_shards,
    queries.simhash_groups,
    queries.archived_pages,
    queries.quality_scores,
    queries.nearest_vectors,
    queries.language_scores,
    queries.benchmark_matches,
    corpus_pipeline.run,
]


def approx_rows(rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.mark.parametrize("job", SHUFFLE_JOBS, ids=lambda job: job.__name__)
def test_lost_shuffle_files_do_not_change_the_result(spark, data_root, job):
    data_dir = str(data_root / "sf0.001")
    expected = collect_sorted_rows(job(spark, data_dir))
    with losing_shuffle_files(spark):
        actual = collect_sorted_rows(job(spark, data_dir))
    assert expected and actual == approx_rows(expected)
