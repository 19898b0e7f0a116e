from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from gatetally.llm import queries
from gatetally.llm.quality import fit_text_classifier, score_quality, parse_site
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_extra_columns,
)

SITES_SCHEMA = "doc_id long, text string, source string, folder string"
PROBE_TEXT = "kabo DELIM!! rusa mel"


def generate_text_by_quality(rng, is_good):
    text = generate_text(rng, rng.randint(10, 60))
    return text if is_good else text.upper().replace(" ", "!! ")


def score(df, classifier):
    return score_quality(df, classifier, col("source"), col("folder"))


@pytest.fixture(scope="module")
def classifier(spark):
    rng = Random(0)
    corpus_df = documents(
        spark,
        ((doc_id, generate_text_by_quality(rng, doc_id % 2)) for doc_id in range(200)),
    )
    return fit_text_classifier(
        corpus_df,
        table(
            spark,
            "doc_id long, quality int",
            ((doc_id, doc_id % 2) for doc_id in range(200)),
        ),
    )


def test_site_priors_adjust_scores_by_site_quality_and_sample_size(spark, classifier):
    rng = Random(1)
    site_stats = {
        ("good", "a"): (200, 0.95),
        ("good", "b"): (200, 0.95),
        ("good", "poor"): (200, 0.5),
        ("good", "new"): (0, 0),
        ("bad", "a"): (200, 0.05),
        ("bad", "b"): (200, 0.05),
        ("sparse", "a"): (1, 0),
        ("new", "a"): (0, 0),
    }
    rows = [(-1, PROBE_TEXT, *site) for site in site_stats]
    for site, (doc_count, good_rate) in site_stats.items():
        rows += [
            (
                doc_id,
                generate_text_by_quality(rng, doc_id < doc_count * good_rate),
                *site,
            )
            for doc_id in range(doc_count)
        ]
    scored_rows = score(table(spark, SITES_SCHEMA, rows), classifier).collect()
    global_mean = np.mean([row.text_score for row in scored_rows])
    probes = {(row.host, row.path): row for row in scored_rows if row.doc_id == -1}

    expected_order = [
        ("bad", "a"),
        ("sparse", "a"),
        ("new", "a"),
        ("good", "new"),
        ("good", "a"),
    ]
    assert sorted(expected_order, key=lambda site: probes[site].score) == expected_order
    assert probes["new", "a"].path_prior == pytest.approx(global_mean)
    assert probes["new", "a"].score == pytest.approx(probes["new", "a"].text_score)
    assert probes["good", "new"].path_prior == pytest.approx(
        probes["good", "new"].host_prior
    )
    assert probes["good", "poor"].path_prior == pytest.approx(0.5, abs=0.02)
    assert probes["sparse", "a"].path_prior > 0.1


def test_identical_sites_leave_text_scores_unchanged(spark, classifier):
    rows = [
        (doc_id, generate_text_by_quality(Random(doc_id), doc_id % 2), host, path)
        for doc_id in range(20)
        for host in "abc"
        for path in "xy"
    ]
    np.testing.assert_allclose(
        *zip(
            *collect_sorted_rows(
                score(table(spark, SITES_SCHEMA, rows), classifier),
                "score",
                "text_score",
            )
        )
    )


def test_handles_edge_case_rows(spark, classifier):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(2), 500_000)]
    rows = [
        *((doc_id, text, None, None) for doc_id, text in enumerate(texts)),
        *[(None, PROBE_TEXT, "a", None)] * 2,
    ]
    scored_df = score(
        add_extra_columns(
            table(spark, SITES_SCHEMA, rows), "score", "host", "site", "id"
        ),
        classifier,
    )
    result = collect_sorted_rows(scored_df, "doc_id", "score")
    assert [doc_id for doc_id, _ in result] == [None, None, *range(len(texts))]
    assert result[0] == result[1] and all(0 <= value <= 1 for _, value in result)
    assert collect_sorted_rows(score(table(spark, SITES_SCHEMA, []), classifier)) == []


def test_score_defaults_to_one_half_without_labels(spark):
    corpus_df = table(spark, SITES_SCHEMA, [(1, PROBE_TEXT, "a", "b")])
    untrained_classifier = fit_text_classifier(
        corpus_df, table(spark, "doc_id long, quality int", [])
    )
    assert collect_sorted_rows(score(corpus_df, untrained_classifier), "score") == [
        (0.5,)
    ]


def test_parse_site_extracts_host_and_top_level_directory(spark):
    urls_df = table(
        spark,
        "url string",
        zip(
            ["http://WWW.A.example:80/x/y?z", "https://b.example/page", "no url", None]
        ),
    )
    assert collect_sorted_rows(urls_df.select(*parse_site(urls_df.url))) == [
        *[(None, None)] * 2,
        ("a.example", "x"),
        ("b.example", ""),
    ]


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    labels, predictions = np.array(
        collect_sorted_rows(held_out_df, "quality", "predicted")
    ).T
    assert predictions[labels == 1].mean() > 0.98
    assert predictions[labels == 0].mean() < 0.05


def test_priors_match_leave_one_out_best_linear_prediction(spark, classifier):
    rng, rows = Random(2), []
    for host, path in (
        (host, path) for host in range(6) for path in range(rng.randint(1, 4))
    ):
        good_rate, doc_count = host / 4 + 0.6 * (path % 2) - 0.4, rng.randint(1, 20)
        rows += [
            (
                0,
                generate_text_by_quality(rng, rng.random() < good_rate),
                str(host),
                str(path),
            )
            for _ in range(doc_count)
        ]
    scored_rows = collect_sorted_rows(
        score(table(spark, SITES_SCHEMA, rows), classifier).drop("doc_id")
    )
    hosts, paths, text_scores, host_priors, path_priors, _ = map(
        np.array, zip(*scored_rows)
    )
    same_host = hosts[:, None] == hosts
    levels = [
        np.eye(len(text_scores)),
        same_host & (paths[:, None] == paths),
        same_host,
        np.ones(same_host.shape),
    ]

    # Method of moments: equate each level's sum of squares to its expectation, from the document level up.
    means = [level / level.sum(axis=1) for level in levels]
    variances = []
    for contrast, (prior_sum_squares, pseudo_count) in zip(
        -np.diff(means, axis=0), [(0.25, 1), (0, 0), (0, 0)]
    ):
        coefficients = [
            np.trace(contrast @ level) for level in levels[: len(variances) + 1]
        ]
        excess = (
            text_scores @ contrast @ text_scores
            + prior_sum_squares
            - np.dot(coefficients[:-1], variances)
        )
        variances.append(excess / (coefficients[-1] + pseudo_count))
    assert min(variances) > 0

    covariances = [variance * level for variance, level in zip(variances, levels)]
    for i in range(len(text_scores)):
        others = np.arange(len(text_scores)) != i
        weights = np.linalg.solve(
            sum(covariances)[np.ix_(others, others)],
            text_scores[others] - text_scores.mean(),
        )
        assert host_priors[i] == pytest.approx(
            text_scores.mean() + covariances[2][i, others] @ weights
        )
        assert path_priors[i] == pytest.approx(
            text_scores.mean() + (covariances[1] + covariances[2])[i, others] @ weights
        )
