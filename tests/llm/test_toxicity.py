import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gatetally.llm import queries
from gatetally.llm.cosine_index import CosineIndex, SparseRows
from gatetally.llm.learning import Logistic, sigmoid, limit_by_bytes, deduplicate_sample
from gatetally.llm.ragged import list_indices_to_offsets
from gatetally.llm.toxicity import fit_toxicity, score_toxicity
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_extra_columns,
)

# Synthetic stand-ins for toxic words. The last one is a template that takes different suffixes.
TOXIC_WORDS = ["zorgfy", "quaxwitz", "жужжик{}"]


def labels(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


def to_normalized_sparse_rows(matrix):
    row_indices, col_indices = np.nonzero(matrix)
    return SparseRows(
        list_indices_to_offsets(row_indices, len(matrix)),
        col_indices,
        matrix[row_indices, col_indices],
    ).unit_length()


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    toxic_words = [TOXIC_WORDS[i % 3].format(rng.choice("аеоу")) for i in range(45)] + [
        ""
    ] * 255
    texts = [f"{generate_text(rng, rng.randint(5, 60))} {word}" for word in toxic_words]
    label_rows = [
        *((doc_id, int(doc_id < 45)) for doc_id in range(300)),
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (3, 7),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, [*enumerate(texts), (50, None), (None, "x")]),
        labels(spark, label_rows),
    )


@pytest.mark.parametrize("rows", [0, 3, 700])
def test_cosine_index_returns_exact_nearest_neighbours(rows):
    rng = np.random.default_rng(rows)
    index_matrix, query_matrix = (
        rng.random((count, 40)) * (rng.random((count, 40)) < 0.1)
        for count in (rows, 200)
    )
    neighbour_indices, cosines = CosineIndex(
        to_normalized_sparse_rows(index_matrix), 40
    ).nearest(to_normalized_sparse_rows(query_matrix), 6)

    normalized = [
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-9)
        for matrix in (query_matrix, index_matrix)
    ]
    normalized = [np.ceil(matrix * 2**24) / 2**24 for matrix in normalized]
    expected = np.hstack([normalized[0] @ normalized[1].T, np.zeros((200, 6))])
    np.testing.assert_allclose(cosines, -np.sort(-expected)[:, :6])
    np.testing.assert_allclose(
        cosines, np.take_along_axis(expected, neighbour_indices, axis=1)
    )


def test_scores_and_neighbours_match_brute_force_knn(spark):
    rng = Random(5)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(1, 25)))
        for _ in range(500)
    ]
    texts[1::10] = ["tied text"] * 50
    texts[::7] = [f"{text} zorgfy" for text in texts[::7]]
    labels_by_id = {
        doc_id: int(doc_id % 7 == 0 or doc_id % 60 == 1) for doc_id in range(400)
    }
    corpus_df = documents(spark, enumerate(texts))
    model = fit_toxicity(
        corpus_df,
        labels(spark, labels_by_id.items()),
        neighbours=5,
        emphasis=3,
        copy_distance=None,
    )

    def count_terms(text):
        words, markers = text.split(), model.markers
        return Counter(
            [
                *words,
                *(
                    (marker,)
                    for word in words
                    for marker in markers
                    if f"{word} ".startswith(marker)
                ),
            ]
        )

    vocabulary = {
        term for doc_id in labels_by_id for term in count_terms(texts[doc_id])
    }
    doc_freq = Counter(
        term for text in texts for term in count_terms(text) if term in vocabulary
    )

    def compute_tfidf(text):
        tf = {
            term: 3 * n if isinstance(term, tuple) else 1 + math.log(n)
            for term, n in count_terms(text).items()
        }
        weights = {
            term: tf[term] * (1 + math.log(501 / (1 + doc_freq[term]))) for term in tf
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_neighbours(doc_id, excluded_id=None):
        cosines = enumerate(
            sum(w * vector.get(term, 0) for term, w in vectors[doc_id].items())
            for vector in vectors[:400]
        )
        ranked = sorted(
            (-round(cosine, 12), example_id)
            for example_id, cosine in cosines
            if cosine and example_id != excluded_id
        )
        return [
            (example_id, -neg_cosine, labels_by_id[example_id])
            for neg_cosine, example_id in ranked[:5]
        ]

    def compute_vote_features(doc_neighbours):
        total_weight = (
            sum(1 / (1.5 - cosine) for _, cosine, _ in doc_neighbours)
            + (5 - len(doc_neighbours)) / 1.5
        )
        toxic_cosines = [cosine for _, cosine, label in doc_neighbours if label]
        return [
            sum(toxic_cosines) / 5,
            sum(1 / (1.5 - cosine) for cosine in toxic_cosines) / total_weight,
        ]

    vectors = list(map(compute_tfidf, texts))
    train_features = [
        compute_vote_features(find_neighbours(doc_id, excluded_id=doc_id))
        for doc_id in labels_by_id
    ]
    calibrator = Logistic.fit(
        np.array([*train_features, [0, 0], [1, 1]]),
        np.array([*labels_by_id.values(), 0, 1]),
    )
    _, scores, neighbours = zip(
        *collect_sorted_rows(
            score_toxicity(corpus_df, model), "doc_id", "score", "neighbours"
        )
    )
    expected_neighbours = list(map(find_neighbours, range(500)))
    for actual, expected in zip(neighbours, expected_neighbours, strict=True):
        np.testing.assert_allclose(actual, expected, atol=1e-5)
    np.testing.assert_allclose(
        scores,
        sigmoid(
            calibrator.log_odds(
                np.array(list(map(compute_vote_features, expected_neighbours)))
            )
        ),
        atol=1e-5,
    )
    assert [neighbour.example_id for neighbour in neighbours[401]] == [
        1,
        11,
        31,
        41,
        51,
    ]
    assert (
        len(
            {
                doc_neighbours[0].example_id
                for doc_neighbours in neighbours[400:]
                if doc_neighbours
            }
        )
        > 50
    )


def test_limit_by_bytes_keeps_only_whole_texts(spark):
    sample_df = table(spark, "id long, text string", ((i, "x" * 10) for i in range(9)))
    assert [
        limit_by_bytes(sample_df, "id", "text", limit).count() for limit in (9, 45, 90)
    ] == [0, 4, 9]


def test_scores_include_matched_terms_and_neighbours(spark, model):
    rows = [(1, "you ZORGFY!"), (2, "such «Жужжики» here"), (3, "a quiet day")]
    toxic, inflected, non_toxic = (
        score_toxicity(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert min(toxic.score, inflected.score) > 0.9 > 0.1 > non_toxic.score
    assert (toxic.terms, inflected.terms, non_toxic.terms) == (
        ["zorgfy "],
        ["жужжик"],
        [],
    )
    assert all(
        neighbour.example_id in range(0, 45, 3) and neighbour.label == 1
        for neighbour in toxic.neighbours
    )


def test_removes_near_duplicates_with_same_label(spark):
    base_text = generate_text(Random(2), 300)
    other_text = generate_text(Random(3), 300)
    rows = [
        (4, base_text, 0),
        (2, f"{base_text} again", 0),
        (5, base_text, 0),
        (3, f"{base_text} zorgfy", 1),
        (6, other_text, 0),
    ]
    sample_df = table(spark, "id long, text string, label int", rows)
    assert collect_sorted_rows(deduplicate_sample(sample_df), "id") == [
        (2,),
        (3,),
        (6,),
    ]


def test_neutral_words_in_duplicated_toxic_text_do_not_become_markers(spark):
    rng = Random(4)
    base_text = generate_text(rng, 200)
    near_duplicates = [f"{base_text} zorgfy {generate_text(rng, 1)}" for _ in range(60)]
    toxic_texts = [f"{generate_text(rng, 40)} zorgfy" for _ in range(20)]
    texts = [
        *near_duplicates,
        *toxic_texts,
        *(generate_text(rng, 100) for _ in range(300)),
    ]
    labels_df = labels(
        spark, ((doc_id, int("zorgfy" in text)) for doc_id, text in enumerate(texts))
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)
    assert model.markers == ["zorgfy "]
    scored_df = score_toxicity(
        documents(spark, [(1, base_text), (2, near_duplicates[0])]), model
    )
    assert [
        round(score) for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == [0, 1]


def test_scoring_handles_edge_case_rows(spark, model):
    long_toxic_text = generate_text(Random(1), 500_000) + " quaxwitz" * 50
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "zorgfy"),
        (None, "zorgfy"),
        (99, long_toxic_text),
    ]
    scored_df = score_toxicity(
        add_extra_columns(documents(spark, rows), "score", "Terms", "label"), model
    )
    assert scored_df.columns == [
        "doc_id",
        "text",
        "label",
        "score",
        "terms",
        "neighbours",
    ]
    predictions = [
        (doc_id, round(score))
        for doc_id, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ]
    assert predictions == [
        (None, 1),
        (None, 1),
        *((doc_id, 0) for doc_id in range(len(EDGE_CASE_TEXTS))),
        (99, 1),
    ]
    assert collect_sorted_rows(score_toxicity(documents(spark, []), model)) == []


def test_scoring_handles_invalid_utf8(spark, model):
    # The text is intentionally invalid UTF-8.
    malformed_df = spark.range(1).select(
        lit(b"\xff zorgfy \xc3").cast("string").alias("text")
    )
    assert score_toxicity(malformed_df, model).select("score").first().score > 0.9


@pytest.mark.parametrize("verdicts", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, verdicts):
    corpus_df = documents(spark, [(1, "calm"), (2, "zorgfy")])
    scores = collect_sorted_rows(
        score_toxicity(corpus_df, fit_toxicity(corpus_df, labels(spark, verdicts))),
        "score",
    )
    assert len(scores) == 2 and all(0 <= score < 0.5 for (score,) in scores)


def test_held_out_recall_precision_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    toxic, predicted, score = np.array(
        collect_sorted_rows(held_out_df, "toxic", "predicted", "score")
    ).T
    assert predicted[toxic == 1].mean() > 0.9
    assert toxic[predicted == 1].mean() > 0.9
    assert abs(score.mean() - toxic.mean()) < 0.02
