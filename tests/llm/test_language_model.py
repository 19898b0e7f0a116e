import math
from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from gatetally.llm import ngram_counts, queries
from gatetally.llm.language_model import (
    InterpolationConfig,
    LanguageModel,
    fit_language_model,
    score_language,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_extra_columns,
)

START, END = "start", "end"


def extract_ngrams(text, order):
    """Return the n-grams ending at each token, from shortest to longest."""
    tokens = [*[START] * order, *(text or "").encode().lower().split(), END]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(order)]
        for i in range(order, len(tokens))
    ]


class ReferenceModel:
    def __init__(self, texts, order):
        self.counts = Counter(
            ngram
            for text in texts
            for ngrams in extract_ngrams(text, order)
            for ngram in ngrams
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.vocabulary_size = sum(len(ngram) == 1 for ngram in self.counts)

    def cell(self, ngram):
        return len(ngram) - 1, self.contexts[ngram[:-1]].bit_length()

    def shares(self, ngrams, weights, vocabulary_size):
        """Return the contributions of the uniform distribution and each n-gram order to a token's probability."""
        contributions = [1 / (vocabulary_size + 1)]
        for ngram in ngrams:
            context_count = self.contexts[ngram[:-1]]
            weight = weights[self.cell(ngram)] if context_count else 0
            contributions = [
                *(p * (1 - weight) for p in contributions),
                weight * self.counts[ngram] / max(context_count, 1),
            ]
        return contributions


def compute_reference_weights(train_texts, held_out_texts, order, steps):
    model = ReferenceModel(train_texts, order)
    vocabulary_size = ReferenceModel(train_texts + held_out_texts, 1).vocabulary_size
    weights = defaultdict(lambda: 0.5)
    for _ in range(steps):
        order_mass, cumulative_mass = Counter(), Counter()
        for ngrams in (
            ngrams for text in held_out_texts for ngrams in extract_ngrams(text, order)
        ):
            contributions = model.shares(ngrams, weights, vocabulary_size)
            for ngram in (ngram for ngram in ngrams if model.contexts[ngram[:-1]]):
                order_mass[model.cell(ngram)] += contributions[len(ngram)] / sum(
                    contributions
                )
                cumulative_mass[model.cell(ngram)] += sum(
                    contributions[: len(ngram) + 1]
                ) / sum(contributions)
        weights.update(
            {
                cell: (order_mass[cell] + 0.5) / (cumulative_mass[cell] + 1)
                for cell in cumulative_mass
            }
        )
    return weights


def compute_reference_scores(rows, is_training, weights, order):
    model = ReferenceModel(
        [text for doc_id, text in rows if is_training(doc_id)], order
    )
    total_tokens = model.contexts[()]
    vocabulary_size = model.vocabulary_size
    scores = []
    for doc_id, text in rows:
        token_ngrams = extract_ngrams(text, order)
        counts = [model.counts[ngrams[0]] for ngrams in token_ngrams]
        base_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (vocabulary_size + 1)))
            for count in counts
        )
        score = sum(
            math.log10(sum(model.shares(ngrams, weights, vocabulary_size)))
            for ngrams in token_ngrams
        )
        known_tokens = len(counts) - counts.count(0)
        scores.append(
            (
                doc_id,
                is_training(doc_id),
                len(counts),
                known_tokens,
                total_tokens,
                pytest.approx(base_score),
                pytest.approx(score),
            )
        )
    return scores


def generate_markov_text(rng):
    """Generate synthetic text from a noisy second-order Markov chain."""
    words = [0, 1]
    for _ in range(rng.randint(0, 40)):
        words.append(
            (3 * words[-1] + words[-2]) % 17
            if rng.random() < 0.8
            else int(rng.paretovariate(0.4))
        )
    return "".join(
        f"{rng.choice('wW')}{word}{rng.choice([' ', chr(10), ' ' + chr(9)])}"
        for word in words[2:]
    )


MARKOV_DOCS = [(doc_id, generate_markov_text(Random(doc_id))) for doc_id in range(400)]


@pytest.mark.parametrize("order", [1, 3])
def test_weights_and_scores_match_reference(spark, order):
    corpus_df = documents(spark, MARKOV_DOCS).repartition(3)
    config = InterpolationConfig(
        order,
        tuning_folds=4,
        max_steps=4,
        tolerance=-1,
        block_bytes=4000,
        bucket_tokens=500,
    )
    scores_df, weights = score_language(corpus_df, col("doc_id") >= 50, config)

    folds = collect_sorted_rows(
        corpus_df.where("doc_id >= 50").select(
            pmod(xxhash64("doc_id", "text"), 4), "text"
        )
    )
    train_texts, held_out_texts = (
        [text for fold, text in folds if (fold == 0) == is_held_out]
        for is_held_out in (False, True)
    )
    expected = compute_reference_weights(train_texts, held_out_texts, order, steps=4)
    assert {cell: weights[cell] for cell in expected} == pytest.approx(expected)
    assert collect_sorted_rows(scores_df) == compute_reference_scores(
        MARKOV_DOCS, lambda doc_id: doc_id >= 50, expected, order
    )


def test_context_improves_scores_on_held_out_text_but_not_shuffled_text(spark):
    shuffled_docs = [
        (-1 - doc_id, " ".join(Random(doc_id).sample(text.split(), len(text.split()))))
        for doc_id, text in MARKOV_DOCS[:50]
    ]
    scores_df = score_language(
        documents(spark, MARKOV_DOCS + shuffled_docs), col("doc_id") >= 50
    ).scores.where("doc_id < 50")
    totals_df = scores_df.groupBy(col("doc_id") >= 0).sum("base_score", "score")
    (_, shuffled_base_score, shuffled_score), (_, base_score, score) = (
        collect_sorted_rows(totals_df)
    )
    assert shuffled_base_score == pytest.approx(base_score)
    assert shuffled_score < base_score < 1.4 * score


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (8, "one twin"),
        (8, "one twin"),
        (10, generate_text(Random(0), 60_000)),
    ]
    corpus_df = add_extra_columns(
        documents(spark, rows), "role", "id", "score", "block"
    )
    scores_df, weights = score_language(
        corpus_df, col("doc_id") != 3, InterpolationConfig(block_bytes=50_000)
    )
    assert collect_sorted_rows(scores_df) == compute_reference_scores(
        rows, lambda doc_id: doc_id not in (None, 3), weights, 3
    )


def test_handles_empty_training_set_and_empty_corpus(spark):
    corpus_df = documents(spark, [(1, "a b")])
    assert collect_sorted_rows(score_language(corpus_df, lit(False)).scores) == [
        (1, False, 3, 0, 0, 0.0, 0.0)
    ]
    assert (
        collect_sorted_rows(score_language(corpus_df.limit(0), lit(True)).scores) == []
    )


def test_saved_model_matches_reference_on_unseen_and_edge_case_texts(spark, tmp_path):
    train_docs = MARKOV_DOCS[50:]
    config = InterpolationConfig(
        tuning_folds=4, max_steps=2, tolerance=-1, block_bytes=4000, bucket_tokens=2000
    )
    fit_language_model(documents(spark, train_docs), config).save(
        str(tmp_path / "model")
    )
    model = LanguageModel.load(spark, str(tmp_path / "model"))

    folds = collect_sorted_rows(
        documents(spark, train_docs).select(pmod(xxhash64("doc_id", "text"), 4), "text")
    )
    train_texts, held_out_texts = (
        [text for fold, text in folds if (fold == 0) == is_held_out]
        for is_held_out in (False, True)
    )
    weights = compute_reference_weights(train_texts, held_out_texts, 3, steps=2)
    rows = [
        (None, "w1"),
        *enumerate(EDGE_CASE_TEXTS, -9),
        (-1, "w3 w10 " * 20_000),
        MARKOV_DOCS[0],
        *MARKOV_DOCS[:50],
    ]
    expected = compute_reference_scores(
        rows + train_docs, lambda doc_id: (doc_id or 0) >= 50, weights, 3
    )[: len(rows)]
    scores_df = model.score(
        add_extra_columns(documents(spark, rows), "role", "id", "copy", "score"), config
    )
    assert collect_sorted_rows(scores_df) == [
        (doc_id, *metrics) for doc_id, _, *metrics in expected
    ]


def test_small_model_distributes_large_corpus_across_tasks(spark, monkeypatch):
    config = InterpolationConfig(
        order=1, max_steps=1, block_bytes=200, bucket_tokens=500
    )
    model = fit_language_model(documents(spark, MARKOV_DOCS[:5]), config)
    original_look_up = ngram_counts._look_up

    def look_up_with_size_limit(requests, stored_counts):
        if len(requests) > 50:
            raise MemoryError("too many blocks ask in one task")
        return original_look_up(requests, stored_counts)

    monkeypatch.setattr(ngram_counts, "_look_up", look_up_with_size_limit)
    expected = compute_reference_scores(
        MARKOV_DOCS, lambda doc_id: doc_id < 5, model.weights, 1
    )
    assert model.counts.buckets == 1
    assert collect_sorted_rows(model.score(documents(spark, MARKOV_DOCS), config)) == [
        (doc_id, *metrics) for doc_id, _, *metrics in expected
    ]


def test_model_fit_on_empty_corpus_can_be_saved_and_used(spark, tmp_path):
    corpus_df = documents(spark, [(1, "a b")])
    fit_language_model(corpus_df.limit(0), InterpolationConfig(order=1)).save(
        str(tmp_path / "model")
    )
    model = LanguageModel.load(spark, str(tmp_path / "model"))
    assert collect_sorted_rows(model.score(corpus_df)) == [(1, 3, 0, 0, 0.0, 0.0)]
    assert collect_sorted_rows(model.score(corpus_df.limit(0))) == []


def test_report_matches_reference_baseline_and_outperforms_it_on_held_out_documents(
    spark, sample_dir
):
    rows = collect_sorted_rows(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = compute_reference_scores(
        rows,
        lambda doc_id: crc32(str(doc_id).encode()) % 10 != 0,
        defaultdict(float),
        1,
    )
    report = collect_sorted_rows(queries.language_scores(spark, sample_dir))
    assert [row[:6] for row in report] == [
        (doc_id, not is_training, *metrics)
        for doc_id, is_training, *metrics, _ in expected
    ]
    base_score, score = np.sum([row[5:] for row in report if row[1]], axis=0)
    assert base_score < score < 0
