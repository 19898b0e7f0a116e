"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order interpolates its maximum-likelihood estimate with the next lower order, down to a uniform distribution over
the vocabulary plus one unknown word::

    P(word | context) = weight * count(context, word) / count(context) + (1 - weight) * P(word | shorter context)

The weight depends on the order and on the context's frequency bucket: 0, 1, 2-3, 4-7 and so on. To fit the
weights, a fraction of the training documents is held out from the counts, and expectation-maximisation (EM) maximises
the likelihood of their n-grams. Each iteration scans those n-grams once and returns a few hundred sums. Scoring then
uses the counts from all training documents.

``score_language`` fits and scores in a single call. ``fit_language_model`` returns a model for reuse on other corpora.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from gatetally.functions.numbers import sum_columns
from gatetally.llm.batches import iter_rows
from gatetally.llm.ngram_counts import (
    SCORED_ONLY,
    TRAINING,
    TUNING,
    TokenBlock,
    CountedCorpus,
    CountTable,
    LookupCorpus,
)
from gatetally.llm.packing import pack, unpack
from gatetally.scratch import materialize_large, release

_BUCKETS = 64
_SCORES_SCHEMA = (
    "is_training boolean, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class InterpolationConfig:
    """Settings for the interpolated n-gram model.

    One in ``tuning_folds`` training documents is held out to fit the weights. Fitting stops after ``max_steps``, or
    when the relative improvement in perplexity falls below ``tolerance``. ``base_smoothing`` is the additive smoothing
    constant of the unigram baseline. ``block_bytes`` and ``bucket_tokens`` limit per-task memory use
    and do not affect the result.
    """

    order: int = 3
    tuning_folds: int = 10
    max_steps: int = 30
    tolerance: float = 1e-3
    base_smoothing: float = 0.1
    block_bytes: int = 8 * 2**20
    bucket_tokens: int = 2**21

    def __post_init__(self) -> None:
        if self.order < 1 or self.tuning_folds < 2 or self.base_smoothing <= 0:
            raise ValueError(
                f"the order and the smoothing must be positive, and the folds at least two: {self}"
            )


class LanguageScores(NamedTuple):
    """Result of ``score_language``: the document scores and the fitted ``weights[order - 1, bucket]``."""

    scores: DataFrame
    weights: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: distributed n-gram counts and the fitted ``weights[order - 1, bucket]``."""

    counts: CountTable
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model from a directory written by ``save``."""
        *metadata, weights = (
            spark.read.parquet(f"{path}/summary")
            .select(*CountTable._fields[1:], "weights")
            .first()
        )
        return cls(
            CountTable(spark.read.parquet(f"{path}/counts"), *metadata),
            np.array(weights),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory. The summary is written last, so a partial write cannot be loaded."""
        summary = self.counts._asdict() | {"weights": self.weights.tolist()}
        rows = summary.pop("rows")
        # Each row holds an entire bucket, and Parquet would otherwise buffer 100 rows before checking their size.
        rows.write.option("maxRecordsPerFile", 1).parquet(f"{path}/counts")
        rows.sparkSession.createDataFrame(
            pa.Table.from_pylist([summary])
        ).write.parquet(f"{path}/summary")

    def score(
        self,
        documents: DataFrame,
        settings: InterpolationConfig = InterpolationConfig(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Score documents as ``score_language`` scores non-training documents, omitting the ``is_training`` column.

        Edge cases are handled the same way. Only ``base_smoothing``, ``block_bytes`` and ``bucket_tokens`` are read
        from ``settings``.
        """
        rows = documents.select(col(id_col).alias("id"), col(text_col).alias("text"))
        corpus = LookupCorpus(
            rows, self.counts, settings.block_bytes, settings.bucket_tokens
        )
        return _score_corpus(corpus, self.weights, settings, id_col).drop("is_training")


def fit_language_model(
    documents: DataFrame,
    settings: InterpolationConfig = InterpolationConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Fit a model on all documents, as in ``score_language``. It must be saved to outlive the Spark application."""
    corpus = _build_counted_corpus(documents, lit(True), settings, id_col, text_col)
    return LanguageModel(
        corpus.count_table(settings.order, settings.bucket_tokens),
        _fit_weights(corpus, settings),
    )


def score_language(
    documents: DataFrame,
    is_training: Column,
    settings: InterpolationConfig = InterpolationConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageScores:
    """Fit a model on the documents where ``is_training`` is true, then score all documents.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Each output row has the
    id, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (the training set
    size), and the text's log10 probability under the model (``score``) and the unigram baseline (``base_score``).
    A training document is scored with its own counts included.

    A null or empty text has only the end token, and long texts are not truncated. Rows with null or duplicate ids are
    counted and scored independently. A null ``is_training`` is treated as false; with no training documents, every
    token has probability 1. Other columns are ignored, and empty input gives an empty result.
    """
    corpus = _build_counted_corpus(documents, is_training, settings, id_col, text_col)
    weights = _fit_weights(corpus, settings)
    return LanguageScores(_score_corpus(corpus, weights, settings, id_col), weights)


def _build_counted_corpus(
    documents: DataFrame,
    is_training: Column,
    settings: InterpolationConfig,
    id_col: str,
    text_col: str,
) -> CountedCorpus:
    is_tuning = pmod(xxhash64(id_col, text_col), settings.tuning_folds) == 0
    role = (
        when(is_training & is_tuning, TUNING)
        .when(is_training, TRAINING)
        .otherwise(SCORED_ONLY)
    )
    rows = documents.select(
        col(id_col).alias("id"), role.alias("role"), col(text_col).alias("text")
    )
    return CountedCorpus(
        rows, settings.order, settings.block_bytes, settings.bucket_tokens
    )


def _score_corpus(
    corpus: CountedCorpus,
    weights: np.ndarray,
    settings: InterpolationConfig,
    id_col: str,
) -> DataFrame:
    score_block = partial(
        _score_block,
        weights,
        corpus.training_tokens,
        corpus.vocabulary_size,
        settings.base_smoothing,
    )
    scores = corpus.map_blocks(
        score_block, f"id {corpus.id_type}, {_SCORES_SCHEMA}", tuning=False
    )
    scores = scores.withColumn("train_tokens", lit(corpus.training_tokens).cast("long"))
    columns = (
        "is_training",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    return scores.select(col("id").alias(id_col), *columns)


def _fit_weights(corpus: CountedCorpus, settings: InterpolationConfig) -> np.ndarray:
    """Fit interpolation weights with EM, starting from 0.5. Unseen contexts have no estimate, so they keep weight 0."""
    extract_ngrams = partial(
        _held_out_ngrams, corpus.training_tokens - corpus.tuning_tokens
    )
    ngrams = materialize_large(
        corpus.map_blocks(
            extract_ngrams, "times binary, buckets binary, estimates binary", True
        )
    )
    weights = np.tile(np.sign(np.arange(_BUCKETS)) / 2, (settings.order, 1))
    schema = "cell long, chosen double, offered double, log_likelihood double"
    log_likelihood = -np.inf
    for _ in range(settings.max_steps):
        run_e_step = partial(
            _compute_expected_counts, weights, 1 / (corpus.vocabulary_size + 1)
        )
        expected_counts = (
            ngrams.mapInArrow(run_e_step, schema)
            .groupBy("cell")
            .agg(*sum_columns("chosen", "offered", "log_likelihood"))
        )
        prev_log_likelihood = log_likelihood
        log_likelihood = 0.0
        for (
            weight_index,
            emitted_count,
            reached_count,
            partial_log_likelihood,
        ) in expected_counts.collect():
            # A pseudocount of 0.5 per outcome keeps the weights of rare buckets away from 0 and 1.
            weights.flat[weight_index] = (
                (emitted_count + 0.5) / (reached_count + 1)
                if weight_index % _BUCKETS
                else 0.0
            )
            log_likelihood += partial_log_likelihood
        if (
            log_likelihood - prev_log_likelihood
            <= settings.tolerance * corpus.tuning_tokens
        ):
            break
    release(ngrams)
    return weights


def _compute_ml_estimates(
    block: TokenBlock, counts: np.ndarray, token_total: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context frequency bucket and the maximum-likelihood estimate for each order and token."""
    # Every word is followed by a token, so a context's count equals that of the shorter n-gram ending one token earlier.
    # The start padding occurs once per document, so it has the same count as the end token that closes the block.
    higher_order_contexts = (
        block.preceding(lower_order_counts, at_start=counts[0, -1])
        for lower_order_counts in counts[:-1]
    )
    context_counts = np.array(
        [np.full(counts.shape[1], token_total), *higher_order_contexts], float
    )
    return np.frexp(context_counts)[1], counts / np.maximum(context_counts, 1)


def _interpolate_probabilities(
    weights: np.ndarray, buckets: np.ndarray, estimates: np.ndarray, uniform: float
) -> list[np.ndarray]:
    """Return each token's interpolated probability at every model order, starting from order 0 (uniform)."""
    probabilities = [np.full(buckets.shape[1], uniform)]
    for bucket_weights, bucket, estimate in zip(weights, buckets, estimates):
        probabilities.append(
            probabilities[-1] + bucket_weights[bucket] * (estimate - probabilities[-1])
        )
    return probabilities


def _held_out_ngrams(
    token_total: int, block: TokenBlock, counts: np.ndarray
) -> pa.Table:
    _, first_indices, frequencies = np.unique(
        block.keys(len(counts)), return_index=True, return_counts=True
    )
    buckets, estimates = (
        values[:, first_indices]
        for values in _compute_ml_estimates(block, counts, token_total)
    )
    packed = (
        pack(frequencies, np.int32),
        pack(buckets, np.uint8),
        pack(estimates, np.float32),
    )
    return pa.table([[values] for values in packed], ["times", "buckets", "estimates"])


def _compute_expected_counts(
    weights: np.ndarray, uniform: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the expected token counts for each weight (the E-step).

    ``offered`` counts the tokens that reach its order because no higher order emitted them; ``chosen`` counts those
    emitted at that order.
    """
    emitted_counts, reached_counts, log_likelihood = np.zeros((3, *weights.shape))
    for row in iter_rows(batches):
        remaining_counts = unpack(row["times"], np.int32)
        buckets = (
            unpack(row["buckets"], np.uint8).reshape(len(weights), -1).astype(np.intp)
        )
        estimates = unpack(row["estimates"], np.float32).reshape(buckets.shape)
        probabilities = _interpolate_probabilities(weights, buckets, estimates, uniform)
        log_likelihood[0, 0] += remaining_counts @ np.log(probabilities[-1])
        for level in reversed(range(len(weights))):
            bucket = buckets[level]
            backoff_counts = (
                remaining_counts
                * (1 - weights[level])[bucket]
                * probabilities[level]
                / probabilities[level + 1]
            )
            reached_counts[level] += np.bincount(bucket, remaining_counts, _BUCKETS)
            emitted_counts[level] += np.bincount(
                bucket, remaining_counts - backoff_counts, _BUCKETS
            )
            remaining_counts = backoff_counts
    stats = {
        "chosen": emitted_counts.ravel(),
        "offered": reached_counts.ravel(),
        "log_likelihood": log_likelihood.ravel(),
    }
    yield pa.record_batch({"cell": np.arange(weights.size), **stats})


def _score_block(
    weights: np.ndarray,
    token_total: int,
    vocabulary_size: int,
    smoothing: float,
    block: TokenBlock,
    counts: np.ndarray,
) -> pa.Table:
    probabilities = _interpolate_probabilities(
        weights,
        *_compute_ml_estimates(block, counts, token_total),
        1 / (vocabulary_size + 1),
    )[-1]
    baseline_probabilities = (counts[0] + smoothing) / (
        token_total + smoothing * (vocabulary_size + 1)
    )
    return pa.table(
        {
            "id": block.ids,
            "is_training": np.full(len(block.ids), block.role != SCORED_ONLY),
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10(baseline_probabilities), block.starts
            ),
            "score": np.add.reduceat(np.log10(probabilities), block.starts),
        }
    )
