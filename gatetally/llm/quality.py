"""Score document quality by combining a text classifier with per-site priors.

A classifier predicts the probability that each text is high quality. These probabilities are the observations of a
hierarchical model: paths vary around their host mean, and hosts around the corpus mean. The three variance
components are estimated from grouped sums (empirical Bayes), so a path or host with few documents is shrunk toward
its parent level, and sites have no effect in a corpus where they do not differ. The leave-one-out posterior of a
document's path then replaces the corpus mean as the prior for its classifier score.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atanh,
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    tanh,
    try_parse_url,
)

from gatetally.llm.batches import utf8_bytes, with_text_columns
from gatetally.llm.learning import Logistic, sample_labelled_documents
from gatetally.llm.ragged import count_pairs
from gatetally.llm.words import split_words
from gatetally.scratch import materialize, release

# Byte classes whose relative frequencies are features. Lowercase and non-ASCII letters fall in the default class.
_BYTE_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"|/\\_=+<>[]{}",
    b"#$%&*@^`~",
)
_KIND_OF_BYTE = np.array(
    [
        next(
            (kind for kind, members in enumerate(_BYTE_KINDS, 1) if byte in members), 0
        )
        for byte in range(256)
    ],
    np.uint8,
)
_FEATURE_COUNT = len(_BYTE_KINDS) + 8
# Clip site priors so that strong text evidence can always outweigh them.
_MAX_PROBABILITY = 0.999


class _VarianceComponents(NamedTuple):
    """The corpus mean of the text scores and their variance at each level of the hierarchy."""

    mean: float
    within_paths: float
    between_paths: float
    between_hosts: float


def fit_text_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Logistic:
    """Fit a quality classifier (label 1 is high quality) on up to ``max_examples`` rows from ``sample_labelled_documents``.

    With no training examples, the classifier predicts 0.5 for every text.
    """
    sample = sample_labelled_documents(
        documents, labels, label_col, max_examples, id_col, text_col
    )
    featurized = with_text_columns(
        sample,
        "text",
        "features array<double>",
        lambda texts: [list(_extract_text_features(texts))],
        keep_text=False,
    )
    examples = featurized.toArrow().sort_by("id")
    release(sample)
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, _FEATURE_COUNT)
    )
    return Logistic.fit(features, examples["label"].to_numpy())


def score_quality(
    documents: DataFrame,
    classifier: Logistic,
    host: Column,
    path: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``text_score``, ``host_prior``, ``path_prior`` and ``score``.

    The scores and priors are probabilities of high quality. Use ``parse_site`` to get ``host`` and ``path`` from a URL.

    Texts are not truncated, and null text is treated as empty. A null host or path forms its own group. Rows with
    null or duplicate ids are counted and scored. Other columns are ignored, and empty input returns an empty result.
    """
    site = struct(struct(host.alias("name")).alias("host"), path.alias("path"))
    texts = documents.select(
        col(id_col).alias("id"), site.alias("site"), col(text_col).alias("text")
    )
    text_scores = with_text_columns(
        texts,
        "text",
        "log_odds double",
        lambda batch: [classifier.log_odds(_extract_text_features(batch))],
        keep_text=False,
    )
    text_scores = materialize(
        text_scores.withColumn("text_score", _sigmoid(col("log_odds")))
    )

    score = col("text_score")
    size = col("size")
    total = col("total")
    path_aggs = (
        count("*").cast("double").alias("size"),
        F.sum(score).alias("total"),
        F.sum(score * score).alias("squares"),
    )
    path_stats = materialize(
        text_scores.groupBy("site").agg(*path_aggs).withColumn("host", col("site.host"))
    )
    mean, within, between_paths, between_hosts = _estimate_variance_components(
        path_stats
    )

    def apply_weight(value: Column, path_size: Column) -> Column:
        """Weight a path's count or sum for the host estimate, relative to the precision of the corpus prior."""
        return value * between_hosts / (within + path_size * between_paths)

    host_aggs = F.sum(apply_weight(size, size)).alias("host_size"), F.sum(
        apply_weight(total, size)
    ).alias("host_total")
    # Materialize the aggregates so Spark can split skewed joins when one host dominates the corpus.
    site_stats = materialize(
        path_stats.join(
            host_stats := materialize(path_stats.groupBy("host").agg(*host_aggs)),
            "host",
        )
    )
    release(path_stats, host_stats)

    host_total = (
        col("host_total")
        - apply_weight(total, size)
        + apply_weight(total - score, size - 1)
    )
    host_size = (
        col("host_size") - apply_weight(size, size) + apply_weight(size - 1, size - 1)
    )
    host_prior = (mean + host_total) / (1 + host_size)
    path_prior = (within * host_prior + between_paths * (total - score)) / (
        within + between_paths * (size - 1)
    )
    return text_scores.join(site_stats, "site").select(
        col("id").alias(id_col),
        col("host.name").alias("host"),
        "site.path",
        "text_score",
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
        _sigmoid(
            col("log_odds") + F.round(_logit(path_prior) - _logit(lit(mean)), 9)
        ).alias("score"),
    )


def parse_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host without ``www.`` and its first path directory, or nulls for an invalid URL."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def _estimate_variance_components(path_stats: DataFrame) -> _VarianceComponents:
    """Compute the method-of-moments estimates for an unbalanced nested ANOVA."""
    size, total = col("size"), col("total")
    host_exprs = {
        "size": size,
        "total": total,
        "paths": lit(1),
        "squares": col("squares"),
        "path_squares": total * total / size,
        "path_pairs": size * size,
    }
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(expr).alias(name) for name, expr in host_exprs.items())
    )
    corpus_exprs = {name: col(name) for name in host_exprs} | {
        "hosts": lit(1),
        "host_squares": total * total / size,
        "host_pairs": size * size,
        "path_overlap": col("path_pairs") / size,
    }
    sums = host_stats.agg(
        *(F.sum(expr).alias(name) for name, expr in corpus_exprs.items())
    ).first()
    if not sums.size:
        return _VarianceComponents(0.5, 1.0, 0.0, 0.0)

    def estimate_variance(excess: float, effective_dof: float) -> float:
        return max(0.0, excess / effective_dof) if effective_dof > 0.5 else 0.0

    mean = sums.total / sums.size
    # Add one pseudo-observation with the maximum possible variance to keep the estimate positive.
    within = (max(0.0, sums.squares - sums.path_squares) + 0.25) / (
        sums.size - sums.paths + 1
    )
    path_excess = (
        sums.path_squares - sums.host_squares - (sums.paths - sums.hosts) * within
    )
    between_paths = estimate_variance(path_excess, sums.size - sums.path_overlap)
    host_excess = sums.host_squares - mean * sums.total - (sums.hosts - 1) * within
    host_excess -= (sums.path_overlap - sums.path_pairs / sums.size) * between_paths
    return _VarianceComponents(
        mean,
        within,
        between_paths,
        estimate_variance(host_excess, sums.size - sums.host_pairs / sums.size),
    )


def _extract_text_features(texts: pa.StringArray) -> np.ndarray:
    """Extract language-independent features for each text: byte class ratios, word lengths and repetition."""
    content, byte_offsets = utf8_bytes(texts)
    num_kinds = len(_BYTE_KINDS) + 1
    bin_indices = (
        np.repeat(np.arange(len(texts)) * num_kinds, np.diff(byte_offsets))
        + _KIND_OF_BYTE[content]
    )
    kind_counts = np.bincount(bin_indices, minlength=len(texts) * num_kinds).reshape(
        -1, num_kinds
    )
    byte_ratios = kind_counts[:, 1:] / np.maximum(np.diff(byte_offsets), 1)[:, None]

    words = split_words(texts)
    text_indices = words.text_numbers
    word_counts = np.diff(words.offsets)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    pair_text_indices, _, term_counts = count_pairs(text_indices, words.codes)

    def average_per_word(
        row_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, values, len(texts)) / np.maximum(word_counts, 1)

    word_ratios = [
        average_per_word(text_indices[word_lengths <= 3]),
        average_per_word(text_indices[word_lengths > 20]),
        average_per_word(
            text_indices[1:][(np.diff(words.codes) == 0) & (np.diff(text_indices) == 0)]
        ),
        average_per_word(pair_text_indices, term_counts - 1),
        average_per_word(pair_text_indices, term_counts * (term_counts - 1.0))
        / np.maximum(word_counts - 1, 1),
    ]
    length_features = [
        np.log1p(word_counts),
        np.log1p(average_per_word(text_indices, word_lengths)),
        word_counts == 0,
    ]
    return np.column_stack(
        [np.sqrt(byte_ratios), *np.sqrt(word_ratios), *length_features]
    )


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(log_odds / 2)


def _logit(probability: Column) -> Column:
    return 2 * atanh(
        2
        * least(greatest(probability, lit(1 - _MAX_PROBABILITY)), lit(_MAX_PROBABILITY))
        - 1
    )
