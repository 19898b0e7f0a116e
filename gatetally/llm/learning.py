"""Shared classifier utilities: a held-out split, bounded sampling of labelled texts, and logistic regression."""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from gatetally.llm.bit_planes import find_hamming_pairs
from gatetally.llm.simhash import with_fingerprints
from gatetally.scratch import materialize

_NEWTON_STEPS = 50


def is_held_out(document_id: Column, folds: int = 5) -> Column:
    """Check whether a document is in the evaluation fold, one of ``folds`` hash buckets. Null ids are never held out."""
    return coalesce(crc32(document_id.cast("string")) % folds == 0, lit(False))


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return a materialized ``(id, text, label)`` sample of at most ``max_examples`` documents, selected by id hash.

    Labels other than 0 and 1 are ignored, as are null ids and ids with conflicting labels. An id with several texts
    produces one example. Only the bounded sample is broadcast or shuffled.
    """
    labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    ).dropna()
    mean_labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    sampled_labels = (
        mean_labels.where(col("label").isin(0, 1))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = documents.select(
        col(id_col).alias("id"), coalesce(text_col, lit("")).alias("text")
    )
    examples = texts.join(broadcast(sampled_labels), "id").groupBy("id")
    return materialize(
        examples.agg(
            F.max("text").alias("text"), F.max("label").cast("int").alias("label")
        )
    )


def limit_by_bytes(
    sample: DataFrame, key_col: str, text_col: str, max_bytes: int
) -> DataFrame:
    """Limit a bounded sample to at most ``max_bytes`` of text, taking whole rows in key hash order."""
    sizes = sorted(sample.select(xxhash64(key_col), octet_length(text_col)).collect())
    overflow_hashes = [
        key_hash
        for (key_hash, _), total in zip(sizes, accumulate(size for _, size in sizes))
        if total > max_bytes
    ]
    return (
        sample.where(xxhash64(key_col) < overflow_hashes[0])
        if overflow_hashes
        else sample
    )


def deduplicate_sample(sample: DataFrame, max_distance: int = 12) -> DataFrame:
    """Drop examples that are near-duplicates of one with the same label and a smaller id.

    ``sample`` is the output of ``sample_labelled_documents``. A duplicated text should count as one observation;
    otherwise its ordinary words would appear predictive of its label. Near-duplicates have SimHash fingerprints at most
    ``max_distance`` bits apart; one in four million pairs of unrelated texts falls within 12 bits.
    """
    examples = (
        with_fingerprints(sample)
        .toArrow()
        .sort_by([("label", "ascending"), ("id", "ascending")])
    )
    labels, fingerprints = (
        examples[name].to_numpy() for name in ("label", "fingerprint")
    )
    first_indices = np.sort(
        np.unique(np.column_stack([labels, fingerprints]), axis=0, return_index=True)[1]
    )
    label_ends = np.searchsorted(
        labels[first_indices], labels[first_indices], side="right"
    )
    is_duplicate = np.zeros(len(first_indices), bool)
    for _, duplicate_indices in find_hamming_pairs(
        fingerprints[first_indices].view(np.uint64), label_ends, max_distance
    ):
        is_duplicate[duplicate_indices] = True
    deduplicated_ids = sample.sparkSession.createDataFrame(
        examples.select(["id"]).take(first_indices[~is_duplicate])
    )
    return sample.join(broadcast(deduplicated_ids), "id", "semi")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
    ) -> "Logistic":
        """Fit with Newton's method on standardised features. The ridge penalty keeps the result finite on any input."""
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 0.01)
        design_matrix = np.column_stack([(features - mean) / std, np.ones(len(labels))])
        ridge = penalty * np.diag([*np.ones(features.shape[1]), 0.01])
        coefficients = np.zeros(design_matrix.shape[1])
        for _ in range(_NEWTON_STEPS):
            probabilities = sigmoid(design_matrix @ coefficients)
            hessian = (
                design_matrix.T * (probabilities * (1 - probabilities))
            ) @ design_matrix + ridge
            step = np.linalg.solve(
                hessian,
                design_matrix.T @ (labels - probabilities) - ridge @ coefficients,
            )
            coefficients += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-9:
                break
        weights = coefficients[:-1] / std
        return cls(weights, float(coefficients[-1] - weights @ mean))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(axis=1) + self.intercept
