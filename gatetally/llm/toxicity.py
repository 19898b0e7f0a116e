"""Score toxicity with a k-nearest-neighbours classifier over labelled examples.

Texts are TF-IDF vectors over all their words, with document frequencies from the whole corpus. Words and stems that
predict the label (markers) are separate, boosted terms, because topic and language would otherwise dominate. A
block-max inverted index over all words in the examples finds each text's nearest neighbours by exact cosine similarity.
Their distance-weighted vote is calibrated to a probability by a logistic regression fitted to the examples'
leave-one-out votes.

The model's size is bounded by its parameters. It is broadcast, so the corpus is scanned and never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from gatetally.llm.batches import iter_text_slices, with_text_columns
from gatetally.llm.cosine_index import CosineIndex, SparseRows
from gatetally.llm.learning import (
    Logistic,
    sample_labelled_documents,
    sigmoid,
    limit_by_bytes,
    deduplicate_sample,
)
from gatetally.llm.packing import broadcast_compressed
from gatetally.llm.ragged import build_list_array, offsets_to_list_indices
from gatetally.llm.terms import (
    Vocabulary,
    collect_sparse_features,
    count_document_frequencies,
    select_markers,
    collect_word_hashes,
)
from gatetally.scratch import eager_shuffle_cleanup, scratch_scope, replace_materialized

# Added to every distance, so that one nearby mislabelled example cannot dominate the vote.
_MIN_DISTANCE = 0.5


@dataclass(frozen=True)
class TfIdf:
    """TF-IDF vectorizer. ``weights`` has one entry per term, plus a final one for out-of-vocabulary words."""

    vocabulary: Vocabulary
    weights: np.ndarray

    def vectors(self, texts: pa.StringArray) -> SparseRows:
        """Return L2-normalized vectors, using raw term frequency for markers and log-scaled frequency for words.

        Out-of-vocabulary words match nothing, but contribute to the norm.
        """
        counts = self.vocabulary.count(texts)
        frequencies = np.where(
            counts.terms < len(self.vocabulary.markers),
            counts.values,
            1 + np.log(counts.values),
        )
        weighted = counts._replace(
            values=frequencies * self.weights.take(counts.terms, mode="clip")
        )
        return weighted.unit_length().only(counts.terms < self.vocabulary.size)


@dataclass(frozen=True)
class ToxicityModel:
    """The broadcast example index and the calibration that maps neighbour votes to a probability."""

    examples: Broadcast
    calibration: Logistic
    markers: list[str]
    id_type: DataType


@dataclass(frozen=True)
class _ExampleIndex:
    """Nearest-neighbour index of the labelled examples, ordered by id."""

    space: TfIdf
    index: CosineIndex
    example_ids: pa.Array
    labels: np.ndarray
    neighbours: int

    def assess(self, texts: pa.StringArray, calibration: Logistic) -> list:
        """Return each text's score, matched markers and nearest neighbours."""
        vectors = self.space.vectors(texts)
        markers = pa.array(self.space.vocabulary.markers, pa.string())
        nearest, cosines = self.index.nearest(vectors, self.neighbours)
        scores = sigmoid(calibration.log_odds(self._vote(nearest, cosines)))
        marker_hits = vectors.only(vectors.terms < len(markers))
        neighbour_rows = nearest[nearest >= 0]
        neighbour_structs = pa.StructArray.from_arrays(
            [
                self.example_ids.take(neighbour_rows),
                cosines[nearest >= 0].clip(max=1),
                self.labels[neighbour_rows],
            ],
            ["example_id", "cosine", "label"],
        )
        return [
            scores,
            build_list_array(
                offsets_to_list_indices(marker_hits.offsets),
                markers.take(marker_hits.terms),
                len(texts),
            ),
            build_list_array(
                np.nonzero(nearest >= 0)[0], neighbour_structs, len(texts)
            ),
        ]

    def votes_of_the_others(
        self, examples: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each indexed example's row index and leave-one-out vote."""
        row_by_id = {
            example_id: row
            for row, example_id in enumerate(self.example_ids.to_pylist())
        }
        for batch, texts in iter_text_slices(examples, "text"):
            query_rows = np.array(
                [row_by_id[example_id] for example_id in batch["id"].to_pylist()]
            )
            matches = self.index.nearest(self.space.vectors(texts), self.neighbours + 1)
            non_self_idx = np.argsort(
                matches[0] == query_rows[:, None], axis=1, kind="stable"
            )[:, :-1]
            votes = self._vote(
                *(
                    np.take_along_axis(values, non_self_idx, axis=1)
                    for values in matches
                )
            )
            yield pa.record_batch(
                {"row": query_rows, "nearness": votes[:, 0], "share": votes[:, 1]}
            )

    def _vote(self, nearest: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return two features: similarity to toxic neighbours, and their inverse-distance-weighted vote share.

        The share alone would mislead: a text with just one word in common with toxic examples still retrieves them,
        but with low similarity. Missing neighbours count as non-toxic.
        """
        labels = np.append(self.labels, 0)[nearest]
        weights = 1 / (1 - cosines + _MIN_DISTANCE)
        return np.column_stack(
            [
                (cosines * labels).mean(axis=1),
                np.average(labels, axis=1, weights=weights),
            ]
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    neighbours: int = 10,
    emphasis: float = 8.0,
    max_examples: int = 20_000,
    max_sample_bytes: int = 128 * 2**20,
    max_markers: int = 4_096,
    copy_distance: int | None = 12,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model by indexing all words of a labelled sample (see ``learning.sample_labelled_documents``).

    The sample is limited to ``max_examples`` untruncated texts and ``max_sample_bytes``, and the model is about the same
    size. Examples with the same label and fingerprints within ``copy_distance`` bits are deduplicated; None disables
    this. Up to ``max_markers`` predictive words and stems are weighted at ``emphasis`` times their IDF. Document
    frequencies count every row of ``documents``, and words outside the sample get a document frequency of zero. Without
    toxic examples, every score is below 0.5.
    """
    with scratch_scope(documents.sparkSession), eager_shuffle_cleanup(
        documents.sparkSession
    ):
        sample = sample_labelled_documents(
            documents, labels, label_col, max_examples, id_col, text_col
        )
        bounded = limit_by_bytes(sample, "id", "text", max_sample_bytes)
        examples = replace_materialized(
            sample,
            (
                bounded
                if copy_distance is None
                else deduplicate_sample(bounded, copy_distance)
            ),
        )
        vocabulary = Vocabulary(
            select_markers(examples, max_markers), collect_word_hashes(examples)
        )

        frequencies, document_count = count_document_frequencies(
            documents.select(col(text_col).alias("text")), vocabulary
        )
        weights = 1 + np.log((1 + document_count) / (1 + np.append(frequencies, 0)))
        weights[: len(vocabulary.markers)] *= emphasis
        return _fit_calibrated_model(examples, TfIdf(vocabulary, weights), neighbours)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, ``terms`` and ``neighbours``, replacing any existing columns with those names.

    ``score`` is the probability that the text is toxic, and depends only on the text. To explain it, ``terms`` lists the
    markers found in the text and ``neighbours`` lists the nearest examples with their cosine similarity and label,
    nearest first, with ties broken by the smaller id.

    Texts are not truncated. Null and empty texts have no neighbours, and score as if all neighbours were non-toxic.
    Rows are scored independently, including duplicates, and empty input gives empty output.
    """
    examples = model.examples
    calibration = model.calibration
    neighbour_type = f"struct<example_id: {model.id_type.simpleString()}, cosine: double, label: int>"
    schema = f"score double, terms array<string>, neighbours array<{neighbour_type}>"
    return with_text_columns(
        documents,
        text_col,
        schema,
        lambda texts: examples.value.assess(texts, calibration),
    )


def _fit_calibrated_model(
    sample: DataFrame, vectorizer: TfIdf, neighbours: int
) -> ToxicityModel:
    table, vectors = collect_sparse_features(sample, vectorizer.vectors)
    ids = table["id"].combine_chunks()
    labels = table["label"].to_numpy()
    pa.default_memory_pool().release_unused()
    index = CosineIndex(vectors, vectorizer.vocabulary.size)
    examples = broadcast_compressed(
        sample.sparkSession, _ExampleIndex(vectorizer, index, ids, labels, neighbours)
    )

    schema = "row long, nearness double, share double"
    votes = sample.mapInArrow(
        lambda batches: examples.value.votes_of_the_others(batches), schema
    ).toArrow()
    votes = np.column_stack(votes.sort_by("row").columns[1:])
    # Add one unanimous pseudo-observation per class to stabilize the fit when there are few or no examples.
    calibration = Logistic.fit(
        np.vstack([votes, [0, 0], [1, 1]]), np.append(labels, [0, 1])
    )
    return ToxicityModel(
        examples,
        calibration,
        vectorizer.vocabulary.markers,
        sample.schema["id"].dataType,
    )
