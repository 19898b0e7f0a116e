"""Extract term features from text: all words, plus marker terms for the positive class.

A marker is either a whole word, encoded with a trailing space, or a prefix of longer words ("idiot" for "idiotic").
Markers are selected for significant association with the label (Yang and Pedersen, 1997) and counted alongside words.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, log, when

from gatetally.llm.batches import iter_text_slices, with_text_columns
from gatetally.llm.cosine_index import SparseRows
from gatetally.llm.packing import broadcast_compressed
from gatetally.llm.ragged import (
    count_pairs,
    list_indices_to_offsets,
    offsets_to_list_indices,
)
from gatetally.llm.words import hash_words, split_unicode_words
from gatetally.scratch import materialize, release
from gatetally.shipping import ship_package

_PREFIX_LENGTHS = range(3, 9)
_ENOUGH_TERMS_PER_EXAMPLE = 5
# Distinct words sharing a prefix each count toward it, capped so that no single example can make it significant.
_MAX_EVIDENCE_PER_EXAMPLE = 3


@dataclass(frozen=True)
class Vocabulary:
    """A term index that assigns ids to markers first, then to known words, which are stored as sorted hashes."""

    markers: list[str]
    word_hashes: np.ndarray

    @property
    def size(self) -> int:
        return len(self.markers) + len(self.word_hashes)

    def count(self, texts: pa.StringArray) -> SparseRows:
        """Return term frequencies for each text. Out-of-vocabulary words get temporary ids starting at ``size``."""
        words = split_unicode_words(texts)
        hashes = hash_words(words.distinct)
        vocab_indices = np.searchsorted(self.word_hashes, hashes)
        is_known = (
            self.word_hashes.take(vocab_indices, mode="clip") == hashes
            if len(self.word_hashes)
            else False
        )
        word_ids = np.where(
            is_known,
            len(self.markers) + vocab_indices,
            self.size + np.arange(len(hashes)),
        )

        markers = pa.array(self.markers, pa.string())
        marker_ids = np.array(
            [
                pc.index_in(form, markers).fill_null(-1).to_numpy()
                for form in _iter_term_forms(words.distinct)
            ]
        )
        positions = np.flatnonzero((marker_ids >= 0).any(axis=0)[words.codes])
        matches = marker_ids[:, words.codes[positions]]
        text_indices = words.text_numbers
        row_indices, term_ids, counts = count_pairs(
            np.append(
                text_indices, text_indices[positions[np.nonzero(matches >= 0)[1]]]
            ),
            np.append(word_ids[words.codes], matches[matches >= 0]),
        )
        return SparseRows(
            list_indices_to_offsets(row_indices, len(texts)), term_ids, counts
        )

    def count_known(self, texts: pa.StringArray) -> SparseRows:
        counts = self.count(texts)
        return counts.only(counts.terms < self.size)


def collect_word_hashes(examples: DataFrame) -> np.ndarray:
    """Collect the sorted, distinct word hashes from the ``text`` column of a bounded sample."""
    ship_package(examples.sparkSession)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_text_slices(batches, "text"):
            yield pa.record_batch(
                {"hash": hash_words(split_unicode_words(texts).distinct).view(np.int64)}
            )

    return np.unique(
        examples.select("text")
        .mapInArrow(hash_partition, "hash long")
        .toArrow()[0]
        .to_numpy()
        .view(np.uint64)
    )


def count_document_frequencies(
    texts: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, int]:
    """Return each term's document frequency in ``text`` and the row count. Each task emits one partial sum per term."""
    ship_package(texts.sparkSession)
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(broadcast_vocab.value.size + 1, np.int64)
        for _, text_batch in iter_text_slices(batches, "text"):
            np.add.at(doc_freqs, broadcast_vocab.value.count_known(text_batch).terms, 1)
            doc_freqs[-1] += len(text_batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    terms, doc_freqs = (
        texts.mapInArrow(count_partition, "term long, holders long")
        .groupBy("term")
        .sum("holders")
        .toArrow()
        .columns
    )
    totals = np.bincount(terms.to_numpy(), doc_freqs.to_numpy(), vocabulary.size + 1)
    return totals[:-1], int(totals[-1])


def select_markers(examples: DataFrame, max_markers: int) -> list[str]:
    """Select the words and prefixes that predict label 1 in a bounded sample of ``(id, text, label)`` rows.

    Selection is greedy, in descending order of significance. A candidate is skipped if it overlaps a selected marker
    or if all its examples already have enough markers, which excludes ordinary words from heavily duplicated texts.
    """
    candidates = _find_significant_terms(examples, max_markers)
    count_terms = Vocabulary(candidates, np.empty(0, np.uint64)).count_known
    _, counts = collect_sparse_features(examples.where(col("label") == 1), count_terms)
    order = np.argsort(counts.terms, kind="stable")
    postings = np.split(
        offsets_to_list_indices(counts.offsets)[order],
        list_indices_to_offsets(counts.terms[order], len(candidates))[1:-1],
    )
    selected = []
    markers_per_example = np.zeros(counts.size, int)
    for term, example_indices in zip(candidates, postings):
        is_needed = (
            markers_per_example[example_indices] < _ENOUGH_TERMS_PER_EXAMPLE
        ).any()
        if is_needed and not any(
            term.startswith(marker) or marker.startswith(term) for marker in selected
        ):
            selected.append(term)
            markers_per_example[example_indices] += 1
    return selected


def collect_sparse_features(
    examples: DataFrame, featurize: Callable[[pa.StringArray], SparseRows]
) -> tuple[pa.Table, SparseRows]:
    """Collect the non-text columns and sparse text features of a bounded sample, both sorted by id."""
    broadcast_featurizer = broadcast_compressed(examples.sparkSession, featurize)

    def featurize_batch(texts: pa.StringArray) -> list[pa.Array]:
        offsets, terms, values = broadcast_featurizer.value(texts)
        columns = terms.astype(np.int32), values.astype(np.float32)
        return [
            pa.ListArray.from_arrays(offsets.astype(np.int32), column)
            for column in columns
        ]

    featurized = with_text_columns(
        examples,
        "text",
        "terms array<int>, values array<float>",
        featurize_batch,
        keep_text=False,
    )
    table = featurized.toArrow()
    feature_dtypes = {"terms": np.int32, "values": np.float32}
    order = pc.sort_indices(table["id"]).to_numpy()
    offsets = np.cumsum(
        [0, *pc.list_value_length(table["terms"]).take(order).to_pylist()]
    )
    # Concatenate row by row, because sorting the table would keep several copies of it in memory.
    flat_arrays = (
        np.concatenate(
            [np.empty(0, dtype), *(table[name][row].values.to_numpy() for row in order)]
        )
        for name, dtype in feature_dtypes.items()
    )
    return table.drop_columns(list(feature_dtypes)).take(order), SparseRows(
        offsets, *flat_arrays
    )


def _find_significant_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return terms that occur mostly with label 1 and significantly more often than chance, by descending G statistic."""
    ship_package(examples.sparkSession)
    partial_counts = examples.mapInArrow(
        _count_documents_per_term, "term string, marked long, unmarked long"
    )
    term_counts = materialize(
        partial_counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in ("marked", "unmarked"))
        )
    )
    positive = col("marked")
    negative = col("unmarked")
    total_positive, total_negative, num_tests = term_counts.agg(
        F.sum(positive), F.sum(negative), count_if(positive > 1)
    ).first()
    terms = []
    if total_positive and total_negative:
        # Longer texts contain more terms, so the base rate uses term counts rather than example counts.
        base_rate = total_positive / (total_positive + total_negative)

        def compute_deviance(count: Column, expected_rate: float) -> Column:
            return when(
                count > 0,
                2 * count * log(count / ((positive + negative) * expected_rate)),
            ).otherwise(0.0)

        g_statistic = compute_deviance(positive, base_rate) + compute_deviance(
            negative, 1 - base_rate
        )
        is_significant = (positive > _MAX_EVIDENCE_PER_EXAMPLE) & (
            g_statistic > 2 * math.log(1 + num_tests)
        )
        candidates = term_counts.where(
            is_significant & (positive / (positive + negative) > (1 + base_rate) / 2)
        )
        top_terms = candidates.orderBy(
            g_statistic.desc(), length("term").desc(), "term"
        ).limit(max_terms)
        terms = [row.term for row in top_terms.collect()]
    release(term_counts)
    return terms


def _count_documents_per_term(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches, "text"):
        words = split_unicode_words(texts)
        labels = batch["label"].to_numpy()
        text_indices, codes, _ = count_pairs(words.text_numbers, words.codes)
        for form in _iter_term_forms(words.distinct):
            encoded = form.dictionary_encode(null_encoding="encode")
            row_indices, term_ids, distinct_word_counts = count_pairs(
                text_indices, encoded.indices.to_numpy()[codes]
            )
            capped_counts = np.minimum(distinct_word_counts, _MAX_EVIDENCE_PER_EXAMPLE)
            counts = np.bincount(
                2 * term_ids + labels[row_indices],
                capped_counts,
                2 * len(encoded.dictionary),
            ).astype(int)
            term_counts = pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "marked": counts[1::2],
                    "unmarked": counts[::2],
                }
            )
            yield term_counts.drop_null()


def _iter_term_forms(words: pa.StringArray) -> Iterator[pa.StringArray]:
    """Yield the whole-word terms, then the prefixes of each length, with null where a word is not longer than that."""
    yield pc.binary_join_element_wise(words, "", " ")
    word_lengths = pc.utf8_length(words)
    for prefix_length in _PREFIX_LENGTHS:
        yield pc.if_else(
            pc.greater(word_lengths, prefix_length),
            pc.utf8_slice_codeunits(words, 0, prefix_length),
            None,
        )
