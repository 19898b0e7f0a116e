"""Detect benchmark contamination by finding passages that documents share with benchmark items.

The benchmark's word windows are indexed for Wu-Manber search and broadcast, so the search scans the corpus without
shuffling it. The benchmark's size is checked first: if it is too large for one index, it is searched in several passes.
Each extra pass rescans the source and materializes only its hits, which are merged and joined to the documents once.
"""

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from gatetally.llm.batches import with_text_columns
from gatetally.llm.passes import process_sequentially, split_into_batches
from gatetally.llm.ragged import (
    count_pairs,
    expand_ranges,
    build_list_array,
    list_indices_to_offsets,
)
from gatetally.llm.words import split_words
from gatetally.llm.wu_manber import PatternSet
from gatetally.scratch import materialize


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
    pass_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``spans``, ``item_ids`` and ``n_hit``, replacing any existing columns with those names.

    ``benchmark`` must have ``item_id`` and ``text``. Texts are tokenized with ``words.split_words``. Each item is split
    into sliding windows of ``window_words`` words; a shorter item is a single window. ``spans`` holds the maximal
    ``[start, stop)`` ranges of a document's words covered by matching windows, ``n_hit`` is the number of covered
    words, and ``item_ids`` holds the sorted ids of the matched items. Each pass searches for about
    ``pass_bytes`` of benchmark text, using an index about twenty times that size.

    Null and empty texts have no words in either input, and long texts are not truncated. Each document row is processed
    independently, including duplicates. Items that share an id count as one; an item with a null id produces hits but
    is omitted from ``item_ids``. An empty benchmark produces no hits, and empty ``documents`` give an empty result.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select("item_id", "text").where(col("text") != "").distinct()
    first_batch, *remaining_batches = split_into_batches(
        items, octet_length("text"), pass_bytes
    )
    result = _search(documents, text_col, first_batch.toArrow(), window_words)
    if remaining_batches:
        result = _merge_hits(
            result,
            text_col,
            _find_hits(
                documents.select(text_col).toDF("text"), remaining_batches, window_words
            ),
        )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return result.withColumn("n_hit", n_hit)


class _WindowIndex:
    """Index of benchmark windows. Each window length has its own tables, so a short item does not limit all shifts."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self._item_ids = items["item_id"].unique().drop_null().sort()
        item_indices = (
            pc.index_in(items["item_id"], self._item_ids).fill_null(-1).to_numpy()
        )
        words = split_words(items["text"].combine_chunks().cast(pa.string()))
        self._vocabulary = words.distinct
        self._sets = []
        lengths = np.minimum(np.diff(words.offsets), window_words)
        for length in np.unique(lengths[lengths > 0]):
            item_rows = np.flatnonzero(lengths == length)
            range_indices, starts = expand_ranges(
                words.offsets[item_rows], words.offsets[item_rows + 1] - length + 1
            )
            windows = np.lib.stride_tricks.sliding_window_view(words.codes, length)[
                starts
            ]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            source_items = item_indices[item_rows[range_indices]]
            pattern_ids, source_items, _ = count_pairs(
                pattern_ids[source_items >= 0], source_items[source_items >= 0]
            )
            self._sets.append(
                (
                    PatternSet(patterns),
                    list_indices_to_offsets(pattern_ids, len(patterns)),
                    source_items,
                )
            )

    def search(self, texts: pa.StringArray) -> list:
        """Return the word count, matched spans and matched item ids for each text."""
        words = split_words(texts)
        symbols = (
            pc.index_in(words.distinct, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        word_to_text = words.text_numbers
        is_hit = np.zeros(len(symbols), bool)
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for positions, text_indices, item_indices in self._occurrences(
            symbols, word_to_text
        ):
            is_hit[positions] = True
            text_item_pairs.append(count_pairs(text_indices, item_indices)[:2])
        text_indices, item_indices, _ = count_pairs(*np.hstack(text_item_pairs))
        item_ids = build_list_array(
            text_indices, self._item_ids.take(item_indices), len(texts)
        )

        hits = np.flatnonzero(is_hit)
        # Consecutive hits belong to the same span if and only if word position plus text index increases by one.
        _, first_indices, span_lengths = np.unique(
            hits + word_to_text[hits] - np.arange(len(hits)),
            return_index=True,
            return_counts=True,
        )
        span_to_text = word_to_text[hits[first_indices]]
        starts = hits[first_indices] - words.offsets[span_to_text]
        spans = pa.StructArray.from_arrays(
            [starts, starts + span_lengths], ["start", "stop"]
        )
        return [
            np.diff(words.offsets),
            build_list_array(span_to_text, spans, len(texts)),
            item_ids,
        ]

    def _occurrences(
        self, symbols: np.ndarray, word_to_text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matched word positions, along with the text and item indices of the matching pairs."""
        for patterns, source_offsets, source_items in self._sets:
            for starts, pattern_ids in patterns.occurrences(symbols):
                in_same_text = (
                    word_to_text[starts] == word_to_text[starts + patterns.length - 1]
                )
                starts = starts[in_same_text]
                text_indices, pattern_ids, _ = count_pairs(
                    word_to_text[starts], pattern_ids[in_same_text]
                )
                range_indices, source_indices = expand_ranges(
                    source_offsets[pattern_ids], source_offsets[pattern_ids + 1]
                )
                yield starts[:, None] + np.arange(patterns.length), text_indices[
                    range_indices
                ], source_items[source_indices]


def _search(
    documents: DataFrame, text_col: str, items: pa.Table, window_words: int
) -> DataFrame:
    index = documents.sparkSession.sparkContext.broadcast(
        _WindowIndex(items, window_words)
    )
    id_type = from_arrow_type(items["item_id"].type).simpleString()
    schema = f"n_words long, spans array<struct<start: long, stop: long>>, item_ids array<{id_type}>"
    return with_text_columns(
        documents, text_col, schema, lambda texts: index.value.search(texts)
    )


def _find_hits(
    texts: DataFrame, benchmark_batches: list[DataFrame], window_words: int
) -> DataFrame:
    """Return ``(digest, spans, item_ids)`` for each distinct text that matches any benchmark batch."""

    def search_batch(items: pa.Table) -> DataFrame:
        hits = _search(texts, "text", items, window_words).where(size("spans") > 0)
        return hits.select(
            sha2("text", 256).alias("digest"), "spans", "item_ids"
        ).dropDuplicates(["digest"])

    aggregations = (
        flatten(collect_list(name)).alias(name) for name in ("spans", "item_ids")
    )
    return materialize(
        process_sequentially(benchmark_batches, search_batch)
        .groupBy("digest")
        .agg(*aggregations)
    )


def _merge_hits(first_pass: DataFrame, text_col: str, hits: DataFrame) -> DataFrame:
    rows = first_pass.select(
        sha2(coalesce(text_col, lit("")), 256).alias("digest"), struct("*").alias("row")
    )
    spans, item_ids = (
        concat(col("row")[name], coalesce(name, array()))
        for name in ("spans", "item_ids")
    )
    merged = col("row").withField("spans", _merge_spans(spans))
    merged = merged.withField("item_ids", array_sort(array_distinct(item_ids)))
    return rows.join(hits, "digest", "left").select(merged.alias("row")).select("row.*")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and stops are sorted separately; a new span begins wherever a start exceeds the previous stop.
    """

    def merge(boundaries: Column) -> Column:
        starts = boundaries["starts"]
        stops = boundaries["stops"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(stops, i - 1), lit(True))
        )
        merged_stops = F.filter(
            stops, lambda stop, i: coalesce(stop < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    boundaries = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["stop"]).alias("stops"),
    )
    return get(transform(array(boundaries), merge), 0)
