"""Rank documents against text queries using an integer variant of BM25.

The index is partitioned by document: each task builds shards of impact-sorted posting lists from its own texts, so
indexing needs no shuffle and posting list length is bounded by the shard size, even for a term in every document. A
search sums document frequencies across shards, broadcasts a size-limited batch of weighted queries, and runs ``nra``
on every shard. Each task tracks the top scores per query across its shards, so only top-k candidates are shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    desc,
    inline,
    make_valid_utf8,
    octet_length,
    row_number,
)

from gatetally.functions.numbers import zero_if_null
from gatetally.llm.batches import iter_rows, iter_text_slices, with_text_columns
from gatetally.llm.nra import PostingLists, find_top_k_documents
from gatetally.llm.packing import pack, unpack
from gatetally.llm.passes import process_sequentially, split_into_batches
from gatetally.llm.ragged import count_pairs, list_indices_to_offsets
from gatetally.llm.words import split_words
from gatetally.scratch import materialize
from gatetally.shipping import ship_package

# Upper bound on an impact score, regardless of term frequency.
_IMPACT_SCALE = 1_000_000
_POSTING_LISTS_SCHEMA = (
    "terms array<string>, list_lengths array<long>, documents binary, impacts binary"
)


class Bm25Params(NamedTuple):
    """Standard BM25 parameters as integers: ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 75


def build_index(
    documents: DataFrame,
    bm25: Bm25Params = Bm25Params(),
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Build an inverted index with one row per shard of about ``shard_bytes`` of text. It can be saved as Parquet.

    Texts are tokenized by ``words.split_words``. Given ``N`` documents with at least one term and ``L`` terms in
    total, a term that occurs ``tf`` times in a document of length ``n`` has the impact
    ``10**9 * tf // (1000 * tf + k1_tenths * m)``, where ``m = 100 - b_percent + b_percent * n * N // L``.

    Null and empty texts have no terms and never match. Long texts are not truncated. Each row is a separate document,
    including duplicates and rows with a null id. Other columns are ignored, and empty input produces an empty index.
    """
    if bm25.k1_tenths < 0 or not 0 <= bm25.b_percent <= 100:
        raise ValueError(
            f"k1 must not be negative, and b must lie between 0 and 100 percent: {bm25}"
        )
    texts = documents.select(col(id_col).alias("id"), col(text_col).alias("text"))
    doc_lengths = with_text_columns(
        texts,
        "text",
        "n long",
        lambda batch: [np.diff(split_words(batch).offsets)],
        False,
    )
    corpus_stats = tuple(
        doc_lengths.agg(count_if(col("n") > 0), zero_if_null(F.sum("n"))).first()
    )
    schema = f"document_count long, ids array<{texts.schema['id'].dataType.simpleString()}>, {_POSTING_LISTS_SCHEMA}"
    return materialize(
        texts.mapInArrow(
            partial(_build_shards, bm25, *corpus_stats, shard_bytes), schema
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "item_id",
    text_col: str = "text",
    pass_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return up to ``k`` top documents with a positive score per query, as ``(query_id, rank, doc_id, score)``.

    The score is the sum of weight times impact over the query terms, including repeated terms. A term with document
    frequency ``df`` has the weight ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. Ties are broken by ascending id,
    nulls last. The index is scanned once per batch of about ``pass_bytes`` of queries.

    Null and empty queries match nothing. Long queries are not truncated. Each row is ranked as a separate query,
    including duplicates and rows with a null id. Other columns are ignored, and empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = index.sparkSession
    ship_package(spark)
    query_df = queries.select(
        col(id_col).alias("id"), make_valid_utf8(text_col).alias("text")
    ).where("text != ''")
    id_types = query_df.schema["id"].dataType, index.schema["ids"].dataType.elementType
    schema = "serial long, query_id {}, doc_id {}, score long".format(
        *(dtype.simpleString() for dtype in id_types)
    )
    document_total = index.agg(zero_if_null(F.sum("document_count"))).first()[0]

    def search_batch(query_batch: pa.Table) -> DataFrame:
        broadcast_queries = spark.sparkContext.broadcast(
            _WeightedQueries(query_batch, index, document_total)
        )
        return index.mapInArrow(
            lambda shards: broadcast_queries.value.search(shards, k), schema
        )

    hits = process_sequentially(
        split_into_batches(query_df, octet_length("text") + 8 * k, pass_bytes),
        search_batch,
    )
    rank = row_number().over(
        Window.partitionBy("serial").orderBy(desc("score"), asc_nulls_last("doc_id"))
    )
    return hits.select("query_id", rank.alias("rank"), "doc_id", "score").where(
        col("rank") <= k
    )


def _build_shards(
    bm25: Bm25Params,
    document_total: int,
    term_total: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches, "text", shard_bytes):
        # Number documents in id order so that ties within a shard are broken by id.
        id_order = pc.sort_indices(batch["id"])
        words = split_words(texts.take(id_order))
        if not len(words.codes):
            continue
        doc_lengths = np.diff(words.offsets)
        # Use Python integers because this product can overflow int64 on a large corpus.
        relative_lengths = (
            bm25.b_percent * document_total * doc_lengths.astype(object) // term_total
        )
        length_norms = bm25.k1_tenths * (
            100 - bm25.b_percent + relative_lengths.astype(np.int64)
        )
        term_ids, doc_indices, term_freqs = count_pairs(words.codes, words.text_numbers)
        impacts = (
            1000
            * _IMPACT_SCALE
            * term_freqs
            // (1000 * term_freqs + length_norms[doc_indices])
        )
        posting_order = np.argsort(term_ids * (_IMPACT_SCALE + 1) - impacts)
        list_cols = {
            "ids": batch["id"].take(id_order),
            "terms": words.distinct,
            "list_lengths": np.bincount(term_ids),
        }
        yield pa.record_batch(
            {
                "document_count": [np.count_nonzero(doc_lengths)],
                **{
                    name: pa.ListArray.from_arrays([0, len(values)], values)
                    for name, values in list_cols.items()
                },
                "documents": [pack(doc_indices[posting_order], np.int32)],
                "impacts": [pack(impacts[posting_order], np.int32)],
            }
        )


class _WeightedQueries:
    """A batch of queries, each represented by its distinct terms and their weights."""

    def __init__(
        self, queries: pa.Table, index: DataFrame, document_total: int
    ) -> None:
        self._serials = queries["serial"].to_numpy()
        self._ids = queries["id"].combine_chunks()
        words = split_words(queries["text"].combine_chunks().cast(pa.string()))
        self._vocabulary = words.distinct
        query_indices, self._terms, term_freqs = count_pairs(
            words.text_numbers, words.codes
        )
        self._offsets = list_indices_to_offsets(query_indices, len(queries))
        doc_freqs = _count_document_frequencies(index, words.distinct)
        idf_weights = [
            math.floor(1000 * math.log((2 * document_total + 2) / (2 * df + 1)))
            for df in doc_freqs
        ]
        self._weights = np.array(idf_weights, np.int64)[self._terms] * term_freqs

    def search(
        self, shards: Iterator[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each shard's top ``k`` hits per query, pruning those outscored by ``k`` hits from earlier shards."""
        best_scores = np.zeros((len(self._serials), k), np.int64)
        for shard in iter_rows(shards):
            offsets = np.append(0, np.cumsum(shard["list_lengths"].values.to_numpy()))
            postings = (
                unpack(shard[name], np.int32) for name in ("documents", "impacts")
            )
            posting_lists = PostingLists(offsets, *postings, len(shard["ids"]))
            list_ids = (
                pc.index_in(self._vocabulary, shard["terms"].values)
                .fill_null(-1)
                .to_numpy()[self._terms]
            )
            doc_indices, scores = np.zeros((2, *best_scores.shape), np.int64)
            for query_idx, prior_scores in enumerate(best_scores):
                term_idx = np.arange(*self._offsets[query_idx : query_idx + 2])
                term_idx = term_idx[list_ids[term_idx] >= 0]
                top_k = find_top_k_documents(
                    posting_lists,
                    list_ids[term_idx],
                    self._weights[term_idx],
                    k,
                    prior_scores,
                )
                (
                    doc_indices[query_idx, : len(top_k.scores)],
                    scores[query_idx, : len(top_k.scores)],
                ) = top_k[:2]
            best_scores = np.sort(np.hstack([best_scores, scores]))[:, k:]
            queries, ranks = np.nonzero(scores)
            hits = {
                "doc_id": shard["ids"].values.take(doc_indices[queries, ranks]),
                "score": scores[queries, ranks],
            }
            yield pa.record_batch(
                {
                    "serial": self._serials[queries],
                    "query_id": self._ids.take(queries),
                    **hits,
                }
            )


def _count_document_frequencies(index: DataFrame, terms: pa.StringArray) -> list[int]:
    """Return the document frequency of each term across all shards of the index."""
    query_terms = broadcast(
        index.sparkSession.createDataFrame(pa.table({"terms": terms}))
    )
    shard_freqs = index.select(inline(arrays_zip("terms", "list_lengths"))).join(
        query_terms, "terms", "semi"
    )
    doc_freqs = (
        shard_freqs.groupBy("terms").agg(F.sum("list_lengths").alias("df")).toArrow()
    )
    return (
        doc_freqs["df"]
        .take(pc.index_in(terms, doc_freqs["terms"]))
        .fill_null(0)
        .to_pylist()
    )
