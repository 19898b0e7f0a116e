"""Compute training-set n-gram counts for every token in a corpus without creating a row per token.

Documents are stored in blocks of a few megabytes. Each block pre-aggregates its n-gram counts and shuffles them to
buckets partitioned by hash range. Each bucket sums the counts and returns the totals in request order, so the keys
need not be shuffled back. Even a hot n-gram that makes up a third of the corpus therefore costs only one entry per
block, and no process ever holds the full count table.

The bucket totals can also be saved as a ``CountTable`` to serve the same lookups for other corpora.

Words and n-grams are identified by 64-bit hashes. No pruning is applied.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
)

from gatetally.functions.numbers import zero_if_null
from gatetally.llm.batches import iter_rows, iter_text_slices
from gatetally.llm.packing import pack, unpack
from gatetally.llm.ragged import build_list_array
from gatetally.llm.words import hash_words, split_on_whitespace
from gatetally.scratch import materialize, materialize_large
from gatetally.session import get_parallelism
from gatetally.shipping import ship_package

# Document roles. Tuning documents are training documents whose counts can be held out.
SCORED_ONLY, TRAINING, TUNING = range(3)

_LOOKUP_RESULT_SCHEMA = "block long, bucket long, counts array<long>, counts_without_tuning array<long>, distinct long"
# Multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_START, _END = 1, 2


class TokenBlock:
    """Concatenated tokens for a block of documents. Each document ends with an end-of-document token."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.role = row["role"].as_py()
        self.ids = row["ids"].values
        self.lengths = unpack(row["lengths"], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._tokens = unpack(row["hashes"], np.uint64)[unpack(row["codes"], np.int32)]

    def keys(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each token, left-padding each document with start tokens."""
        keys = self._tokens
        for _ in range(order - 1):
            keys = self.preceding(keys, _START)
            for multiplier in _HASH_MULTIPLIERS:
                keys = (keys ^ keys >> 30) * multiplier
            keys ^= self._tokens
        return keys

    def preceding(self, values: np.ndarray, at_start: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``at_start`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = at_start
        return shifted


class CountTable(NamedTuple):
    """Training n-gram counts: one row of sorted ``keys`` and their ``totals`` per ``order`` and ``bucket``."""

    rows: DataFrame
    order: int
    buckets: int
    training_tokens: int
    vocabulary_size: int


class CountedCorpus:
    """Materialized blocks of ``(id, role, text)`` documents and their n-gram counts up to ``order``."""

    def __init__(
        self, documents: DataFrame, order: int, block_bytes: int, bucket_tokens: int
    ) -> None:
        ship_package(documents.sparkSession)
        self.id_type = documents.schema["id"].dataType.simpleString()
        schema = f"role int, tokens long, ids array<{self.id_type}>, lengths binary, hashes binary, codes binary"
        blocks = documents.mapInArrow(partial(_split_into_blocks, block_bytes), schema)
        self._blocks = materialize(
            blocks.withColumn("block", monotonically_increasing_id())
        )

        token_counts = Counter(
            dict(self._blocks.groupBy("role").sum("tokens").collect())
        )
        self.training_tokens = token_counts[TRAINING] + token_counts[TUNING]
        self.tuning_tokens = token_counts[TUNING]
        buckets = max(
            math.ceil(token_counts.total() / bucket_tokens),
            blocks.sparkSession.sparkContext.defaultParallelism,
        )
        # Shuffle one order at a time, running the largest before any other results take up storage.
        results_by_order = [
            self._exchange(ngram_order, buckets) for ngram_order in range(order, 0, -1)
        ]
        self.vocabulary_size = (
            results_by_order[-1].agg(zero_if_null(F.sum("distinct"))).first()[0]
        )
        self._answers = reduce(DataFrame.union, results_by_order)

    def map_blocks(
        self,
        func: Callable[[TokenBlock, np.ndarray], pa.Table],
        schema: str,
        tuning: bool,
    ) -> DataFrame:
        """Apply ``func`` to each block and its counts, indexed as ``counts[order - 1, token]``.

        If ``tuning`` is set, process only tuning blocks, using counts from the non-tuning training documents.
        """
        blocks = self._blocks.where(col("role") == TUNING) if tuning else self._blocks
        counts = col("counts_without_tuning" if tuning else "counts")
        results = self._answers.select(
            "block", "order", "bucket", counts.alias("counts")
        ).where(size("counts") > 0)

        def process_block(rows: pa.Table, block_results: pa.Table) -> pa.Table:
            [block] = map(TokenBlock, iter_rows(rows.to_batches()))
            block_results = block_results.sort_by("bucket")
            counts_by_order = []
            for order in sorted(block_results["order"].unique().to_pylist()):
                totals = pc.list_flatten(
                    block_results.filter(pc.field("order") == order)["counts"]
                ).to_numpy()
                counts_by_order.append(
                    totals[np.unique(block.keys(order), return_inverse=True)[1]]
                )
            return func(block, np.array(counts_by_order))

        return (
            blocks.groupBy("block")
            .cogroup(results.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def count_table(self, order: int, bucket_tokens: int) -> CountTable:
        """Build a table of training n-gram counts up to ``order``, with about ``bucket_tokens`` tokens per bucket."""
        buckets = max(math.ceil(self.training_tokens / bucket_tokens), 1)

        def count_ngrams(ngram_order: int) -> DataFrame:
            grouped_requests = (
                self._questions(ngram_order, buckets)
                .where(col("role") != SCORED_ONLY)
                .groupBy("bucket")
            )
            rows = materialize_large(
                grouped_requests.applyInArrow(
                    _aggregate_bucket_counts, "bucket long, keys binary, totals binary"
                )
            )
            return rows.withColumn("order", lit(ngram_order))

        rows = reduce(DataFrame.union, map(count_ngrams, range(order, 0, -1)))
        return CountTable(
            rows, order, buckets, self.training_tokens, self.vocabulary_size
        )

    def _questions(self, order: int, buckets: int) -> DataFrame:
        schema = (
            "block long, role int, bucket long, keys array<long>, counts array<int>"
        )
        return self._blocks.mapInArrow(
            partial(_build_count_requests, order, buckets), schema
        )

    def _exchange(self, order: int, buckets: int) -> DataFrame:
        results = materialize_large(
            self._questions(order, buckets)
            .groupBy("bucket")
            .applyInArrow(_resolve_count_requests, _LOOKUP_RESULT_SCHEMA)
        )
        return results.withColumn("order", lit(order))


class LookupCorpus(CountedCorpus):
    """A corpus of ``(id, text)`` documents that looks up counts in an existing table without contributing to it.

    The corpus may be much larger than the table's training set. In that case each bucket is replicated and requests
    are salted by block, so no task looks up much more than ``bucket_tokens`` n-grams.
    """

    def __init__(
        self,
        documents: DataFrame,
        table: CountTable,
        block_bytes: int,
        bucket_tokens: int,
    ) -> None:
        self._table = table
        super().__init__(
            documents.withColumn("role", lit(SCORED_ONLY)),
            table.order,
            block_bytes,
            bucket_tokens,
        )
        self.training_tokens = table.training_tokens
        self.vocabulary_size = table.vocabulary_size

    def _exchange(self, order: int, buckets: int) -> DataFrame:
        num_replicas = math.ceil(buckets / self._table.buckets)
        requests = self._questions(order, self._table.buckets).withColumn(
            "copy", pmod(F.hash("block"), num_replicas)
        )
        replicated_counts = _replicate_rows(
            self._table.rows.where(col("order") == order), num_replicas
        )
        cogrouped = requests.groupBy("bucket", "copy").cogroup(
            replicated_counts.groupBy("bucket", "copy")
        )
        results = materialize_large(
            cogrouped.applyInArrow(
                _look_up, "block long, bucket long, counts array<long>"
            )
        )
        return results.withColumns({"order": lit(order), "distinct": lit(0)})


def _replicate_rows(rows: DataFrame, num_replicas: int) -> DataFrame:
    """Replicate each row with a ``copy`` index. Large fan-outs use two stages so no single task writes every replica."""
    step = math.isqrt(num_replicas)
    rows = rows.withColumn(
        "copy", explode(sequence(lit(0), lit(num_replicas - 1), lit(step)))
    )
    if step == 1:
        return rows
    replica_ids = sequence("copy", least(col("copy") + step, lit(num_replicas)) - 1)
    return rows.repartition(
        get_parallelism(rows.sparkSession), "bucket", "copy"
    ).withColumn("copy", explode(replica_ids))


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches, "text", block_bytes):
        for role in batch["role"].unique():
            has_role = pc.equal(batch["role"], role)
            words = split_on_whitespace(texts.filter(has_role))
            ids = batch["id"].filter(has_role)
            codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
            yield pa.record_batch(
                {
                    "role": [role],
                    "tokens": [len(codes)],
                    "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                    "lengths": [pack(np.diff(words.offsets) + 1, np.int64)],
                    "hashes": [
                        pack(
                            np.append(hash_words(words.distinct), np.uint64(_END)),
                            np.uint64,
                        )
                    ],
                    "codes": [pack(codes, np.int32)],
                }
            )


def _build_count_requests(
    order: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        keys, counts = np.unique(TokenBlock(row).keys(order), return_counts=True)
        bucket_ids, bucket_sizes = np.unique(
            (keys >> 32) * buckets >> 32, return_counts=True
        )
        offsets = pa.array(np.append(0, np.cumsum(bucket_sizes)), pa.int32())
        yield pa.record_batch(
            {
                "block": pa.repeat(row["block"], len(bucket_ids)),
                "role": pa.repeat(row["role"], len(bucket_ids)),
                "bucket": bucket_ids.view(np.int64),
                "keys": pa.ListArray.from_arrays(offsets, keys.view(np.int64)),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            }
        )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    request_indices = pc.list_parent_indices(questions["keys"]).to_numpy()
    roles = questions["role"].to_numpy()[request_indices]
    counts = pc.list_flatten(questions["counts"]).to_numpy()
    _, key_indices = np.unique(
        pc.list_flatten(questions["keys"]).to_numpy(), return_inverse=True
    )
    totals = np.bincount(key_indices, counts * (roles != SCORED_ONLY)).astype(np.int64)
    totals_without_tuning = np.bincount(
        key_indices, counts * (roles == TRAINING)
    ).astype(np.int64)
    is_tuning = roles == TUNING
    return pa.table(
        {
            "block": questions["block"],
            "bucket": questions["bucket"],
            "counts": build_list_array(
                request_indices, totals[key_indices], len(questions)
            ),
            "counts_without_tuning": build_list_array(
                request_indices[is_tuning],
                totals_without_tuning[key_indices[is_tuning]],
                len(questions),
            ),
            # Only the first result row holds the bucket's distinct training n-gram count.
            "distinct": np.count_nonzero(totals) * (np.arange(len(questions)) == 0),
        }
    )


def _aggregate_bucket_counts(questions: pa.Table) -> pa.Table:
    keys, key_indices = np.unique(
        pc.list_flatten(questions["keys"]).to_numpy(), return_inverse=True
    )
    totals = np.bincount(key_indices, pc.list_flatten(questions["counts"]).to_numpy())
    packed = {"keys": [pack(keys, np.int64)], "totals": [pack(totals, np.int64)]}
    return pa.table({"bucket": questions["bucket"][:1], **packed})


def _look_up(questions: pa.Table, stored: pa.Table) -> pa.Table:
    key_lists = questions["keys"].combine_chunks()
    requested_keys = key_lists.flatten().to_numpy()
    matched_counts = np.zeros(len(requested_keys), np.int64)
    for row in iter_rows(stored.to_batches()):
        keys, totals = (unpack(row[name], np.int64) for name in ("keys", "totals"))
        positions = np.searchsorted(keys, requested_keys).clip(max=len(keys) - 1)
        matched_counts += totals[positions] * (keys[positions] == requested_keys)
    counts = build_list_array(
        key_lists.value_parent_indices().to_numpy(), matched_counts, len(questions)
    )
    return questions.select(["block", "bucket"]).append_column("counts", counts)
