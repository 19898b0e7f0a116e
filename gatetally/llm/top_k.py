"""Exact top-k search by integer inner product, using block-max pruning (Mallia, Suel and Tonellotto, 2024).

Rows are sorted by id and stored once, as shards of blocks. Each shard and block stores the min and max of every
dimension, which give an upper bound on a query's scores, and a block's rows are its forward index. Queries are
broadcast in bounded batches, and shards are scanned without a shuffle. Each query first searches the shard with its
highest upper bound. The k-th score from that shard is the pruning threshold for all other shards: those with a lower
bound are skipped without being unpacked.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    floor,
    forall,
    format_string,
    isnotnull,
    max_by,
    monotonically_increasing_id,
    raise_error,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from gatetally.llm.batches import iter_rows
from gatetally.llm.block_search import search_blocks
from gatetally.llm.packing import pack, unpack
from gatetally.llm.passes import process_sequentially, split_into_batches
from gatetally.scratch import materialize, materialize_large
from gatetally.shipping import ship_package

_BLOCK_ROWS = 64
_CELLS_PER_BATCH = 2**20
_QUERIES_PER_BATCH = 8_192
_NO_THRESHOLD = -sys.float_info.max
# A sum of integer products is exact in doubles while the sum of their absolute values stays below this limit.
_EXACT_DOUBLE_LIMIT = 2.0**52
_to_python_int = np.frompyfunc(int, 1, 1)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` as a double for each component, or null if it is null or not finite."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).when(
            F.abs(scaled) < math.inf, scaled
        )

    return transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return up to ``k`` rows with the largest inner product for each query, as ``(query_id, rank, id, score)``.

    Both inputs have an integer id and a vector of whole numbers, stored as integers or doubles. Scores are exact at any
    magnitude; an error is raised if a returned score would overflow a long. A query never matches rows with its own id,
    and ties are broken by the smaller id.

    Rows with a null id, vector or component are dropped. Shorter or empty vectors are zero-padded. Duplicate rows and
    queries are not deduplicated. Other columns are ignored, and the result is empty if either input is empty.
    """
    return search_shards(
        build_shards(corpus, id_col, vector_col), queries, k, id_col, vector_col
    )


def build_shards(
    corpus: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    shard_rows: int = 16_384,
) -> DataFrame:
    """Build the ``top_k_search`` index, one row per shard of up to ``shard_rows`` rows. It can be saved as Parquet."""
    ship_package(corpus.sparkSession)
    schema = "ids array<long>, kind string, vectors binary, highs array<double>, lows array<double>, extremes binary"
    ordered = _select_valid_vectors(corpus, id_col, vector_col).orderBy(
        "id", xxhash64("vector")
    )
    shards = ordered.mapInArrow(partial(_split_into_shards, shard_rows), schema)
    return materialize_large(shards.withColumn("shard", monotonically_increasing_id()))


def search_shards(
    shards: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    pass_cells: int = 2**22,
) -> DataFrame:
    """Run ``top_k_search`` on prebuilt shards, in query batches of about ``pass_cells`` components and results."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(shards.sparkSession)
    batches = split_into_batches(
        _select_valid_vectors(queries, id_col, vector_col),
        size("vector") + k,
        pass_cells,
    )
    candidates = process_sequentially(batches, partial(_search_query_batch, shards, k))
    rank = row_number().over(
        Window.partitionBy("serial").orderBy(desc("overflow"), desc("score"), "id")
    )
    top_k = candidates.withColumn("rank", rank).where(col("rank") <= k)
    overflow_error = raise_error(
        format_string(
            "the score of query %d and row %d passes 64 bits", "query_id", "id"
        )
    )
    score = when(col("overflow") == 0, col("score")).otherwise(overflow_error)
    return top_k.select(
        "query_id", "rank", col("id").alias(id_col), score.alias("score")
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    element_type = (
        "long"
        if isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    df = df.withColumn("vector", col("vector").cast(f"array<{element_type}>"))
    return df.where(col("id").isNotNull() & forall("vector", isnotnull))


def _search_query_batch(shards: DataFrame, k: int, queries: pa.Table) -> DataFrame:
    """Search one query batch in three scans: pick each query's first shard, search it, then search the rest."""
    sc = shards.sparkSession.sparkContext

    def aggregate_per_query(df: DataFrame, agg_expr: Column) -> pa.ChunkedArray:
        aggregated = df.groupBy("serial").agg(agg_expr).toArrow()
        return aggregated[1].take(pc.index_in(queries["serial"], aggregated["serial"]))

    def run_scan(scan: _ShardScan) -> DataFrame:
        scan_bc = sc.broadcast(scan)
        schema = "serial long, query_id long, id long, score long, overflow long"
        return shards.mapInArrow(lambda batches: scan_bc.value.winners(batches), schema)

    queries_bc = sc.broadcast(queries)
    shard_stats = shards.select("shard", "highs", "lows")
    bounds = shard_stats.mapInArrow(
        lambda batches: _find_best_shards(queries_bc.value, batches),
        "serial long, shard long, bound double",
    )
    scan = _ShardScan(
        queries,
        k,
        aggregate_per_query(bounds, max_by("shard", "bound")).fill_null(-1).to_numpy(),
    )
    first_hits = materialize(run_scan(scan))
    kth_scores = aggregate_per_query(
        first_hits, when(count_if(col("overflow") >= 0) == k, F.min("score"))
    ).to_pylist()
    thresholds = np.array(
        [_NO_THRESHOLD if score is None else score for score in kth_scores], object
    )
    return first_hits.union(run_scan(replace(scan, floors=thresholds)))


def _split_into_shards(
    shard_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dim = pc.max(pc.list_value_length(batch["vector"])).as_py() or 1
        for chunk, vectors in _iter_matrices(batch["vector"], dim, shard_rows):
            starts = np.arange(0, len(vectors), _BLOCK_ROWS)
            maxima, minima = (
                ufunc.reduceat(vectors.astype(float), starts)
                for ufunc in (np.maximum, np.minimum)
            )
            shard = {"ids": batch["id"][chunk].to_numpy(), "kind": vectors.dtype.str}
            shard |= {
                "vectors": pack(vectors, vectors.dtype),
                "highs": maxima.max(axis=0),
                "lows": minima.min(axis=0),
            }
            yield pa.RecordBatch.from_pylist(
                [{**shard, "extremes": pack(np.array([maxima, minima]), float)}]
            )


def _find_best_shards(
    queries: pa.Table, shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the shard in this partition with the highest upper bound for each query."""
    best_shards = np.full(len(queries), -1)
    best_bounds = np.full(len(queries), -np.inf)
    for shard in iter_rows(shards):
        for chunk, _, bounds in _iter_shard_bounds(queries, shard):
            best_shards[chunk][bounds > best_bounds[chunk]] = shard["shard"].as_py()
            best_bounds[chunk] = np.maximum(best_bounds[chunk], bounds)
    yield pa.record_batch(
        {
            "serial": queries["serial"].to_numpy(),
            "shard": best_shards,
            "bound": best_bounds,
        }
    )


@dataclass(frozen=True)
class _ShardScan:
    """A scan of each query's first shard, or of its remaining shards if ``floors`` (pruning thresholds) is set."""

    queries: pa.Table
    k: int
    first_shards: np.ndarray
    floors: np.ndarray | None = None

    def winners(self, shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serials, ids = (self.queries[name].to_numpy() for name in ("serial", "id"))
        thresholds = (
            np.full(len(ids), _NO_THRESHOLD, object)
            if self.floors is None
            else self.floors.copy()
        )
        for shard in iter_rows(shards):
            is_eligible = (self.first_shards == shard["shard"].as_py()) == (
                self.floors is None
            )
            for chunk, vectors, bounds in _iter_shard_bounds(self.queries, shard):
                active = chunk.start + np.flatnonzero(
                    is_eligible[chunk] & (bounds >= thresholds[chunk])
                )
                if not len(active):
                    continue
                rows, scores = _search_shard(
                    shard,
                    vectors[active - chunk.start],
                    ids[active],
                    self.k,
                    thresholds[active],
                )
                thresholds[active] = scores[:, -1]
                query_idx, exact = active[np.nonzero(rows >= 0)[0]], _to_python_int(
                    scores[rows >= 0]
                )
                clamped = exact.clip(-(2**63), 2**63 - 1)
                columns = [
                    serials[query_idx],
                    ids[query_idx],
                    shard["ids"].values.take(rows[rows >= 0]),
                ]
                columns += [
                    values.astype(np.int64)
                    for values in (clamped, np.sign(exact - clamped))
                ]
                yield pa.record_batch(
                    columns, ["serial", "query_id", "id", "score", "overflow"]
                )


def _search_shard(
    shard: pa.StructScalar,
    queries: np.ndarray,
    query_ids: np.ndarray,
    k: int,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    ids = shard["ids"].values.to_numpy()
    dim = queries.shape[1]
    vectors = unpack(shard["vectors"], shard["kind"].as_py()).reshape(-1, dim)
    block_stats = unpack(shard["extremes"], float).reshape(2, -1, dim)
    float_queries = queries.astype(float)
    float_vectors = vectors.astype(float)
    may_lose_precision = (
        np.abs(float_queries) @ np.abs(block_stats).max(axis=(0, 1))
    ).max() >= _EXACT_DOUBLE_LIMIT

    def score_block(block: int, active: np.ndarray) -> np.ndarray:
        block_slice = slice(block * _BLOCK_ROWS, (block + 1) * _BLOCK_ROWS)
        scores = float_queries[active] @ float_vectors[block_slice].T
        if may_lose_precision:
            # Use Python integers to recompute only the pairs that could lose precision as doubles.
            query_idx, row_idx = np.nonzero(
                np.abs(float_queries[active]) @ np.abs(float_vectors[block_slice]).T
                >= _EXACT_DOUBLE_LIMIT
            )
            scores = scores.astype(object)
            scores[query_idx, row_idx] = (
                _to_python_int(queries[active[query_idx]])
                * _to_python_int(vectors[block_slice][row_idx])
            ).sum(axis=1)
        scores[query_ids[active, None] == ids[block_slice]] = -np.inf
        return scores

    block_rows = np.arange(block_stats.shape[1] * _BLOCK_ROWS).reshape(-1, _BLOCK_ROWS)
    thresholds = thresholds if may_lose_precision else thresholds.astype(float)
    return search_blocks(
        _compute_upper_bounds(queries, *block_stats),
        score_block,
        block_rows,
        k,
        thresholds,
    )


def _iter_shard_bounds(
    queries: pa.Table, shard: pa.StructScalar
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each query chunk's slice, its vectors resized to the shard's dimension, and their score upper bounds."""
    maxima, minima = (shard[name].values.to_numpy()[None] for name in ("highs", "lows"))
    for chunk, vectors in _iter_matrices(
        queries["vector"], maxima.size, _QUERIES_PER_BATCH
    ):
        yield chunk, vectors, _compute_upper_bounds(vectors, maxima, minima)[:, 0]


def _compute_upper_bounds(
    queries: np.ndarray, maxima: np.ndarray, minima: np.ndarray
) -> np.ndarray:
    """Bound the score for each query and group of rows by summing the largest product in each dimension."""
    signed = np.hstack([queries.clip(min=0), queries.clip(max=0)]).astype(float)
    extrema = np.hstack([maxima, minima])
    # The margin exceeds any rounding error, so a bound is never below a true score.
    return signed @ extrema.T + 1e-9 * (np.abs(signed) @ np.abs(extrema).T)


def _iter_matrices(
    vectors: pa.Array | pa.ChunkedArray, dim: int, max_rows: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``(slice, matrix)`` chunks of bounded size, truncating or zero-padding each vector to ``dim``."""
    chunk_size = max(1, min(max_rows, _CELLS_PER_BATCH // dim))
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(vectors), chunk_size)
    ):
        lengths = pc.list_value_length(vectors[chunk]).to_numpy()
        values = pc.list_flatten(
            pc.list_slice(vectors[chunk], 0, dim)
            if lengths.max() > dim
            else vectors[chunk]
        )
        matrix = np.zeros((len(lengths), dim), values.type.to_pandas_dtype())
        matrix[np.arange(dim) < lengths[:, None]] = values.to_numpy()
        yield chunk, matrix
