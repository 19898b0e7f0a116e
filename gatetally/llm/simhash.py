"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

The 64 bits are split into ``m`` fields. Fingerprints within distance ``r`` agree on at least ``m - r`` fields, so
they share a bucket keyed by those fields (Manku, Jain and Das Sarma, 2007). Within a bucket, ``bit_planes`` finds the
matching pairs. An oversized bucket is split into bounded tiles that together cover every pair, and each tile emits
only a spanning forest. This preserves connectivity without loading a whole group into one task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from gatetally.llm.batches import with_text_columns
from gatetally.llm.bit_planes import unpack_bits, find_hamming_pairs, pack_bits
from gatetally.llm.identity import document_key, to_keyed_rows
from gatetally.operators.components import connected_components
from gatetally.scratch import materialize, release
from gatetally.shipping import ship_package

_HASH_SEED = 42
_TILE_ROWS = 2048
_MAX_KEY_FIELDS = 4


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` (a 64-bit long) and ``component_id``.

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in more than half
    of the XXH64 shingle hashes; a text shorter than ``shingle_words`` is one shingle. Fingerprints within Hamming
    distance ``max_distance`` are connected, and each connected component is labelled with its smallest id.

    Texts are not truncated. Null, empty and blank texts have fingerprint zero and are matched like any other. Rows
    with duplicate or null ids are matched by their text; a component with only null ids has a null ``component_id``.
    Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = materialize(
        with_fingerprints(_keyed_texts(documents, id_col, text_col), shingle_words)
    )
    return fingerprints.join(
        _find_components(fingerprints, max_distance), "fingerprint"
    ).select(
        col("doc.id").alias(id_col),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``near_duplicate_groups`` group, preserving all columns.

    Null ids sort last. Ties are broken by a hash of the text, and rows with the same id and text are deduplicated.

    Line deduplication removes exactly the content that a near duplicate shares with its original. To still match
    them, pass the documents from before that step as ``uncut``. Each document is then also matched on the fingerprint
    of the ``uncut`` text with the same id, provided that text contains all of the document's lines.
    """
    texts = _keyed_texts(documents, id_col, text_col)
    if uncut is None:
        fingerprints = materialize(with_fingerprints(texts, shingle_words))
        components = _find_components(fingerprints, max_distance)
    else:
        fingerprints = _compute_fingerprint_pairs(
            texts, _keyed_texts(uncut, id_col, text_col), shingle_words
        )
        changed = fingerprints.dropna(subset="uncut")
        all_fingerprints = fingerprints.drop("uncut").union(changed.drop("fingerprint"))
        components = _find_components(
            all_fingerprints, max_distance, changed.select("fingerprint", "uncut")
        )
    release(fingerprints)
    canonical_keys = (
        components.where(col("own_first") == col("first"))
        .select(col("first").alias("doc"))
        .distinct()
    )
    return (
        to_keyed_rows(documents, id_col, text_col)
        .dropDuplicates(["doc"])
        .join(canonical_keys, "doc")
        .select("row.*")
    )


def with_fingerprints(df: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Replace the ``text`` column with its ``fingerprint``, as defined in ``near_duplicate_groups``."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    compute_fingerprints = partial(_fingerprint_texts, shingle_words)
    return with_text_columns(
        df, "text", "fingerprint long", compute_fingerprints, keep_text=False
    )


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = _TILE_ROWS
) -> DataFrame:
    """Return ``(node, neighbour)`` edges spanning each component of the similarity graph of distinct fingerprints."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31")
    ship_package(fingerprints.sparkSession)
    masks = _bucket_masks(fingerprints.count(), max_distance, tile_rows)
    bucket_keys = array(
        *(
            xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask)))
            for mask in masks
        )
    )
    bucketed = fingerprints.select("fingerprint", explode(bucket_keys).alias("bucket"))
    oversized = materialize(
        bucketed.groupBy("bucket").count().where(col("count") > tile_rows)
    )

    # Hash-partition each oversized bucket into half-tile chunks; every pair of chunks forms a tile.
    num_chunks = coalesce(ceil(2 * col("count") / tile_rows), lit(2))
    bucketed = bucketed.join(oversized, "bucket", "left").withColumn(
        "own", pmod(xxhash64("fingerprint"), num_chunks)
    )
    bucketed = bucketed.withColumn(
        "other", explode(array_remove(sequence(lit(0), num_chunks - 1), col("own")))
    )
    tile_key = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    tiled = bucketed.select(tile_key.alias("tile"), "fingerprint").repartition("tile")
    tiled = tiled.sortWithinPartitions("tile", "fingerprint")
    edges = materialize(
        tiled.mapInArrow(
            partial(_find_tile_edges, max_distance), "node long, neighbour long"
        )
    )
    release(oversized)
    return edges


def _keyed_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(
        document_key(id_col, text_col).alias("doc"), col(text_col).alias("text")
    )


def _compute_fingerprint_pairs(
    texts: DataFrame, original_texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Materialize ``(doc, fingerprint, uncut)``. ``uncut`` is the original fingerprint, or null if unknown or unchanged."""
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    current = with_fingerprints(texts.withColumn("lines", line_hashes), shingle_words)
    original = with_fingerprints(
        original_texts.withColumn("lines", line_hashes), shingle_words
    )
    original = original.groupBy("doc.id").agg(
        F.max(struct("fingerprint", "lines")).alias("before")
    )
    # Exclude texts with no words: any text can be reduced to one, so they would connect unrelated documents.
    is_subset = (size(array_except("lines", "before.lines")) == 0) & (
        col("fingerprint") != 0
    )
    uncut = when(is_subset, nullif("before.fingerprint", "fingerprint")).alias("uncut")
    return materialize(
        current.join(original, col("doc.id") == col("id"), "left").select(
            "doc", "fingerprint", uncut
        )
    )


def _find_components(
    fingerprints: DataFrame, max_distance: int, known_edges: DataFrame | None = None
) -> DataFrame:
    """Return each fingerprint with its smallest ``doc`` (``own_first``) and the smallest in its component (``first``)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("own_first"))
    )

    edges = build_spanning_edges(distinct, max_distance)
    roots = connected_components(
        edges if known_edges is None else edges.union(known_edges)
    )
    roots = roots.withColumnRenamed("node", "fingerprint")
    release(edges)
    with_roots = distinct.join(roots, "fingerprint", "left")
    # Aggregate only fingerprints that link to a root, then include the root's own smallest document key.
    member_mins = (
        with_roots.dropna(subset="root")
        .groupBy("root")
        .agg(F.min("own_first").alias("first"))
    )
    component_mins = member_mins.join(distinct.toDF("root", "own_first"), "root")
    component_mins = materialize(
        component_mins.select("root", least("first", "own_first").alias("first"))
    )
    labelled = with_roots.withColumn("root", coalesce("root", "fingerprint")).join(
        component_mins, "root", "left"
    )
    return labelled.withColumn("first", coalesce("first", "own_first"))


def _fingerprint_texts(shingle_words: int, texts: pa.StringArray) -> list[np.ndarray]:
    majority_bits = np.empty((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        majority_bits[row] = (
            unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
        )
    return [pack_bits(majority_bits).ravel().view(np.int64)]


def _bucket_masks(
    num_fingerprints: int, max_distance: int, tile_rows: int
) -> list[int]:
    """Return bucket key bitmasks as signed longs, using the fewest keys that fit an average bucket in half a tile."""
    for num_key_fields in range(1, _MAX_KEY_FIELDS + 1):
        num_fields = max_distance + num_key_fields
        if num_fingerprints <= tile_rows / 2 * 2 ** (64 // num_fields * num_key_fields):
            break
    key_bits = [
        np.isin(np.arange(64) % num_fields, fields)
        for fields in combinations(range(num_fields), num_key_fields)
    ]
    return pack_bits(np.array(key_bits)).ravel().view(np.int64).tolist()


def _find_tile_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles, fingerprints in _rebatch_by_tile(batches):
        roots = np.arange(len(tiles))
        tile_ends = np.searchsorted(tiles, tiles, side="right")
        for left, right in find_hamming_pairs(
            fingerprints.view(np.uint64), tile_ends, max_distance
        ):
            roots = _union_sets(roots, left, right)
        has_parent = roots != np.arange(len(tiles))
        yield pa.record_batch(
            {
                "node": fingerprints[has_parent],
                "neighbour": fingerprints[roots[has_parent]],
            }
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches so that no tile is split across batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        pending = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete_tiles, pending = np.hsplit(
            pending, np.searchsorted(pending[0], pending[0, -1:])
        )
        yield complete_tiles
    yield pending


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets with union-find, where ``roots`` maps each index to the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
