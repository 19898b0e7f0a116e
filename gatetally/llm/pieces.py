"""Encode texts as SentencePiece ids and decode them, in Arrow batches and without a shuffle.

The model file is read once on the driver and broadcast. Its size is proportional to the vocabulary.
Every ``piece_codec`` result is validated against the sentencepiece library, so an unsupported model, such as a
unigram model, fails the job instead of producing incorrect ids.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, col

from gatetally.llm.batches import with_text_columns
from gatetally.llm.piece_codec import PieceCodec
from gatetally.llm.ragged import bounded_slices
from gatetally.shipping import ship_package

_IDS_PER_BATCH = 2**20


def encode_texts(
    documents: DataFrame, model_path: str, text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Add or replace the ``ids`` column and, if ``decode`` is set, a ``decoded`` column with the round-tripped text.

    Texts are encoded without BOS/EOS ids, sampling or truncation. A null or empty text produces an empty list.
    Rows are encoded independently, including duplicates, and an empty input produces an empty DataFrame.
    """
    codec = _broadcast_codec(documents.sparkSession, model_path)

    def encode_batch(batch: pa.StringArray) -> list:
        texts = batch.to_pylist()
        ids = codec.value.encode(texts)
        expected_ids = codec.value.library.encode(texts, num_threads=1)
        _require_equal(ids, pa.array(expected_ids, ids.type))
        return (
            [ids, _decode_and_verify(codec.value, ids, expected_ids)]
            if decode
            else [ids]
        )

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return with_text_columns(documents, text_col, schema, encode_batch)


def decode_ids(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode the id lists in ``ids_col`` into a ``decoded`` column, replacing any existing column of that name.

    A null or empty list decodes to an empty string, and null ids are skipped. Control ids produce no output, invalid
    UTF-8 bytes decode to U+FFFD, and an id outside the vocabulary raises an error.
    """
    codec = _broadcast_codec(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in bounded_slices(
                np.diff(ids.offsets.to_numpy()), _IDS_PER_BATCH
            ):
                yield pa.array(
                    _decode_and_verify(
                        codec.value, ids[row_slice], ids[row_slice].to_pylist()
                    ),
                    pa.string(),
                )

    return df.withColumn(
        "decoded",
        decode_udf(coalesce(array_compact(col(ids_col).cast("array<int>")), array())),
    )


def _broadcast_codec(spark: SparkSession, model_path: str) -> Broadcast:
    ship_package(spark)
    return spark.sparkContext.broadcast(PieceCodec(Path(model_path).read_bytes()))


def _decode_and_verify(
    codec: PieceCodec, ids: pa.ListArray, id_lists: list[list[int]]
) -> list[str]:
    texts = codec.decode(ids)
    _require_equal(texts, [codec.library.decode(id_list) or "" for id_list in id_lists])
    return texts


def _require_equal(actual: list | pa.Array, expected: list | pa.Array) -> None:
    if actual != expected:
        raise ValueError(
            "the result differs from that of the sentencepiece library; is this a plain BPE model?"
        )
