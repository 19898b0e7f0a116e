"""Serialize large numeric arrays to compact binary values that Spark stores and shuffles with no per-element cost."""

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import Broadcast
from pyspark.sql import SparkSession


def pack(values: np.ndarray, dtype: DTypeLike) -> bytes:
    """Flatten and compress an array, grouping bytes by significance (byte shuffling) to improve compression."""
    byte_planes = (
        np.ascontiguousarray(values, dtype).reshape(-1, 1).view(np.uint8).T.tobytes()
    )
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack(packed: pa.BinaryScalar, dtype: DTypeLike) -> np.ndarray:
    """Deserialize the output of ``pack`` into a flat array."""
    content = packed.as_buffer()
    byte_planes = np.frombuffer(
        pa.decompress(content[8:], int.from_bytes(content[:8]), "zstd"), np.uint8
    )
    return (
        np.stack(byte_planes.reshape(np.dtype(dtype).itemsize, -1), axis=1)
        .view(dtype)
        .ravel()
    )


def broadcast_compressed(spark: SparkSession, value: object) -> Broadcast:
    """Compress and broadcast a large value. Spark does not compress the copy that each executor keeps on disk."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        pickle.dump(value, stream, pickle.HIGHEST_PROTOCOL)
    return spark.sparkContext.broadcast(_Compressed(sink.getvalue()))


@dataclass(frozen=True)
class _Compressed:
    """A wrapper around a compressed pickle that unpickles directly to the original value."""

    content: pa.Buffer

    def __reduce__(self) -> tuple:
        return _decompress_pickle, (self.content,)


def _decompress_pickle(content: pa.Buffer) -> object:
    return pickle.load(pa.CompressedInputStream(pa.BufferReader(content), "zstd"))
