"""Apply vectorized functions to a text column in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatetally.llm.ragged import bounded_slices
from gatetally.shipping import ship_package

TextFunction = Callable[[pa.StringArray], Sequence]
"""Takes non-null texts. Returns one array or list for each new column, with one value per text."""

# Vectorized functions need working memory of a few dozen times their input size.
_SLICE_BYTES = 2 * 2**20


def with_text_columns(
    df: DataFrame,
    text_col: str,
    schema: str,
    compute_fn: TextFunction,
    keep_text: bool = True,
) -> DataFrame:
    """Compute the columns of ``schema`` from the text and append them, replacing any columns with the same names.

    ``compute_fn`` receives nulls as empty strings and invalid UTF-8 as U+FFFD. Texts are never split or truncated.
    """
    ship_package(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    dropped_names = {
        name.lower() for name in added_schema.names + ([] if keep_text else [text_col])
    }
    passthrough_indices = [
        index
        for index, name in enumerate(df.columns)
        if name.lower() not in dropped_names
    ]
    text_index = [name.lower() for name in df.columns].index(text_col.lower())

    # Rename columns by position so that their original names cannot affect column resolution.
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    positional_df = positional_df.withColumn(
        f"_{text_index}", col(f"_{text_index}").cast("string")
    )
    output_schema = StructType(
        [positional_df.schema[index] for index in passthrough_indices]
        + added_schema.fields
    )
    added_types = to_arrow_schema(added_schema).types

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, text_index):
            columns = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(
                    compute_fn(texts), added_types, strict=True
                )
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_indices).columns, *columns],
                names=output_schema.names,
            )

    return positional_df.mapInArrow(append_columns, output_schema).toDF(
        *(df.columns[index] for index in passthrough_indices), *added_schema.names
    )


def iter_text_slices(
    batches: Iterator[pa.RecordBatch],
    column: int | str,
    slice_bytes: int = _SLICE_BYTES,
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split batches into slices of bounded text size, and yield each with its texts as non-null, valid UTF-8."""
    for batch in batches:
        texts = batch[column].cast(pa.string()).fill_null("")
        for row_slice in bounded_slices(
            pc.binary_length(texts).to_numpy(), slice_bytes
        ):
            yield batch[row_slice], _sanitize_utf8(texts[row_slice])


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Yield rows one at a time without copying. Intended for tables where each row packs arrays for many documents."""
    for batch in batches:
        yield from batch.to_struct_array()


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the offsets that delimit each text."""
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _sanitize_utf8(texts: pa.StringArray) -> pa.StringArray:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.string(),
        )
    return texts
