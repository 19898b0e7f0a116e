"""Keys for identifying and sorting documents, even when ids are null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that sorts by id (nulls last), then by text hash. Only rows with the same id and text share a key."""
    return struct(
        isnull(id_col).alias("lacks_id"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
    )


def to_keyed_rows(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return ``(doc, row)``: each document's key, and its columns nested in a struct to avoid name collisions."""
    rows = documents.select(
        document_key(id_col, text_col).alias("doc"), struct("*").alias("row")
    )
    # Materialized keys have nullable fields. Match that type to avoid a cast in joins, which would add a shuffle.
    return rows.withColumn(
        "doc", col("doc").cast(rows.schema["doc"].dataType.toNullable())
    )
