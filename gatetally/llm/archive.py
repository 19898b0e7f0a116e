"""A content-addressed archive of WARC records.

The archive directory contains two Parquet tables. ``payloads`` stores each distinct payload once, keyed by its SHA-256
digest. ``headers`` stores the exact header bytes of every record and the digest of its payload. Reading joins the
tables to reconstruct the records and verifies every payload against its digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from gatetally.llm.warc import get_header_field, serialize_record, build_revisit_header
from gatetally.scratch import materialize, eager_shuffle_cleanup, scratch_scope


def write_archive(
    records: DataFrame, path: str, revisit_from_bytes: int | None = None
) -> None:
    """Write a DataFrame of records (see ``warc``) to a new archive.

    By default every record round-trips byte for byte. With ``revisit_from_bytes``, responses with identical payloads
    of at least that size are deduplicated: the one with the smallest ``record_no`` (nulls last, ties broken
    arbitrarily) remains a response, and the rest become revisit records that refer to it.

    Null headers and payloads are treated as empty. Payloads are never truncated, and duplicate rows remain
    separate records. Other columns are ignored, and empty input produces an empty archive. The headers are written
    last, so a partially written archive cannot be mistaken for a complete one.
    """
    spark = records.sparkSession
    binary_columns = (
        coalesce(name, lit(b"")).alias(name)
        for name in ("warc_header", "http_header", "payload")
    )
    records = records.select("record_no", *binary_columns).withColumn(
        "sha256", _sha256(col("payload"))
    )
    with eager_shuffle_cleanup(spark), scratch_scope(spark):
        # Map-side deduplication means each task shuffles a given payload at most once.
        payloads = records.select("sha256", "payload").dropDuplicates(["sha256"])
        payloads.write.parquet(f"{path}/payloads", compression="zstd")

        headers = records.withColumns(
            {"payload_bytes": length("payload"), "omits_payload": lit(False)}
        )
        headers = headers.drop("payload")
        if revisit_from_bytes is not None:
            headers = _deduplicate_as_revisits(headers, revisit_from_bytes)
        headers.write.parquet(f"{path}/headers", compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's records, including their serialized WARC bytes in ``record``.

    ``payload`` contains the full payload, even for records that were converted to revisits. The read fails if a
    payload is missing or does not match its digest.
    """
    verified_payload = when(_sha256(col("payload")) == col("sha256"), col("payload"))
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "sha256", verified_payload.alias("verified")
    )
    records = spark.read.parquet(f"{path}/headers").join(payloads, "sha256", "left")
    integrity_error = raise_error(
        concat(lit("payload missing or damaged: "), F.hex("sha256"))
    )
    records = records.withColumn("payload", coalesce("verified", integrity_error))
    body = when(col("omits_payload"), lit(b"")).otherwise(col("payload"))
    record = serialize_record(col("warc_header"), col("http_header"), body)
    return records.select(
        "record_no", "warc_header", "http_header", "payload", record.alias("record")
    )


def _deduplicate_as_revisits(headers: DataFrame, min_bytes: int) -> DataFrame:
    columns = headers.columns
    warc_header = col("warc_header")
    sort_key = struct(
        isnull("record_no").alias("lacks_number"),
        "record_no",
        monotonically_increasing_id().alias("serial"),
        get_header_field(warc_header, "WARC-Record-ID").alias("record_id"),
    )
    is_eligible = (get_header_field(warc_header, "WARC-Type") == "response") & (
        col("payload_bytes") >= min_bytes
    )
    headers = materialize(headers.withColumn("order", when(is_eligible, sort_key)))
    payload_groups = headers.groupBy("sha256").agg(
        F.min("order").alias("original"), count("order").alias("copies")
    )
    originals = materialize(payload_groups.where(col("copies") > 1))

    is_revisit = coalesce(col("order") > col("original"), lit(False))
    revisit_header = build_revisit_header(
        warc_header, col("http_header"), col("original.record_id")
    )
    column_updates = {
        "warc_header": when(is_revisit, revisit_header).otherwise(warc_header),
        "omits_payload": is_revisit,
    }
    return (
        headers.join(originals, "sha256", "left")
        .withColumns(column_updates)
        .select(columns)
    )


def _sha256(payload: Column) -> Column:
    return unhex(sha2(payload, 256))
