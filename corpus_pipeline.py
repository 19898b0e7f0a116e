"""Corpus cleaning pipeline: filter toxic documents, deduplicate lines and documents, decontaminate, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a directory with the Parquet datasets ``documents``,
``labels`` and ``benchmark``. All but the last return the columns of ``documents``. Results are materialized to the
shared scratch directory between stages, so losing an executor recomputes at most the tasks of one stage.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from gatetally.llm.decontamination import find_contamination
from gatetally.llm.line_dedup import remove_repeated_lines
from gatetally.llm.pieces import encode_texts
from gatetally.llm.queries import (
    piece_model_path,
    read_corpus_table,
    read_training_labels,
)
from gatetally.llm.simhash import drop_near_duplicates
from gatetally.llm.toxicity import fit_toxicity, score_toxicity
from gatetally.scratch import materialize_job, release
from gatetally.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher.

    Null and empty texts have no toxic neighbours, and long texts are not truncated. Distance ties are broken by id.
    Duplicate rows get the same result, extra columns pass through, and empty input produces empty output.
    """
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir))
    return (
        score_toxicity(_pack_columns(docs), model)
        .where(col("score") < 0.5)
        .transform(_unpack_columns, docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and update ``n_chars``, dropping documents whose lines are all removed.

    Null and blank texts are unchanged, and long texts are not truncated. Ties on id are broken by a hash of the text,
    and duplicate rows get the same result. Extra columns pass through, and empty input produces empty output.
    """
    deduped_df = remove_repeated_lines(
        _pack_columns(docs).withColumn("doc_id", col("others.doc_id"))
    )
    deduped_df = deduped_df.where(
        (col("lines_removed") == 0) | col("text").rlike(r"\S")
    )
    n_chars = when(col("lines_removed") > 0, length("text")).otherwise(
        col("others.n_chars")
    )
    return deduped_df.withColumn(
        "others", col("others").withField("n_chars", n_chars)
    ).transform(_unpack_columns, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each SimHash cluster.

    A document that had lines removed is also compared by its raw text in ``documents``, where a near duplicate still
    resembles its original. All null and blank texts form one cluster, as do duplicate rows; long texts are not
    truncated. Ties on id are broken by a hash of the text. Extra columns pass through, and empty input produces empty
    output.
    """
    raw_docs = read_corpus_table(spark, sf_dir, "documents")
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4, uncut=raw_docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item.

    Null and empty texts are kept, and long texts are not truncated. Rows are evaluated independently, so ties and
    duplicates have no effect. Extra columns pass through, and empty input produces empty output.
    """
    contamination_df = find_contamination(
        _pack_columns(docs),
        read_corpus_table(spark, sf_dir, "benchmark"),
        window_words=10,
    )
    return contamination_df.where(col("n_hit") == 0).transform(_unpack_columns, docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the text, adding or replacing ``ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if the ids decode back to the text, treating null as empty. Null and empty texts have no
    ids, and long texts are not truncated. Merges with equal scores are applied left to right. Duplicate rows are kept,
    other extra columns pass through, and empty input produces empty output.
    """
    encoded_df = encode_texts(_pack_columns(docs), piece_model_path(), decode=True)
    token_columns = {
        "ids": col("ids"),
        "n_tokens": size("ids").cast("long"),
        "round_trips": col("decoded") == coalesce("text", lit("")),
    }
    return _unpack_columns(
        encoded_df,
        docs.drop(*token_columns),
        *(column.alias(name) for name, column in token_columns.items())
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_job(spark, partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct to avoid name collisions with an operator's output columns."""
    return docs.select("text", struct("*").dropFields("text").alias("others"))


def _unpack_columns(packed: DataFrame, docs: DataFrame, *added: Column) -> DataFrame:
    """Restore the columns of ``docs`` in their original order, followed by ``added``."""
    columns = (
        col("text") if name == "text" else col("others")[name].alias(name)
        for name in docs.columns
    )
    return packed.select(*columns, *added)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean and tokenize the documents of a data folder."
    )
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the result")
    given = parser.parse_args()
    run(build_session(), given.data).write.parquet(given.output)
