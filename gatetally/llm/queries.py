"""Queries that run each operator on the full tables of a data directory, as functions of ``(spark, data_dir)``.

The directory contains the Parquet datasets in ``SCHEMAS``. Results are compact reports, with digests instead of text.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha1,
    sha2,
    size,
    sort_array,
    when,
)

from gatetally.llm import archive, warc
from gatetally.llm.decontamination import find_contamination
from gatetally.llm.language_model import score_language
from gatetally.llm.learning import is_held_out
from gatetally.llm.lexical_search import build_index, search
from gatetally.llm.line_dedup import remove_repeated_lines
from gatetally.llm.main_text import extract_main_text
from gatetally.llm.pieces import encode_texts
from gatetally.llm.quality import fit_text_classifier, score_quality
from gatetally.llm.sharding import assign_shards
from gatetally.llm.simhash import near_duplicate_groups
from gatetally.llm.top_k import quantize, top_k_search
from gatetally.llm.toxicity import fit_toxicity, score_toxicity
from gatetally.operators.evaluation import repartition_if_small
from gatetally.scratch import materialize, new_scratch_path
from gatetally.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, repartitioning text tables with only a few small files so that all cores are used."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if (
        name in ("documents", "pages")
        and len(df.inputFiles()) < spark.sparkContext.defaultParallelism
    ):
        return repartition_if_small(df, df.columns[0])
    return df


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return read_corpus_table(spark, data_dir, "labels").where(
        ~is_held_out(col("doc_id"))
    )


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the 32k SentencePiece model in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count, and report each text's size and checksum."""
    # Shard assignment depends on the ids, so compute the text stats first and keep the text out of the sort.
    documents = read_corpus_table(spark, data_dir, "documents").fillna("", "text")
    text_stats = documents.select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
    )
    return assign_shards(text_stats, shards=8).select(
        *text_stats.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that duplicate an earlier line exactly or differ from it by one word."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest document id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, storing duplicate payloads as revisit records, then read back and summarize each record."""
    path = new_scratch_path(spark, "archive")
    archive.write_archive(
        warc.build_response_records(read_corpus_table(spark, data_dir, "pages")),
        path,
        revisit_from_bytes=0,
    )
    records = archive.read_archive(spark, path).select(
        warc.extract_header(col("record")).alias("header"),
        "payload",
        sha1("payload").alias("sha1"),
    )
    header = col("header")
    records = materialize(
        records.select(
            warc.get_header_field(header, "WARC-Page-ID").cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            warc.base32_digest(col("sha1")).alias("payload_digest"),
            warc.get_header_field(header, "WARC-Type").alias("record_type"),
            warc.get_header_field(header, "WARC-Record-ID").alias("record_id"),
            warc.get_header_field(header, "WARC-Refers-To").alias("original_id"),
        )
    )
    originals = records.select(
        col("record_id").alias("original_id"), col("page_id").alias("original_page")
    )
    # Response records join on their own id, because null join keys would all land in one partition.
    joined = records.withColumn(
        "original_id", coalesce("original_id", "record_id")
    ).join(originals, "original_id")
    refers_to = when(col("record_type") == "revisit", col("original_page"))
    return joined.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and supporting evidence. Training excludes held-out labels."""
    documents = _read_texts(spark, data_dir)
    model = fit_toxicity(documents, read_training_labels(spark, data_dir))
    return _select_predictions(score_toxicity(documents, model), "terms", "neighbours")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, using ``source`` as the host and ``lang`` as the path."""
    documents = read_corpus_table(spark, data_dir, "documents")
    classifier = fit_text_classifier(documents, read_training_labels(spark, data_dir))
    scored = score_quality(documents, classifier, host=col("source"), path=col("lang"))
    return _select_predictions(scored, "text_score", "host_prior", "path_prior")


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    encoded = encode_texts(
        _read_texts(spark, data_dir), piece_model_path(tokenizer_dir), decode=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = find_contamination(
        _read_texts(spark, data_dir), benchmark, window_words=10
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            concat_ws(",", sort_array(col("item_ids").cast("array<string>"))), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k_search(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 90% of the documents."""
    scores = score_language(
        _read_texts(spark, data_dir), ~is_held_out(col("doc_id"), folds=10)
    ).scores
    return scores.withColumn("is_training", ~col("is_training")).withColumnRenamed(
        "is_training", "held_out"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by lexical search for each benchmark item."""
    matches = search(
        build_index(_read_texts(spark, data_dir)),
        read_corpus_table(spark, data_dir, "benchmark"),
        k=10,
    )
    return matches.withColumnRenamed("query_id", "item_id")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored: DataFrame, *extra_cols: str) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        predicted,
        *extra_cols
    )
