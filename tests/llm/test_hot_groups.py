"""Data skew tests: one hot text or host accounts for a third of all rows, which must be spread across tasks."""

import pytest
from pyspark.sql.functions import col, concat_ws, lit, md5, spark_partition_id, when

from gatetally.llm import archive, line_dedup, warc
from gatetally.llm.quality import fit_text_classifier, score_quality
from gatetally.llm.simhash import near_duplicate_groups
from tests.builders import create_session

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus of equal parts exact duplicates, near duplicates and synthetic single-word documents.

    The session's broadcast join threshold is lowered so that only tiny tables are broadcast.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "8k",
        "spark.sql.files.minPartitionNum": "8",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    doc_id = col("id")
    unique_word = md5(col("id").cast("string"))
    shared_prefix = lit(" ".join(f"word{i}" for i in range(20)))
    text = (
        when(doc_id % 3 == 0, "the same")
        .when(doc_id % 3 == 1, concat_ws(" ", shared_prefix, unique_word))
        .otherwise(unique_word)
    )
    host = when(doc_id % 3 == 0, "hub").otherwise(unique_word)
    ids_df = create_session(spark, settings).range(NUM_ROWS, numPartitions=8)
    return ids_df.select(doc_id.alias("doc_id"), text.alias("text"), host.alias("host"))


def get_max_task_share(df):
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    assert len(partition_ids) == NUM_ROWS
    return partition_ids.value_counts(normalize=True).max()


def test_near_duplicate_grouping_spreads_hot_text_across_tasks(corpus):
    assert get_max_task_share(near_duplicate_groups(corpus)) < 0.2


def test_quality_scoring_spreads_hot_host_across_tasks(corpus):
    labels_df = corpus.select("doc_id", (col("doc_id") % 3 == 1).alias("quality"))
    classifier = fit_text_classifier(corpus, labels_df, max_examples=100)
    assert (
        get_max_task_share(score_quality(corpus, classifier, col("host"), lit("news")))
        < 0.2
    )


def test_read_archive_spreads_hot_payload_across_tasks(corpus, tmp_path):
    archive.write_archive(
        warc.build_response_records(corpus.toDF("page_id", "html", "url")),
        str(tmp_path / "archive"),
    )
    assert (
        get_max_task_share(
            archive.read_archive(corpus.sparkSession, str(tmp_path / "archive"))
        )
        < 0.2
    )


def test_line_dedup_spreads_hot_line_across_tasks(corpus, monkeypatch):
    original_exact_repeats = line_dedup._exact_repeats
    partition_ids = []

    def spy_exact_repeats(lines_df, originals_df):
        duplicates_df = original_exact_repeats(lines_df, originals_df)
        partition_ids.extend(
            duplicates_df.select(spark_partition_id()).toArrow()[0].to_pylist()
        )
        return duplicates_df

    monkeypatch.setattr(line_dedup, "_exact_repeats", spy_exact_repeats)
    cleaned_df = line_dedup.remove_repeated_lines(corpus)
    assert cleaned_df.where("lines_removed = 1").count() == 2 * (NUM_ROWS // 3 - 1)
    assert len(partition_ids) == NUM_ROWS // 3 - 1 and max(
        map(partition_ids.count, set(partition_ids))
    ) < 0.4 * len(partition_ids)
