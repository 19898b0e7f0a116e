import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from gatetally.llm import definitions, queries
from gatetally.llm.decontamination import find_contamination
from gatetally.llm.wu_manber import PatternSet
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
    table,
    add_extra_columns,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "spans", "item_ids")


def create_benchmark_df(spark, rows):
    return table(spark, queries.SCHEMAS["benchmark"], rows)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def compute_reference_contamination(doc_id, text, items, ngram_size):
    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + size])
            for pos in range(len(item_words) - size + 1)
        }
        for pos in (
            pos for pos in range(len(words)) if tuple(words[pos : pos + size]) in ngrams
        ):
            matched_positions.update(range(pos, pos + size))
            item_ids.add(item_id)
    spans = zip(
        sorted(pos for pos in matched_positions if pos - 1 not in matched_positions),
        sorted(
            pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
        ),
    )
    return (
        doc_id,
        len(words),
        len(matched_positions),
        list(spans),
        sorted(item_ids - {None}),
    )


@pytest.mark.parametrize("length", [1, 2, 3, 6, 10, 300])
@pytest.mark.parametrize("alphabet", [2, 5, 1000])
def test_wu_manber_finds_all_occurrences(length, alphabet):
    rng = np.random.default_rng(length)
    text = rng.integers(-1, alphabet, 3000)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    matching_patterns = windows[[0, -1, *range(5, 2500, 97)]]
    patterns = np.unique(
        np.vstack([matching_patterns, rng.integers(0, 9, (30, length))]), axis=0
    )
    matches = [
        pair
        for starts, pattern_ids in PatternSet(patterns).occurrences(text)
        for pair in zip(starts, pattern_ids)
    ]
    assert sorted(matches) == list(
        zip(*np.nonzero((windows[:, None] == patterns).all(axis=2)))
    )


@pytest.mark.parametrize("pass_bytes", [150, 10**6], ids=["several passes", "one pass"])
def test_matches_brute_force_reference(spark, pass_bytes, monkeypatch):
    rng = Random(0)
    original_write = DataFrameWriter.parquet
    written_columns = set()

    def spy_write(writer, *args, **kwargs):
        written_columns.add(tuple(writer._df.columns))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)

    def generate_small_vocab_text(min_words, max_words):
        words = rng.choices(
            ["a", "A", "b", "é", "É", "7"], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(i % 12, generate_small_vocab_text(2, 14)) for i in range(18)]
    rows = [(doc_id, generate_small_vocab_text(0, 40)) for doc_id in range(200)]
    result_df = find_contamination(
        documents(spark, rows),
        create_benchmark_df(spark, items),
        4,
        pass_bytes=pass_bytes,
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        compute_reference_contamination(*row, items, 4) for row in rows
    ]
    # Only the benchmark and the matches are materialized, never the document text.
    assert written_columns <= {
        ("item_id", "text", "serial"),
        ("digest", "spans", "item_ids"),
    }


def test_handles_edge_case_rows(spark):
    leaked_text = generate_text(Random(1), 12)
    items = [
        (1, leaked_text),
        (1, leaked_text),
        (2, None),
        (3, "?!"),
        (None, "one"),
        (4, "split here"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a split",
        "here too",
        f"{generate_text(Random(2), 400_000)} {leaked_text}",
    ]
    rows = [(None, leaked_text), (None, leaked_text), *enumerate(texts)]
    corpus_df = add_extra_columns(
        documents(spark, rows).coalesce(1), "spans", "n_hit", "item_id"
    )
    result_df = find_contamination(
        corpus_df, add_extra_columns(create_benchmark_df(spark, items), "spans")
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        compute_reference_contamination(*row, items, 10) for row in rows
    ]


def test_handles_empty_tables(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [(1, 2, 0, [], [])]
    assert (
        collect_sorted_rows(
            find_contamination(
                documents(spark, []), create_benchmark_df(spark, [(1, "a")])
            )
        )
        == []
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    report_df = queries.benchmark_overlap(spark, sample_dir)
    assert not report_df.where("contaminated").isEmpty()
    assert_matches_sql(report_df, definitions.BENCHMARK_OVERLAP_SQL, sample_dir)
