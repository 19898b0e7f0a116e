from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from gatetally.llm import queries
from gatetally.scratch import materialize
from gatetally.sources.tables import table_path
from tests.compare import collect_sorted_rows
from tests.llm.corpora import generate_text, table, add_extra_columns

CLEAN_DOCS = {doc_id: generate_text(Random(doc_id), 40) for doc_id in range(100)} | {
    100: generate_text(Random(100), 50_000)
}
CLEAN_DOCS[101] = "\n".join(generate_text(Random(2000 + i), 30) for i in range(400))
LEAKED_TEXT = generate_text(Random(-1000), 15)
FOOTER = "this page was printed from the town archive"
# "zorgfy" is a made-up placeholder for a toxic term.
TOXIC_DOCS = {
    doc_id: f"{generate_text(Random(doc_id), 30)} zorgfy" for doc_id in range(200, 220)
}
OTHER_DOCS = [
    (301, f"first of its kind\n{FOOTER}"),
    (302, f"second one\n{FOOTER.replace('town', 'city')}"),
    (303, CLEAN_DOCS[0]),
    (304, f"two more {CLEAN_DOCS[100]}"),
    (305, f"as the exam says: {LEAKED_TEXT}"),
    (306, None),
    (307, ""),
    (308, CLEAN_DOCS[101].rpartition("\n")[0] + "\nonly this last line is new"),
    (5, CLEAN_DOCS[5]),
    (None, "without an id"),
]
DROPPED_IDS_BY_STAGE = {
    "toxicity": list(TOXIC_DOCS),
    "line_dedup": [303],
    "simhash_near_dedup": [5, 304, 307, 308],
    "decontamination": [305],
    "sentencepiece": [],
}


def write_folder(spark, output_dir, docs):
    rows_by_table = {
        "documents": [
            (doc_id, text, None, "src", text and len(text) or None)
            for doc_id, text in docs
        ],
        "labels": [
            (doc_id, None, int(doc_id in TOXIC_DOCS))
            for doc_id in [*CLEAN_DOCS, *range(200, 215)]
        ],
        "benchmark": [(1, LEAKED_TEXT), (2, None)],
    }
    for name, rows in rows_by_table.items():
        table(spark, queries.SCHEMAS[name], rows).write.parquet(
            table_path(str(output_dir), name)
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_folder(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_DOCS.items(), *TOXIC_DOCS.items(), *OTHER_DOCS],
    )


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, data_dir):
    extra_columns = (
        "score",
        "terms",
        "lines_removed",
        "fingerprint",
        "n_hit",
        "spans",
        "decoded",
        "others",
        "row",
        "a.b",
    )
    docs_df = add_extra_columns(
        queries.read_corpus_table(spark, data_dir, "documents"), *extra_columns
    )
    expected_dtypes = docs_df.dtypes
    expected_ids = collect_sorted_rows(docs_df, "doc_id")
    assert [name for name, _ in corpus_pipeline.STAGES] == list(DROPPED_IDS_BY_STAGE)
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in DROPPED_IDS_BY_STAGE[name]:
            expected_ids.remove((doc_id,))
        assert collect_sorted_rows(docs_df, "doc_id") == expected_ids, name
        assert (
            docs_df.drop("ids", "n_tokens", "round_trips").dtypes == expected_dtypes
        ), name
    assert set(
        collect_sorted_rows(docs_df, *(f"`{name}`" for name in extra_columns))
    ) == {extra_columns}


def test_output_contains_token_ids_of_cleaned_text(spark, data_dir):
    encode = SentencePieceProcessor(model_file=queries.piece_model_path()).encode
    expected_docs = [
        (None, "without an id"),
        *CLEAN_DOCS.items(),
        OTHER_DOCS[0],
        (302, "second one"),
        (306, None),
    ]
    result = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir),
        "doc_id",
        "text",
        "n_chars",
        "ids",
        "round_trips",
    )
    assert result == [
        (doc_id, text, text and len(text), encode(text or ""), True)
        for doc_id, text in expected_docs
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_folder(spark, tmp_path, []))
        )
        == []
    )
