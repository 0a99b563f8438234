"""Integration tests for the corpus pipeline, covering each stage's output and the end-to-end run."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm.queries import read_corpus_table
from tallyhouse.sources.files import stored
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_table,
    get_reference_token_ids,
    generate_text,
)
from tests.support import assert_rows

# The password is made up for the test.
FAKE_SECRET = "password=made-up-1234"
CLEAN_DOCS = [(n, generate_text(n, 100 + n), "abc"[n % 3]) for n in range(150)]
LOW_QUALITY_DOCS = [
    (n, (f"{generate_text(n, 1).upper()}!! " * 80), "a") for n in range(200, 260)
]
LONG_DOCS = [
    (300, generate_text(300, 3000), "a"),
    (301, generate_text(300, 3000) + " again", "b"),
    (302, generate_text(0, 100), "c"),
]
DOCS_WITH_SECRETS = [
    (400, f"{generate_text(400)} {FAKE_SECRET} {generate_text(401)}", "a")
]


def write_data_folder(folder, rows, labels: dict[int, int]) -> str:
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(make_document_table(rows), folder / "documents.parquet")
    pq.write_table(pa.table(columns), folder / "labels.parquet")
    return str(folder)


def collect_stage_results(spark, docs, folder: str) -> list[list]:
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, folder), name)
        results.append(docs.collect())
    return results


def assert_all_tokens_are_packed(mixed: list, packed: list) -> None:
    expected_counts = Counter()
    actual_counts = Counter()
    for row, ids in zip(mixed, get_reference_token_ids(row.text for row in mixed)):
        expected_counts[row.doc_id] += len(ids) + 1
    for piece in packed:
        actual_counts[piece.doc_id] += len(piece.ids) // 4
    assert actual_counts == expected_counts
    assert len({(piece.sequence_id, piece.offset) for piece in packed}) == len(packed)


def test_each_stage_produces_expected_output(spark, tmp_path):
    labels = {row[0]: 1 for row in CLEAN_DOCS[:100] + LONG_DOCS} | {
        row[0]: 0 for row in LOW_QUALITY_DOCS[:40]
    }
    folder = write_data_folder(
        tmp_path, CLEAN_DOCS + LOW_QUALITY_DOCS + LONG_DOCS + DOCS_WITH_SECRETS, labels
    )
    docs = read_corpus_table(spark, folder, "documents")
    filtered, deduplicated, redacted, mixed, packed = collect_stage_results(
        spark, docs, folder
    )

    assert_rows(
        [row[:2] for row in filtered],
        [row[:2] for row in CLEAN_DOCS + LONG_DOCS + DOCS_WITH_SECRETS],
    )
    expected_docs = [row[:2] for row in CLEAN_DOCS + LONG_DOCS[:1] + DOCS_WITH_SECRETS]
    assert_rows([row[:2] for row in deduplicated], expected_docs)
    assert_rows(
        [row[:2] for row in redacted],
        [
            (doc_id, text.replace(FAKE_SECRET, "[SECRET]"))
            for doc_id, text in expected_docs
        ],
    )
    assert all(row.n_chars == len(row.text) for row in redacted)

    assert set(mixed) < set(redacted)
    total_words = sum(len(row.text.split()) for row in redacted)
    words_per_source = [
        sum(len(row.text.split()) for row in mixed if row.source == source)
        for source in "abc"
    ]
    assert words_per_source == pytest.approx(
        [total_words * weight / 8 for weight in (5, 2, 1)], abs=1
    )
    assert_all_tokens_are_packed(mixed, packed)
    assert_rows(corpus_pipeline.run(spark, folder), packed)


def test_handles_edge_case_rows_and_preserves_conflicting_columns(
    spark, odd_docs, tmp_path
):
    filtered, deduplicated, redacted, mixed, packed = collect_stage_results(
        spark, odd_docs, write_data_folder(tmp_path, [], {})
    )
    assert (len(filtered), len(deduplicated)) == (len(EDGE_CASE_ROWS), 7)
    assert_rows([row[:5] for row in redacted], [row[:5] for row in deduplicated])
    assert mixed and all(
        row.size == {"kept": "size"} and row.row == {"kept": "row"} for row in mixed
    )
    assert_all_tokens_are_packed(mixed, packed)


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(tmp_path, [], {})).collect() == []
    )
