"""Corpus fixtures shared across test modules."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.queries import read_corpus_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_texts(spark: SparkSession, sample_dir: str) -> dict[int, str]:
    return dict(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
