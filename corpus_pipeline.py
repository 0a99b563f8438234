"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

``DATA`` contains the Parquet tables ``documents`` and ``labels``. Each stage takes the session, the previous stage's
output and that directory. All stages except the last preserve their input columns, including any extra ones, and
every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.columns import unpack_row, pack_row, word_count
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources, repeat_rows
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.queries import (
    SOURCE_WEIGHTS,
    train_quality_model,
    read_corpus_table,
)
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.session import build_session
from tallyhouse.sources.files import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null text is scored as empty, and duplicates get the same result. All rows are kept if there are no labels.
    """
    return filter_by_quality(docs, train_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``, keeping all rows. Rows with no secrets or null text are unchanged."""
    redacted = redact_secrets(docs.select(pack_row(), "text"))
    n_chars = F.when(F.col("text") != F.col("row.text"), F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return unpack_row(redacted.select(row.alias("row")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so each source, including null, has its target share of words. Ids are preserved."""
    rows = docs.select(pack_row(), "doc_id", "text", "source")
    mixed = mix_sources(
        rows,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        word_count("text"),
        identity=("doc_id", "text"),
    )
    return unpack_row(repeat_rows(mixed))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk with its token ids and position.

    Duplicate rows are included. Null text produces only the end token.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
