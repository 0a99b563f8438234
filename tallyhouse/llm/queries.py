"""Queries that apply the corpus operators, with default settings, to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.columns import word_count
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tallyhouse.llm.packing import tokenize_and_split, assign_to_sequences
from tallyhouse.llm.pivot_search import top_k
from tallyhouse.llm.quality import QualityModel, fit_quality_model, score_quality
from tallyhouse.llm.secret_scan import RULES, scan_secrets
from tallyhouse.llm.sharding import assign_shards, write_shards
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.sources.files import generate_output_path, stored, get_table_path

CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_ID_STEP = 50

# Classifier metadata features: the document's length bucket and whether it is pure ASCII. Language and source are
# excluded so that a text is not penalized for its origin.
QUALITY_METADATA = (
    "length(bin(length(coalesce(text, ''))))",
    "coalesce(octet_length(text) = length(text), true)",
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``table_name`` from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate matching the third of documents held out for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``docs`` using the labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~is_held_out()
    )
    return fit_quality_model(docs, labels, metadata=QUALITY_METADATA)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_and_split(read_corpus_table(spark, data_dir, "documents"))
    return assign_to_sequences(
        stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"),
        "doc_id",
        "piece",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with a count per rule and a digest of the rule-based findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in RULES]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for every 50th embedding, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_k(vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a source-weighted mix of the same size as the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    word_counts = stored(
        docs.select("doc_id", "source", word_count("text").alias("words")),
        "word-counts",
    )
    mixed = mix_sources(
        word_counts, assign_cyclic_weights(word_counts, SOURCE_WEIGHTS), F.col("words")
    )
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards to the shared directory, and return each document's size and shard as written."""
    sharded = assign_shards(read_corpus_table(spark, data_dir, "documents"))
    return write_shards(sharded, generate_output_path(spark, "shards")).select(
        "doc_id", "n_bytes", "shard"
    )
