"""Small test corpora and related helpers. All text is synthetic."""

import os
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "an ber co du ék fa gi ho ü ja ke lo mi nu pa ri so tu".split()

# Names of the operators' output and intermediate columns, plus one that looks like a nested field.
CONFLICTING_COLUMN_NAMES = """
    row key id hash draw lane rank copy copies size length offset start piece ids n_bytes n_tokens score predicted
    label secrets fingerprint component_id root shard slot depth prefix target weight epoch part step a.b
""".split()


def generate_text(seed: int, num_words: int = 200) -> str:
    """Generate sentences of random synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    suffixes = [""] * 24 + [",", ",", ".", ".\n"]
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) + rng.choice(suffixes)
        for _ in range(num_words)
    ]
    return " ".join(words).replace("\n ", "\n").capitalize()


# Covers null ids, texts and sources, empty and blank texts, duplicate rows, a duplicate id and a very long text.
EDGE_CASE_ROWS = [
    (1, generate_text(1), "web"),
    (1, generate_text(1), "web"),
    (1, generate_text(2), "web"),
    (2, generate_text(1), None),
    (3, None, "books"),
    (4, "", None),
    (5, " \t\n", "books"),
    (None, generate_text(3), "books"),
    (None, None, None),
    (-(2**63), "one", ""),
    (2**63 - 1, "Zwei Wörter ÄÖ 😀 \x00 <|endoftext|> it's", "web"),
    (6, generate_text(4, 80_000), "books"),
]


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the ``documents`` schema from ``(doc_id, text[, source])`` tuples."""
    full_rows = [
        (doc_id, text, "xx", *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows], DOCUMENT_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of documents using :func:`make_document_table`."""
    return spark.createDataFrame(make_document_table(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names that operators must ignore. As maps, they cannot be hashed or sorted."""
    return df.select(
        "*",
        *(
            F.create_map(F.lit("kept"), F.lit(name)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_reference_token_ids(texts: Iterable[str | None]) -> list[list[int]]:
    """Return the expected token ids by encoding each full text directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_or_shuffle(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python execution or shuffle."""
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "Exchange")
        if keyword in get_physical_plan(df)
    ]
