"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column_name: str) -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to the replacement character."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Splitting on a single character is much faster than on a regex."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def word_count(column_name: str) -> Column:
    """Count the words in a text column using :func:`split_words`. Returns 0 for null."""
    return F.size(split_words(sanitize_text(column_name))).cast("long")


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Undo :func:`pack_row` and append ``result_columns``, which replace input columns of the same name."""
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *result_columns
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum.

    The stride doubles on each pass, for O(n log n) work. Appending to an accumulator would be O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return bind_once(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), _highest_set_bit(F.size(array))), array, scan_step
        ),
    )


def _highest_set_bit(number: Column) -> Column:
    return F.length(F.bin(number)) - 1
