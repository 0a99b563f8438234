"""Strict parsers for string columns.

Spark's casts are lenient: they accept ``2021-1`` as a date and ignore tabs around a number. These parsers validate the
format first, ignoring only leading and trailing spaces, and return null for malformed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchor patterns with ``\z`` because ``$`` would also accept a trailing newline.
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Unit suffixes used in the courier feed.
DISTANCE_UNITS = ("km",)
DURATION_UNITS = ("mins", "minute", "minutes")


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or the string ``null`` (case-insensitive), ignoring trailing spaces."""
    return text.isNull() | text.rlike(r"(?i)^(?:null)? *\z")


def blank_to_empty(text: Column) -> Column:
    """Trim trailing spaces and normalize blank values (see :func:`is_blank`) to the empty string."""
    return F.when(is_blank(text), "").otherwise(F.rtrim(text))


def is_placeholder(text: Column) -> Column:
    """Check whether a raw measure is empty or the string ``null``. Returns null for null input."""
    return text.rlike(r"(?i)^ *+(?:null)? *\z")


def is_integer(text: Column) -> Column:
    """Check whether text is an optionally signed sequence of ASCII digits of any length."""
    return text.rlike(_INTEGER_PATTERN)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer, returning null if it overflows ``data_type``."""
    return F.when(is_integer(text), text.try_cast(data_type))


def canonical_integer(text: Column) -> Column:
    """Normalize an integer string of any length: strip spaces, plus sign and leading zeros, and map ``-0`` to ``0``."""
    unpadded = F.regexp_replace(F.trim(text), r"^(?:\+|(-))?0*(?=[0-9])", "$1")
    return F.when(unpadded == "-0", "0").otherwise(unpadded)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(rf"^ *{_DATE_PATTERN} *\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format as ``timestamp_ntz``."""
    return F.when(
        text.rlike(rf"^ *{_DATE_PATTERN} {_TIME_PATTERN} *\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_kilometres(text: Column) -> Column:
    """Parse a distance such as ``4.3km``, ``4.3 KM`` or ``4`` as a double."""
    # More than 308 digits could overflow to infinity.
    return _extract_number_before_unit(
        text, r"0*[0-9]{1,308}(?:\.[0-9]+)?", DISTANCE_UNITS
    ).try_cast("double")


def parse_minutes(text: Column) -> Column:
    """Parse a duration such as ``17 minutes``, ``17mins`` or ``17`` as an int."""
    return _extract_number_before_unit(text, r"[0-9]+", DURATION_UNITS).try_cast("int")


def _extract_number_before_unit(
    text: Column, number_pattern: str, units: tuple[str, ...]
) -> Column:
    return F.regexp_substr(
        F.trim(text), F.lit(rf"(?i)^{number_pattern}(?= *(?:{'|'.join(units)})?\z)")
    )


def split_comma_list(text: Column) -> Column:
    """Split a comma-separated string without trimming or filtering its entries."""
    return F.split(text, ",")


def list_ids(text: Column) -> Column:
    """Parse the ids in a comma-separated string, dropping invalid entries and preserving order and duplicates."""
    return F.array_compact(
        F.transform(split_comma_list(text), lambda token: parse_integer(token))
    )
