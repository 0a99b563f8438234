"""Detect and redact credentials using only built-in Spark functions, without a shuffle.

Regex rules detect secrets with a known format. The entropy scan detects the rest: it slides a window over every long
run of one character class, and reports the run if any window has high entropy and the run is not allow-listed.
"""

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import bind_once, prefix_scan, sanitize_text

FINDINGS_TYPE = "array<struct<start: int, precedence: int, end: int, kind: string>>"
# Chunk size, in characters, for texts and runs. One array element per character would use 50 times as much memory.
CHUNK_CHARS = 1024
# The finding kind, the regex that matches candidates, and the predicate that a candidate must satisfy.
SearchSpec = tuple[str, str, Callable[[Column], Column]]


class Rule(NamedTuple):
    """Reports leftmost, non-overlapping Java regex matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """Reports runs of ``alphabet`` where a window of ``window`` characters reaches ``min_bits`` of entropy per character.

    A run that fully matches the ``unless`` pattern is left to another class with a more suitable threshold.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    unless: str = "(?!)"


# The lookahead is only an optimization: it skips the keyword alternation at most positions.
ASSIGNMENT_PATTERN = r"""(?i)(?=[psta])(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", ASSIGNMENT_PATTERN, group=2, min_length=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

ALPHANUMERIC = string.ascii_letters + string.digits
BASE64 = ALPHANUMERIC + "+/_-"

# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 20, 3.4),
    CharacterClass(
        "entropy_base36",
        string.ascii_lowercase + string.digits,
        20,
        3.4,
        unless="[0-9a-f]+",
    ),
    CharacterClass(
        "entropy_base36",
        string.ascii_uppercase + string.digits,
        20,
        3.4,
        unless="[0-9A-F]+|[2-7A-Z]+",
    ),
    CharacterClass(
        "entropy_base62",
        ALPHANUMERIC,
        20,
        3.7,
        unless="[0-9a-fA-F]+|[0-9a-z]+|[0-9A-Z]+",
    ),
    # Covers runs too short for the wider window, such as the 22 characters of a 128-bit key.
    CharacterClass("entropy_base64", BASE64, 20, 3.7, unless="[0-9a-zA-Z]+|.{24,}"),
    CharacterClass("entropy_base64", BASE64, 24, 4.0),
)

# Known false positives of the entropy scan. A pattern must match the entire run.
ALLOW_LIST = (
    r"[0-9]+|[A-Z]+",
    # Words, and identifiers or paths made of words and numbers.
    r"[+/_-]*+(?:(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+[0-9]*+|[A-Z]++|[0-9]++)(?:[+/_-]++|$))++",
    r"(?i:.*(?:example|placeholder|abcdefgh|01234567).*)",
)


def scan_secrets(
    docs: DataFrame,
    *,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text_column: str = "text",
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end`` of each finding, as 0-based code point offsets.

    Findings of different kinds may overlap. They are sorted by start, then by the order of ``rules`` and ``classes``.
    The allow-list applies only to the entropy scan. Null and empty texts have no findings, and long texts are not
    truncated. Each row is scanned independently, including duplicates, and no other column is read.
    """
    return docs.withColumn(
        "secrets", find_secrets(sanitize_text(text_column), rules, classes, allow_list)
    )


def redact_secrets(
    docs: DataFrame,
    *,
    placeholder: str = "[SECRET]",
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text_column: str = "text",
) -> DataFrame:
    """Replace the findings of :func:`scan_secrets` with ``placeholder``, merging those that overlap.

    No rows are dropped. Other columns and texts without findings, including nulls, are unchanged.
    """
    text = sanitize_text(text_column)

    def redact(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _replace(text, spans, placeholder)).otherwise(
            F.col(text_column)
        )

    return docs.withColumn(
        text_column, bind_once(find_secrets(text, rules, classes, allow_list), redact)
    )


def find_secrets(
    text: Column,
    rules: Sequence[Rule],
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
) -> Column:
    """Return the findings described in :func:`scan_secrets` for a non-null text column."""
    search_specs = [
        *map(_build_rule_search, rules),
        *(_build_entropy_search(char_class, allow_list) for char_class in classes),
    ]
    findings = bind_once(
        text,
        lambda bound_text: F.concat(
            *(
                _find_match_spans(bound_text, i, *spec)
                for i, spec in enumerate(search_specs)
            )
        ),
    )
    fields = ("kind", "start", "end")
    return F.transform(
        F.sort_array(findings),
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )


def peak_entropy(run: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of a run.

    The run must have at least ``window_size`` characters. The entropy is
    ``log2(window_size) - sum(n * log2(n)) / window_size`` over the window's character counts ``n``. Each step updates
    only the counts and terms of the incoming and outgoing characters.
    """
    terms = [0.0] + [count * math.log2(count) for count in range(1, window_size + 1)]
    term_deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])
    symbols = F.transform(
        F.split(run, ""), lambda character: F.position(character, F.lit(alphabet)) - 1
    )

    def build_steps(symbols: Column) -> Column:
        def build_step(symbol: Column, i: Column) -> Column:
            outgoing = F.coalesce(F.get(symbols, i - window_size), F.lit(-1))
            return F.struct(
                symbol.alias("enters"),
                outgoing.alias("leaves"),
                (i >= window_size - 1).alias("is_full"),
            )

        return F.transform(symbols, build_step)

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        outgoing_delta = F.when(
            outgoing >= 0, term_deltas[counts[outgoing] - 1]
        ).otherwise(0.0)
        total = state["total"] + F.when(
            incoming != outgoing, term_deltas[counts[incoming]] - outgoing_delta
        ).otherwise(0.0)
        updated_counts = F.transform(
            counts,
            lambda n, i: n + (i == incoming).cast("int") - (i == outgoing).cast("int"),
        )
        return _window_state(
            updated_counts,
            total,
            F.least(state["lowest"], F.when(step["is_full"], total)),
        )

    initial_state = _window_state(
        F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(math.inf)
    )
    return (
        math.log2(window_size)
        - F.aggregate(bind_once(symbols, build_steps), initial_state, slide_window)[
            "lowest"
        ]
        / window_size
    )


def _window_state(counts: Column, total: Column, min_total: Column) -> Column:
    return F.struct(
        counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
    )


def _build_rule_search(rule: Rule) -> SearchSpec:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(
                F.regexp_extract(match, rule.pattern, rule.group)
                if rule.group
                else match
            )
            >= rule.min_length
        )

    return rule.kind, rule.pattern, meets_min_length


def _build_entropy_search(
    char_class: CharacterClass, allow_list: Sequence[str]
) -> SearchSpec:
    kind, alphabet, window_size, min_bits, exclude_pattern = char_class
    allowed_pattern = "|".join(
        f"^(?:{pattern})$" for pattern in (exclude_pattern, *allow_list)
    )

    def is_likely_secret(run: Column) -> Column:
        has_high_entropy = F.exists(
            _overlapping_chunks(run, window_size),
            lambda chunk: peak_entropy(chunk, alphabet, window_size) >= min_bits,
        )
        return ~run.rlike(allowed_pattern) & has_high_entropy

    return kind, f"[{re.escape(alphabet)}]{{{window_size},}}", is_likely_secret


def _find_match_spans(
    text: Column,
    precedence: int,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans of the matches of ``pattern`` that satisfy ``predicate``.

    Spark does not return match offsets, so end offsets are computed as the cumulative length of gaps and matches.
    """

    def build_span(match: Column, end: Column) -> Column:
        return F.when(
            predicate(match),
            F.struct(end - F.length(match), F.lit(precedence), end, F.lit(kind)),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_offsets = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        spans = F.filter(
            F.zip_with(matches, end_offsets, build_span), lambda span: span.isNotNull()
        )
        return F.when(F.size(matches) > 0, spans.cast(FINDINGS_TYPE)).otherwise(
            F.array().cast(FINDINGS_TYPE)
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _replace(text: Column, spans: Column, placeholder: str) -> Column:
    def rebuild_text(chunks: Column, running_max_ends: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= previous_end,
                F.concat(
                    _substring_from_chunks(chunks, previous_end, span["start"]),
                    F.lit(placeholder),
                ),
            )

        suffix = _substring_from_chunks(
            chunks, F.element_at(running_max_ends, -1), F.length(text)
        )
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    running_max_ends = prefix_scan(spans["end"], F.greatest)
    return bind_once(
        _split_into_chunks(text),
        lambda chunks: bind_once(
            running_max_ends, lambda ends: rebuild_text(chunks, ends)
        ),
    )


def _overlapping_chunks(run: Column, window_size: int) -> Column:
    """Split a run into overlapping chunks that cover every window. Identical chunks, such as padding, are deduplicated."""
    starts = F.sequence(F.lit(0), F.length(run) - window_size, F.lit(CHUNK_CHARS))

    def add_overlap(chunks: Column) -> Column:
        return F.transform(
            starts,
            lambda start: _substring_from_chunks(
                chunks, start, start + CHUNK_CHARS + window_size - 1
            ),
        )

    return F.array_distinct(bind_once(_split_into_chunks(run), add_overlap))


def _split_into_chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from :func:`_split_into_chunks` output, as ``substring`` would scan the text from its start."""
    first_chunk, last_chunk = (
        (position / CHUNK_CHARS).cast("int") for position in (start, end)
    )
    return F.array_join(
        F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
    ).substr(start % CHUNK_CHARS + 1, end - start)
