"""Split texts into pre-tokens: the words and punctuation runs that a byte-level BPE tokenizer encodes independently.

Pre-tokens repeat heavily across a corpus, so each is encoded once and then served from a cache.
"""

import json
import os
import re
from array import array
from codecs import charmap_decode
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.batches import from_byte_buffer, to_byte_buffer, iter_chunk_slices

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

# A worker's cache is cleared when full, at about 100 MB for typical words.
CACHE_ENTRIES = 690_000
MAX_CACHED_LENGTH = 48

UNKNOWN, LETTER, NUMBER, SPACE, SIGN = range(5)
CHAR_CLASS_EXAMPLES = {LETTER: "a", NUMBER: "1", SPACE: "\t"}
# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Whitespace after a visible character always starts a pre-token, so the two sides can be split independently.
WORD_END_PATTERN = re.compile(rb"(?<=[!-~])[ \t\r\n]")
NEVER_MATCH_PATTERN = re.compile(rb"(?!)")

# A byte-level vocabulary maps each printable byte to itself, and the rest to characters starting at U+0100.
UNPRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = "".join(
    chr(256 + UNPRINTABLE_BYTES.index(byte) if byte in UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens. Text ``i`` consists of ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load and broadcast a tokenizer for :class:`Encoder`. The default file is read from ``TOKENIZER_DIR``.

    Each Python worker deserializes a broadcast once, so the initially empty caches persist across that worker's tasks.
    """
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    split_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    is_standard = (
        split_config.get("type") == "ByteLevel"
        and split_config["use_regex"]
        and not split_config["add_prefix_space"]
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer
        or not is_standard
        or any(t.lstrip or t.rstrip or t.single_word for t in added_tokens)
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer with the standard split and no normalizer"
        )
    return spark.sparkContext.broadcast(
        (tokenizer, np.full(0x110000, UNKNOWN, np.uint8), {})
    )


class Encoder:
    """Per-task wrapper around the broadcast tokenizer and the worker's caches."""

    def __init__(self, broadcast: Broadcast) -> None:
        self.tokenizer, self.kinds, self.cache = broadcast.value
        self.merge = self.tokenizer.model.tokenize
        special_tokens = {
            token.content: token_id
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        self.special_ids = {
            content.encode(): [token_id] for content, token_id in special_tokens.items()
        }
        self.specials = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self.boundary = (
            NEVER_MATCH_PATTERN
            if any(map(WORD_END_PATTERN.search, self.special_ids))
            else WORD_END_PATTERN
        )

    def split(self, texts: pa.Array) -> PreTokens:
        """Split texts at the same boundaries as the tokenizer. Each special token is a single pre-token."""
        data, text_offsets = to_byte_buffer(texts)
        end_offsets = (
            chunk.start
            + self._pre_token_ends(
                data[chunk], text_offsets.clip(chunk.start, chunk.stop) - chunk.start
            )
            for chunk in iter_chunk_slices(data, self.boundary)
        )
        split_offsets = np.concatenate([[0], *end_offsets])
        pieces = from_byte_buffer(data, split_offsets).dictionary_encode()
        return PreTokens(
            pieces.dictionary,
            pieces.indices.to_numpy(),
            np.searchsorted(split_offsets, text_offsets),
        )

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Return each pre-token's ids as packed uint32 values, calling the tokenizer only on a cache miss."""
        get_cached = self.cache.get
        pieces = pre_tokens.to_numpy(zero_copy_only=False)
        return pa.array(
            [get_cached(piece) or self._learn(piece) for piece in pieces],
            pa.large_binary(),
        )

    def _pre_token_ends(self, data: np.ndarray, byte_bounds: np.ndarray) -> np.ndarray:
        """Return the end byte offset of each pre-token in the texts delimited by ``byte_bounds``."""
        joined_text = str(data, "utf-8")
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        char_to_byte = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        text_bounds = np.searchsorted(char_to_byte, byte_bounds)
        text_spans = zip(text_bounds[:-1].tolist(), text_bounds[1:].tolist())
        special_spans = [
            match.span()
            for start, end in text_spans
            for match in self.specials.finditer(joined_text, start, end)
        ]

        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[text_bounds] = True
        is_hard_boundary[np.array(special_spans, np.int64).ravel()] = True
        is_boundary = _find_pre_token_boundaries(
            code_points, self._kinds_of(code_points), is_hard_boundary
        )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return char_to_byte[np.flatnonzero(is_boundary)[1:]]

    def _learn(self, piece: bytes) -> bytes:
        byte_level_text, _ = charmap_decode(piece, "strict", BYTE_TO_UNICODE)
        ids = array(
            "I",
            self.special_ids.get(piece)
            or [token.id for token in self.merge(byte_level_text)],
        ).tobytes()
        if len(self.cache) >= CACHE_ENTRIES:
            self.cache.clear()
        if len(piece) <= MAX_CACHED_LENGTH:
            self.cache[piece] = ids
        return ids

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the tokenizer for uncached ones so that both use the same Unicode version."""
        char_classes = self.kinds.take(code_points)
        unknown_indices = np.flatnonzero(char_classes == UNKNOWN)
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(code_points[unknown_indices]).tolist():
            matching_classes = (
                char_class
                for char_class, example in CHAR_CLASS_EXAMPLES.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self.kinds[code_point] = next(matching_classes, SIGN)
        char_classes[unknown_indices] = self.kinds[code_points[unknown_indices]]
        return char_classes


def _find_pre_token_boundaries(
    code_points: np.ndarray, char_classes: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the character offsets that are pre-token boundaries. No pre-token crosses a hard boundary."""
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    precedes_word = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_hard_boundary[1:-1]
    )
    is_boundary[:-2] |= precedes_word
    is_boundary[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_hard_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_boundary[positions + 1] = False
        is_boundary[positions + 1 + len(suffix)] = True
    return is_boundary
