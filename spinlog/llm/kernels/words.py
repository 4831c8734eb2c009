"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import unicodedata
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from spinlog.llm.kernels.arrays import (
    ByteReader,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
    to_string_array,
)

NUM_CODE_POINTS = 0x110000


class WordSpans:
    """The words in a batch of texts, stored as byte spans (``starts`` to ``ends``) into the UTF-8 buffer ``data``.

    Text ``i`` spans bytes ``offsets[i]`` to ``offsets[i + 1]`` and words ``bounds[i]`` to ``bounds[i + 1]``.
    A word is a run of bytes with the same non-zero character class in ``kinds``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray):
        self.data = data
        self.offsets = offsets
        self.kinds = byte_classes
        self.starts, self.ends = runs(byte_classes, offsets)
        self.bounds = np.searchsorted(self.starts, offsets)
        self.per_text = np.diff(self.bounds)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordSpans:
        """Split on ASCII whitespace (U+0020 and U+0009 to U+000D), without normalizing the text."""
        data, offsets = flatten_bytes(texts)
        return cls(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))

    @classmethod
    def of_kinds(
        cls, texts: pa.Array, char_classes: np.ndarray, joiners: bytes = b""
    ) -> WordSpans:
        """Lowercase and split into runs of one character class. A single joiner inside a run does not split it."""
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        classes = classify_bytes(data, char_classes)
        for joiner in joiners:
            positions = np.flatnonzero(data[1:-1] == joiner) + 1
            positions = positions[
                (classes[positions - 1] == classes[positions + 1])
                & (classes[positions - 1] > 0)
            ]
            positions = positions[
                ~np.isin(positions, offsets) & ~np.isin(positions + 1, offsets)
            ]
            classes[positions] = classes[positions - 1]
        return cls(data, offsets, classes)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return segment_ids(self.per_text)

    @cached_property
    def hashes(self) -> np.ndarray:
        return ByteReader(self.data).hashes(self.starts, self.ends - self.starts)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return concat_ranges(np.zeros_like(self.per_text), self.per_text)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.per_text) - np.arange(len(self))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return np.flatnonzero(self.remaining() >= width)

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning the index of one occurrence per distinct word and each word's code."""
        codes, unique_hashes = pd.factorize(self.hashes, size_hint=len(self) // 4)
        vocab_indices = np.zeros(len(unique_hashes), np.int64)
        vocab_indices[codes] = np.arange(len(self))
        return vocab_indices, codes

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        return self.excerpts(self.starts[word_indices], self.ends[word_indices])

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the given byte spans of ``data`` as strings."""
        return to_string_array(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def characters(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the code points in the given byte spans of ``data``."""
        return (
            ends
            - starts
            - np.searchsorted(self._continuations, ends)
            + np.searchsorted(self._continuations, starts)
        )

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of its character, looked up by code point in ``char_classes``."""
    classes = np.frombuffer(
        bytearray(data).translate(char_classes[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = decode_code_points(data[non_ascii])
    classes[non_ascii] = np.repeat(
        char_classes[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


@cache
def letters() -> np.ndarray:
    """Return a mask of the code points that are letters."""
    return np.strings.isalpha(_all_characters())


@cache
def capitals() -> np.ndarray:
    return np.strings.isupper(_all_characters())


@cache
def digits() -> np.ndarray:
    return np.strings.isdecimal(_all_characters())


@cache
def marks() -> np.ndarray:
    """Return a mask of the combining marks (accents and vowel signs) in the Basic Multilingual Plane below U+FE00."""
    mask = np.zeros(NUM_CODE_POINTS, bool)
    mask[:0xFE00] = [
        unicodedata.category(chr(code_point)) in ("Mn", "Mc")
        for code_point in range(0xFE00)
    ]
    return mask


@cache
def word_characters() -> np.ndarray:
    """Return a character class table with 1 for letters, combining marks and digits, and 0 otherwise."""
    return (letters() | marks() | digits()).astype(np.uint8)


def _all_characters() -> np.ndarray:
    return np.arange(NUM_CODE_POINTS, dtype="<u4").view("<U1")
