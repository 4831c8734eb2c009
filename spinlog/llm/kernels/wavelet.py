"""Wavelet matrix (Claude and Navarro) and the shard file format used to store it."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard

from spinlog.llm.kernels.arrays import lengths_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_STRIDE = (
    2**16
)  # Process symbols in chunks of this size so the index arrays fit in the CPU cache.


class BitPlane:
    """Bit vector supporting rank and select, backed by cumulative popcounts per 512-bit block."""

    def __init__(self, words: np.ndarray, size: int):
        self._blocks = words.reshape(-1, _BLOCK_WORDS)
        self.size = size
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )
        self.zeros = size - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks.reshape(-1)[positions >> 6]
            >> (positions & 63).astype(np.uint64)
            & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masks = np.where(
            mask_widths == 64, ~np.uint64(0), (np.uint64(1) << mask_widths % 64) - 1
        )
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        blocks, inverse = np.unique(
            np.searchsorted(block_ranks, ranks, "right") - 1, return_inverse=True
        )
        matches = np.flatnonzero(
            np.unpackbits(self._blocks[blocks].view(np.uint8), bitorder="little") == bit
        )
        match_indices = (
            lengths_to_offsets(np.diff(block_ranks)[blocks])[inverse]
            + ranks
            - block_ranks[blocks][inverse]
        )
        return blocks[inverse] * _BLOCK_BITS + matches[match_indices] % _BLOCK_BITS

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions to the next plane, which is stably partitioned by this plane's bits, zeros first."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``size`` token ids, stored as one row of ``words`` per symbol bit, most significant bit first.

    A symbol is an id's index in ``alphabet``, which lists the distinct ids by descending frequency. This minimizes
    the number of planes and leaves the upper planes nearly all zeros, so they compress well.
    """

    size: int
    alphabet: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        chunks = [
            slice(start, start + _STRIDE) for start in range(0, len(ids), _STRIDE)
        ]
        frequency = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        for chunk in chunks:
            frequency += np.bincount(ids[chunk], minlength=len(frequency))
        alphabet = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
        id_to_symbol = np.zeros(len(frequency), np.min_scalar_type(len(alphabet)))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols = id_to_symbol[ids]
        words = np.zeros(cls.shape(len(ids), len(alphabet)), "<u8")
        for plane, shift in zip(words, reversed(range(len(words)))):
            bits = (symbols & (1 << shift)).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            plane.view(np.uint8)[: len(packed)] = packed
            if shift:
                partitioned = [
                    symbols[chunk].compress(mask[chunk])
                    for mask in (~bits, bits)
                    for chunk in chunks
                ]
                symbols = np.concatenate(partitioned)
        return cls(len(ids), alphabet.astype("<u4"), words)

    @staticmethod
    def shape(size: int, num_symbols: int) -> tuple[int, int]:
        """Return the number of planes and the number of 64-bit words per plane."""
        return (
            max(num_symbols - 1, 1).bit_length(),
            (size // _BLOCK_BITS + 1) * _BLOCK_WORDS,
        )

    @cached_property
    def planes(self) -> list[BitPlane]:
        return [BitPlane(plane, self.size) for plane in self.words]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``, using one rank query per plane."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            symbols = 2 * symbols + bits
            positions = plane.descend(positions, bits)
        return self.alphabet[symbols]

    def rank(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token_id`` before each position."""
        if not (path := self._path(token_id)):
            return np.zeros(len(positions), np.int64)
        positions = np.append(positions, 0)
        for plane, bit in path:
            positions = plane.descend(positions, bit)
        return positions[:-1] - positions[-1]

    def select(self, token_id: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``token_id`` with the given zero-based ``ranks``."""
        path = self._path(token_id)
        start = np.zeros(1, np.int64)
        for plane, bit in path:
            start = plane.descend(start, bit)
        positions = start + ranks
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def count(self, token_id: int) -> int:
        return int(self.rank(token_id, np.array([self.size]))[0])

    def decode(self) -> np.ndarray:
        """Decode the full sequence by undoing each plane's partitioning in reverse order, without rank queries."""
        symbols = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(self.words[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.size, bitorder="little"
            ).view(bool)
            symbols[self.size - np.count_nonzero(bits) :] |= 1 << shift
            merged, cursor = np.empty_like(symbols), 0
            for mask in (~bits, bits):
                for start in range(0, self.size, _STRIDE):
                    positions = np.flatnonzero(mask[start : start + _STRIDE])
                    merged[start : start + _STRIDE][positions] = symbols[
                        cursor : cursor + len(positions)
                    ]
                    cursor += len(positions)
            symbols = merged
        return self.alphabet[symbols]

    def _path(self, token_id: int) -> list[tuple[BitPlane, int]]:
        """Return the ``(plane, bit)`` pairs that encode ``token_id``, or an empty list if it does not occur."""
        symbols = np.flatnonzero(self.alphabet == token_id).tolist()
        shifts = range(len(self.planes))[::-1]
        return [
            (plane, symbol >> shift & 1)
            for symbol in symbols
            for plane, shift in zip(self.planes, shifts)
        ]


@dataclass(frozen=True)
class ShardFile:
    """Tokenized documents in one wavelet matrix. Document ``doc_ids[i]`` spans ``offsets[i]`` to ``offsets[i + 1]``.

    The file consists of a header (magic bytes and the token, symbol and document counts) and one checksummed
    Zstandard frame. The frame contains, in little-endian order: the planes, the offsets, the document ids, the
    alphabet, and a null mask with one byte per document (1 if its id is null). Rank directories are rebuilt on read.
    """

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    MAGIC = b"SPINWM01"
    HEADER = struct.Struct("<8sQQQ")

    def to_bytes(self) -> bytes:
        sections = (
            self.tokens.words,
            self.offsets.astype("<i8"),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.tokens.alphabet,
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        )
        header = self.HEADER.pack(
            self.MAGIC, self.tokens.size, len(self.tokens.alphabet), len(self.doc_ids)
        )
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        return header + compressor.compress(
            b"".join(section.tobytes() for section in sections)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> ShardFile:
        if not content.startswith(cls.MAGIC):
            raise ValueError("not a token shard")
        _, size, num_symbols, num_docs = cls.HEADER.unpack_from(content)
        num_planes, num_words = WaveletMatrix.shape(size, num_symbols)
        body = np.frombuffer(zstandard.decompress(content[cls.HEADER.size :]), np.uint8)
        section_ends = np.cumsum(
            [
                8 * num_planes * num_words,
                8 * (num_docs + 1),
                8 * num_docs,
                4 * num_symbols,
            ]
        )
        bits, offsets, doc_ids, alphabet, is_null = np.split(body, section_ends)
        tokens = WaveletMatrix(
            size, alphabet.view("<u4"), bits.view("<u8").reshape(num_planes, num_words)
        )
        return cls(
            pa.array(doc_ids.view("<i8"), mask=is_null.view(bool)),
            offsets.view("<i8"),
            tokens,
        )
