"""Encode batches of texts with Hugging Face Tokenizers or SentencePiece."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from spinlog.llm.kernels.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_string_array,
)

# Maps a batch of texts to their concatenated token ids and per-text offsets.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_CACHED_FRAGMENTS = 400_000
_FRAGMENTS_PER_STRING = 256
_STRINGS_PER_CALL = 32


@lru_cache(maxsize=2)
def load_encoder(library: str, model: bytes) -> Encoder:
    """Load an encoder that adds no special tokens and neither truncates nor pads. Cached per worker across tasks."""
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return _make_batched_encoder(
            lambda texts: processor.encode(texts, num_threads=1)
        )
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs one task per core.
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        FragmentEncoder(tokenizer)
        if _supports_fragment_encoding(json.loads(model))
        else _plain(tokenizer)
    )


class FragmentEncoder:
    """Produces the same ids as the wrapped tokenizer several times faster by encoding each distinct word only once.

    Byte-level BPE never merges across word boundaries, so a text's ids are the concatenation of its fragments' ids.
    Texts are split only at guaranteed boundaries: between a visible character and ASCII whitespace, and between an
    ASCII letter and punctuation. The most frequently used fragments are cached across batches.
    """

    def __init__(
        self, tokenizer: tokenizers.Tokenizer, capacity: int = MAX_CACHED_FRAGMENTS
    ):
        self._plain = _plain(tokenizer)
        self._capacity = capacity
        tokens = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        punctuation = set(string.punctuation) - set(added_token_chars)
        self._is_punctuation = bytes(chr(code) in punctuation for code in range(256))
        self._known = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._lengths = self._uses = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        cache_indices = self._learn(to_binary_array(data, fragment_offsets))
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        self._forget_rare()
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(fragment_offsets, offsets)],
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        prev_bytes, next_bytes = data[:-1], data[1:]
        is_space = (next_bytes == 0x20) | (next_bytes == 0x0A)
        is_letter = (prev_bytes | 0x20 >= ord("a")) & (prev_bytes | 0x20 <= ord("z"))
        is_punctuation = np.frombuffer(
            next_bytes.tobytes().translate(self._is_punctuation), bool
        )
        is_boundary[1:-1] = (is_space & (prev_bytes > 0x20)) | (
            is_letter & is_punctuation
        )
        # Never split after non-ASCII whitespace, whose UTF-8 lead byte is always C2, E1, E2 or E3.
        is_boundary[2:] &= prev_bytes != 0xC2
        is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        return is_boundary

    def _learn(self, fragments: pa.Array) -> np.ndarray:
        """Encode and cache any new fragments, and return the cache index of every fragment."""
        num_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, fragments]).dictionary_encode()
        data, offsets = flatten_bytes(dict_array.dictionary[num_cached:])
        # Concatenate new fragments wherever they meet at a safe boundary, which halves the tokenizer's run time.
        is_break = ~self._safe_cuts(data)[offsets]
        is_break[::_FRAGMENTS_PER_STRING] = True
        ids, _ = self._plain(to_string_array(data, offsets[is_break]))
        lengths = np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        cache_indices = dict_array.indices[num_cached:].to_numpy().astype(np.int64)
        use_counts = np.bincount(cache_indices, minlength=len(dict_array.dictionary))
        use_counts[:num_cached] += self._uses
        self._known, self._uses = dict_array.dictionary, use_counts
        self._ids, self._lengths = np.concatenate([self._ids, ids]), np.concatenate(
            [self._lengths, lengths]
        )
        return cache_indices

    def _forget_rare(self) -> None:
        if len(self._known) <= self._capacity and len(self._ids) <= 8 * self._capacity:
            return
        most_used = np.argsort(-self._uses, kind="stable")[: self._capacity * 2 // 3]
        retained = np.sort(
            most_used[np.cumsum(self._lengths[most_used]) <= 6 * self._capacity]
        )
        self._ids = self._ids[
            concat_ranges(
                lengths_to_offsets(self._lengths)[retained], self._lengths[retained]
            )
        ]
        self._known, self._lengths, self._uses = (
            self._known.take(retained),
            self._lengths[retained],
            self._uses[retained],
        )


def _supports_fragment_encoding(config: dict) -> bool:
    """Return whether this is a byte-level BPE with standard pre-tokenization and no options that span words."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and not (token["single_word"] or token["lstrip"] or token["rstrip"])
            for token in config.get("added_tokens", [])
        )
    )


def _plain(tokenizer: tokenizers.Tokenizer) -> Encoder:
    return _make_batched_encoder(
        lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
    )


def _make_batched_encoder(
    encode_batch: Callable[[list[str]], list[list[int]]],
) -> Encoder:
    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays, lengths = [np.zeros(0, np.uint32)], []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            batch_ids = encode_batch(
                [
                    text or ""
                    for text in texts[start : start + _STRINGS_PER_CALL].to_pylist()
                ]
            )
            id_arrays.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            lengths += map(len, batch_ids)
        return np.concatenate(id_arrays), lengths_to_offsets(
            np.array(lengths, np.int64)
        )

    return encode
