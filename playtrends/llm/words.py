"""Tokenize each distinct word once, and encode texts by concatenating the cached token ids."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from playtrends.llm.arrays import (
    iter_bounded_slices,
    decode_utf8,
    pack_binary,
    unpack_binary,
)

_NEW_WORD_BYTES = 192 << 10
_CACHE_BYTES = 24 << 20


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which UTF-8 texts can be split without changing their tokens.

    Splits at text boundaries, at a space or newline after non-whitespace, and at a period, comma
    or exclamation mark after a Latin letter. Ambiguous positions are not split.
    """
    candidates = np.flatnonzero(data <= ord("."))
    current, prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in range(4)
    )
    # In UTF-8, all non-ASCII whitespace has a lead byte of C2, or E1 to E3.
    after_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    # All characters with lead byte C3 are letters, except the multiplication and division signs.
    prev_lower = prev1 | 0x20
    after_letter = ((prev_lower >= 0x61) & (prev_lower <= 0x7A)) | (
        (prev2 == 0xC3) & (prev_lower != 0xB7)
    )
    is_whitespace = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (
        (current == ord(".")) | (current == ord(",")) | (current == ord("!"))
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (is_whitespace & ~after_space) | (
        is_punctuation & after_letter
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """A per-word cache around ``encode``, a function that maps strings to packed token ids.

    The cache size is bounded, and its contents affect only performance, not results.
    """

    SLICE_BYTES = 8 << 20

    def __init__(self, encode: Callable[[list[str]], pa.Array]):
        self._encode = encode
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Nulls count as empty."""
        encoded_chunks = [
            self._encode_slice(chunk)
            for chunk in iter_bounded_slices(texts, self.SLICE_BYTES)
        ]
        return pa.chunked_array(encoded_chunks, pa.binary()).combine_chunks()

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            midpoint = len(self._words) // 2
            self._words, self._ids = self._words[:midpoint], self._ids[:midpoint]
        data, text_offsets = unpack_binary(texts)
        boundaries = find_word_boundaries(data, text_offsets)
        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, pack_binary(data, boundaries)]
        ).dictionary_encode()
        uncached_chunks = iter_bounded_slices(
            dict_array.dictionary[num_cached:], _NEW_WORD_BYTES
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                *(self._encode(decode_utf8(words)) for words in uncached_chunks),
            ]
        )
        self._words, self._ids = dict_array.dictionary, ids
        token_bytes, word_offsets = unpack_binary(
            ids.take(dict_array.indices[num_cached:])
        )
        return pack_binary(
            token_bytes, word_offsets[np.searchsorted(boundaries, text_offsets)]
        )
