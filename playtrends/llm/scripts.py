"""Split text in any writing system into words and extract their scripts and character n-grams."""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from playtrends.llm.arrays import (
    decode_utf8,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
)

# Unicode blocks of the major scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x2FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script id 0 is for word separators, and 1 is for letters outside the ranges above.
SCRIPTS = len(SCRIPT_RANGES) + 2
NGRAM_LENGTHS = 4
FEATURE_BITS = 17

_COMBINING_MARK = 255
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@functools.cache
def _build_unicode_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to script id (or combining mark) and to lowercase."""
    lowercase_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    categories = "".join(
        unicodedata.category(chr(cp))[0] for cp in range(len(lowercase_table))
    )
    categories = np.frombuffer(categories.encode(), np.uint8)
    script_table = np.ones(len(lowercase_table), np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in ranges:
            script_table[first : last + 1] = script_id
    script_table[categories != ord("L")] = 0
    letters = np.flatnonzero(script_table)
    lowercase_table[letters] = [ord(chr(cp).lower()[0]) for cp in letters.tolist()]
    script_table[categories == ord("M")] = _COMBINING_MARK
    return script_table, lowercase_table


class Words:
    """The words in a batch of texts. A word is a run of same-script letters and combining marks.

    ``text_offsets`` delimits the words of each text. For each word, ``starts`` and ``ends`` are
    code point offsets within its text, and ``kinds`` is its index in the dictionary of distinct
    words. ``scripts`` holds the script id of each dictionary entry.
    """

    def __init__(self, texts: pa.Array):
        script_table, lowercase_table = _build_unicode_tables()
        strings = decode_utf8(texts)
        code_points = np.frombuffer(
            f" {' '.join(strings)} ".encode("utf-32-le"), np.uint32
        )
        script_ids = script_table[code_points]
        if (is_mark := script_ids == _COMBINING_MARK).any():
            script_ids = script_ids[
                np.maximum.accumulate(
                    np.arange(len(is_mark), dtype=np.int32) * ~is_mark
                )
            ]
        boundaries = np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1
        is_word = script_ids[boundaries[:-1]] != 0
        words = pack_binary(
            code_points, boundaries if len(boundaries) else np.zeros(1, int)
        ).filter(is_word)
        words = words.dictionary_encode()

        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]
        text_starts = sizes_to_offsets(np.fromiter(map(len, strings), np.int64) + 1) + 1
        self.text_offsets = np.searchsorted(starts, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(self.text_offsets))
        self.starts = starts - base_offsets
        self.ends = ends - base_offsets
        self.kinds = words.indices.to_numpy()

        vocab_chars, offsets = unpack_binary(words.dictionary, np.uint32)
        self.scripts = script_table[vocab_chars[offsets[:-1]]]
        # Pad each distinct word with a zero at both ends so that n-grams capture word boundaries.
        self._spelled = np.insert(
            lowercase_table[vocab_chars], np.repeat(offsets, 2)[1:-1], 0
        )
        self.widths = np.diff(offsets) + 2

    def features(self) -> Iterator[np.ndarray]:
        """For each n, yield the n-gram hash at every position of each padded distinct word.

        The value is 0 where the n-gram would extend past the padded word.
        """
        size = len(self._spelled)
        remaining = np.repeat(
            sizes_to_offsets(self.widths)[1:], self.widths
        ) - np.arange(size)
        padded = np.pad(self._spelled, (0, NGRAM_LENGTHS))
        hashes = np.ones(size, np.uint32)
        for offset in range(NGRAM_LENGTHS):
            hashes = (
                hashes ^ hashes >> 15 ^ padded[offset : offset + size]
            ) * _HASH_MULTIPLIER
            yield np.maximum(hashes >> 32 - FEATURE_BITS, 1).astype(np.intp) * (
                remaining > offset
            )
