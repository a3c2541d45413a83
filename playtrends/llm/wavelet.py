"""The wavelet matrix of Claude, Navarro and Ordóñez (2015), over one shard of token ids."""

from __future__ import annotations

import functools

import numpy as np

from playtrends.llm.arrays import sizes_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Sequences are processed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


def _popcount_low_bits(words: np.ndarray, num_bits: np.ndarray) -> np.ndarray:
    """Count the set bits among the lowest ``num_bits`` (0 to 64) of each word."""
    return np.bitwise_count(words << (64 - num_bits).astype(np.uint64)).astype(np.int64)


class BitPlane:
    """A bit vector supporting rank and select, using a cumulative popcount per 512-bit block."""

    def __init__(self, words: np.ndarray):
        self._blocks = words.reshape(-1, _BLOCK_WORDS)
        self._ones = sizes_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        words = self._blocks.ravel()[positions // 64]
        return (words >> (positions % 64).astype(np.uint64) & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_index, bit_offset = np.divmod(positions, _BLOCK_BITS)
        num_bits = np.clip(bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        return self._ones[block_index] + _popcount_low_bits(
            self._blocks[block_index], num_bits
        ).sum(axis=1)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each zero-based rank."""
        block_ranks = (
            self._ones if bit else _BLOCK_BITS * np.arange(len(self._ones)) - self._ones
        )
        block_index = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block_index] if bit else ~self._blocks[block_index]
        popcounts = np.bitwise_count(words).astype(np.int64)
        remaining = ranks - block_ranks[block_index]
        skip_mask = popcounts.cumsum(axis=1) <= remaining[:, None]
        word_index = skip_mask.sum(axis=1)
        remaining = remaining - (popcounts * skip_mask).sum(axis=1)
        word = words[np.arange(len(words)), word_index]
        bit_offset = np.zeros_like(remaining)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offset += step * (
                _popcount_low_bits(word, bit_offset + step) <= remaining
            )
        return block_index * _BLOCK_BITS + word_index * 64 + bit_offset


class WaveletMatrix:
    """A sequence of ids, stored as one bit plane per bit position.

    The first plane holds each id's most significant bit. Each subsequent plane holds the next bit,
    after a stable sort of the ids by the previous bit. Rank traverses the planes top-down and
    select bottom-up, so the planes serve as both the sequence and its index.
    """

    def __init__(self, words: np.ndarray, length: int):
        self.words = words
        self.length = length
        self._zeros = length - np.bitwise_count(words).sum(axis=1, dtype=np.int64)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a matrix from unsigned ids, with one plane per bit of the largest id."""
        num_levels = max(1, int(ids.max(initial=0)).bit_length())
        planes = np.zeros(
            (num_levels, (len(ids) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8), np.uint8
        )
        for plane, shift in zip(planes, reversed(range(num_levels))):
            zero_chunks, one_chunks = [ids[:0]], []
            for start in range(0, len(ids), _CHUNK_SIZE):
                chunk = ids[start : start + _CHUNK_SIZE]
                bits = chunk & (1 << shift) != 0
                packed_bits = np.packbits(bits, bitorder="little")
                plane[start // 8 : start // 8 + len(packed_bits)] = packed_bits
                zero_chunks.append(chunk.compress(~bits))
                one_chunks.append(chunk.compress(bits))
            ids = np.concatenate(zero_chunks + one_chunks)
        return cls(planes.view("<u8"), len(ids))

    def decode(self) -> np.ndarray:
        """Reconstruct the id sequence by inverting the sorts from the last plane to the first."""
        ids = np.zeros(self.length, np.uint16 if len(self.words) <= 16 else np.uint32)
        buffer = np.empty_like(ids)
        for shift, (words, zero_count) in enumerate(
            zip(self.words[::-1], self._zeros[::-1])
        ):
            plane = np.unpackbits(
                words.view(np.uint8), count=self.length, bitorder="little"
            )
            zero_ids = ids[:zero_count]
            one_ids = ids[zero_count:]
            one_ids |= 1 << shift
            for start in range(0, self.length, _CHUNK_SIZE):
                bits = plane[start : start + _CHUNK_SIZE].view(bool)
                output = buffer[start:]
                zero_indices = np.flatnonzero(~bits)
                one_indices = np.flatnonzero(bits)
                output[zero_indices], output[one_indices] = (
                    zero_ids[: len(zero_indices)],
                    one_ids[: len(one_indices)],
                )
                zero_ids = zero_ids[len(zero_indices) :]
                one_ids = one_ids[len(one_indices) :]
            ids, buffer = buffer, ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane, zero_count in zip(self._planes, self._zeros):
            bits = plane.bits(positions)
            ranks = plane.rank(positions)
            ids = 2 * ids + bits
            positions = np.where(bits, zero_count + ranks, positions - ranks)
        return ids

    def count(self, token: int) -> int:
        """Return the number of occurrences of ``token``."""
        return len(self._last_run(token))

    def locate(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        token_range = self._last_run(token)
        position_chunks = [np.zeros(0, np.int64)]
        for start in token_range[::_CHUNK_SIZE]:
            positions = np.arange(start, min(start + _CHUNK_SIZE, token_range.stop))
            for shift, (plane, zero_count) in enumerate(
                zip(self._planes[::-1], self._zeros[::-1])
            ):
                bit = token >> shift & 1
                positions = plane.select(bit, positions - bit * zero_count)
            position_chunks.append(positions)
        return np.concatenate(position_chunks)

    @functools.cached_property
    def _planes(self) -> list[BitPlane]:
        return [BitPlane(words) for words in self.words]

    def _last_run(self, token: int) -> range:
        """Return the contiguous index range that ``token`` occupies after the final sort."""
        num_levels = len(self.words)
        if not 0 <= token < 1 << num_levels:
            return range(0)
        bounds = np.array([0, self.length])
        for plane, zero_count, shift in zip(
            self._planes, self._zeros, reversed(range(num_levels))
        ):
            ranks = plane.rank(bounds)
            bounds = zero_count + ranks if token >> shift & 1 else bounds - ranks
        return range(*bounds)
