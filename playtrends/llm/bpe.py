"""Byte-level BPE implemented in SQL, which each task runs on its partition in an in-process DuckDB.

Vocabularies use the ``tiktoken`` rank file format, and ids match that library's without special
tokens. A ``token_ids`` column stores them packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from playtrends.llm.arrays import (
    iter_bounded_batches,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
)
from playtrends.llm.frames import select_id_and_text
from playtrends.llm.words import WordCache
from playtrends.tasks import Batches, map_batches

# Pre-tokenization pattern for GPT-2-style vocabularies. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row holds a token spanning bytes [head, tail) of its word, and the id of the next token.
# Merging a pair drops the left row, turns the right row into the merged token, and updates the
# preceding row's next-token id. Rank, head and tail are packed into one integer so that min()
# selects the leftmost lowest-rank pair. A word with no mergeable pair is marked settled and exits
# the recursion.
CONTRACT_PAIRS = """
WITH RECURSIVE tokens (word, head, tail, token, following, settled) AS (
    SELECT word, place, place + 1, token, following, false FROM word_bytes
    UNION ALL
    SELECT t.word,
           CASE WHEN t.head = best.tail THEN best.head ELSE t.head END,
           t.tail,
           CASE WHEN t.head = best.tail THEN best.rank ELSE t.token END,
           CASE WHEN t.tail = best.head THEN best.rank ELSE t.following END,
           best.word IS NULL
    FROM tokens t
    LEFT JOIN (
        SELECT word, (pair >> 32)::INT AS rank, (pair >> 16 & 65535)::INT AS head,
               (pair & 65535)::INT AS tail
        FROM (
            SELECT word, min((rank::BIGINT << 32) + (head << 16) + tail) AS pair
            FROM tokens JOIN merges USING (token, following)
            WHERE NOT settled
            GROUP BY word
        )
    ) best ON t.word = best.word
    WHERE NOT t.settled AND t.head IS DISTINCT FROM best.head
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, head
"""

# Tokens may contain partial UTF-8 characters, so they are concatenated as hex strings.
JOIN_TOKENS = """
SELECT doc, unhex(string_agg(digits, '' ORDER BY place)) AS content
FROM doc_tokens JOIN vocabulary USING (token)
GROUP BY doc
ORDER BY doc
"""

_ID = np.dtype("<u4")
_DECODED_AT_ONCE = 1 << 18
# The recursive CTE copies a word on every merge, so its cost is quadratic in word length.
_LONGEST_SQL_WORD = 256


class Codec:
    """BPE encoder and decoder backed by a task-local database of vocabulary and merge tables."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = ranks = {
            base64.b64decode(token): int(rank) for token, rank in lines
        }
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._known = (
            np.bincount(list(ranks.values()), minlength=max(ranks.values()) + 2) > 0
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cache = WordCache(self._encode_strings)
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})

        # Two tokens can merge if their concatenation is a token, whose id is also the merge rank.
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
        self._db.from_arrow(pa.table(columns, ["token", "following", "rank"])).create(
            "merges"
        )
        columns = [
            pa.array(ranks.values(), pa.uint32()),
            pa.array(map(bytes.hex, ranks)),
        ]
        self._db.from_arrow(pa.table(columns, ["token", "digits"])).create("vocabulary")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return self._cache.encode(texts)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to bytes."""
        ids, offsets = unpack_binary(token_ids, _ID)
        chunks = [np.zeros(0, np.uint8)]
        sizes = np.zeros(len(token_ids), np.int64)
        for start in range(0, len(ids), _DECODED_AT_ONCE):
            tokens = ids[start : start + _DECODED_AT_ONCE]
            if not (in_vocab := self._known.take(tokens, mode="clip")).all():
                raise ValueError(
                    f"Token id {tokens[in_vocab.argmin()]} is not in the vocabulary"
                )
            positions = np.arange(start, start + len(tokens), dtype=np.int32)
            columns = {
                "doc": offsets.searchsorted(positions, "right") - 1,
                "place": positions,
            }
            result = self._query(JOIN_TOKENS, "doc_tokens", columns | {"token": tokens})
            chunk, chunk_offsets = unpack_binary(result["content"].combine_chunks())
            sizes[result["doc"].to_numpy()] += np.diff(chunk_offsets)
            chunks.append(chunk)
        return pack_binary(np.concatenate(chunks), sizes_to_offsets(sizes))

    def _query(self, sql: str, name: str, columns: dict[str, np.ndarray]) -> pa.Table:
        self._db.register(name, pa.table(columns))
        return self._db.sql(sql).to_arrow_table()

    def _encode_strings(self, strings: list[str]) -> pa.Array:
        matches = [self._split(string) for string in strings]
        words = pa.array(
            itertools.chain.from_iterable(matches), pa.binary()
        ).dictionary_encode()
        ids, offsets = unpack_binary(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return pack_binary(
            ids, offsets[sizes_to_offsets(np.fromiter(map(len, matches), np.int64))]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        direct_ids = [
            self._encode_directly(word) for word in words.to_numpy(zero_copy_only=False)
        ]
        direct_ids = pa.array(direct_ids, pa.binary())
        data, offsets = unpack_binary(words.filter(direct_ids.is_null()))
        tokens = self._byte_ids[data]
        word_indices = np.arange(len(offsets), dtype=np.int32)
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        byte_to_word = np.repeat(word_indices[:-1], np.diff(offsets))
        positions = np.arange(len(data), dtype=np.int32) - offsets[byte_to_word]
        columns = {
            "word": byte_to_word,
            "place": positions,
            "token": tokens,
            "following": next_tokens,
        }
        result = self._query(CONTRACT_PAIRS, "word_bytes", columns)
        token_offsets = np.searchsorted(result["word"].to_numpy(), word_indices)
        merged_ids = pack_binary(result["token"].to_numpy().astype(_ID), token_offsets)
        return pc.replace_with_mask(direct_ids, direct_ids.is_null(), merged_ids)

    def _encode_directly(self, word: bytes) -> bytes | None:
        """Return packed ids if the word is a single token or too long for SQL, else ``None``."""
        if word in self._ranks:
            return self._ranks[word].to_bytes(_ID.itemsize, "little")
        if len(word) > _LONGEST_SQL_WORD:
            return np.array(_merge_pairs_with_heap(word, self._ranks), _ID).tobytes()
        return None


def encode(docs: DataFrame, rank_path: str) -> DataFrame:
    """Tokenize each ``text`` without truncation, returning ``doc_id`` and ``token_ids``.

    Every input row produces one output row, regardless of its id or of duplicates. Null or empty
    text yields no token ids. Other columns are ignored. Words over 256 bytes use an equivalent
    heap-based merge, which avoids quadratic runtime on very long words.
    """

    def encode_batch(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        return [codec.encode(texts)]

    return _apply_codec(
        select_id_and_text(docs), rank_path, encode_batch, ["token_ids"]
    )


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes.

    Null or empty ids decode to empty bytes. An out-of-vocabulary id fails the job.
    """

    def decode_batch(codec: Codec, token_ids: pa.Array) -> list[pa.Array]:
        return [codec.decode(token_ids)]

    rows = encoded.select(encoded["doc_id"].cast("long"), "token_ids")
    return _apply_codec(rows, rank_path, decode_batch, ["decoded"])


def encode_and_decode(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode and decode in a single pass, returning ``doc_id``, ``token_ids`` and ``decoded``."""

    def round_trip_batch(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        token_ids = codec.encode(texts)
        return [token_ids, codec.decode(token_ids)]

    return _apply_codec(
        select_id_and_text(docs), rank_path, round_trip_batch, ["token_ids", "decoded"]
    )


@functools.lru_cache(maxsize=1)
def _load_codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def _apply_codec(
    rows: DataFrame,
    rank_path: str,
    transform: Callable[[Codec, pa.Array], list],
    names: list[str],
) -> DataFrame:
    """Replace the column after ``doc_id`` with the binary columns ``transform`` derives from it."""
    rank_file = rows.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())

    def process_batches(batches: Batches) -> Batches:
        for batch in iter_bounded_batches(batches, 1, WordCache.SLICE_BYTES):
            doc_ids, values = batch.columns
            results = transform(_load_codec(rank_file.value), values)
            yield pa.record_batch([doc_ids, *results], names=["doc_id", *names])

    schema = ", ".join(["doc_id long", *(f"{name} binary" for name in names)])
    return map_batches(rows, process_batches, schema)


def _merge_pairs_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the leftmost lowest-rank pair until no merges remain, in ``O(n log n)`` time."""
    size = len(word)
    # Linked list of tokens indexed by start offset: ends holds each token's end offset (0 once
    # merged away), and prev_starts holds the previous token's start offset.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = []

    def push_candidate(start: int) -> None:
        if start >= 0 and ends[start] < size:
            end = ends[ends[start]]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if 0 < middle < size and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
