"""Tokenize text using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import SparkSession

from playtrends.llm.arrays import (
    iter_bounded_slices,
    decode_utf8,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
)
from playtrends.llm.words import WordCache

# Covers every type of boundary at which the word cache splits text.
_PROBE_TEXT = "It's one, two. Three!\nFour.\n\n  café,au lait \n of the web.com... 1 000 (x) ;\n}\n"
_WHOLE_TEXT_BYTES = 256 << 10


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Tokenizer:
    """Encodes whole documents in Spark tasks, appending ``end_id`` but no other special tokens.

    By default, special token strings in the text are parsed as special tokens, as in the library.
    With ``parse_special=False`` they are encoded as plain text, so a document cannot inject an
    end-of-document token.

    The vocabulary is broadcast, so executors do not need the file.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, *, parse_special: bool = True
    ):
        definition = Path(path).read_text(encoding="utf-8")
        max_token_id = max(
            end_id, *tokenizers.Tokenizer.from_str(definition).get_vocab().values()
        )
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self.end_id = end_id
        self._parse_special = parse_special
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls count as empty."""
        encoder = _build_encoder(
            self._definition.value, self.dtype, self._parse_special
        )
        ids, offsets = unpack_binary(encoder(texts), self.dtype)
        return (
            np.insert(ids, offsets[1:], self.end_id),
            np.diff(offsets).astype(np.int64) + 1,
        )


@functools.lru_cache(maxsize=1)
def _build_encoder(
    definition: str, dtype: np.dtype, parse_special: bool
) -> Callable[[pa.Array], pa.Array]:
    """Build a cached per-word encoder, or a whole-text encoder if tokens span word boundaries."""
    # Disable parallelism because each Spark task has a single core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not parse_special

    def encode_batch(strings: list[str]) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        flat_ids = np.fromiter(itertools.chain.from_iterable(ids), dtype)
        return pack_binary(
            flat_ids, sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
        )

    def encode_by_text(texts: pa.Array) -> pa.Array:
        encoded_chunks = [
            encode_batch(decode_utf8(chunk))
            for chunk in iter_bounded_slices(texts, _WHOLE_TEXT_BYTES)
        ]
        return pa.chunked_array(encoded_chunks, pa.binary()).combine_chunks()

    encode_by_word = WordCache(encode_batch).encode
    probe = pa.array([_PROBE_TEXT])
    return (
        encode_by_word
        if encode_by_word(probe) == encode_by_text(probe)
        else encode_by_text
    )
