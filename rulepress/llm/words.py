"""Word tokenization for batches of texts, with 64-bit hashing of words and n-grams."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from rulepress.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    lengths_to_run_ids,
    ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
DOCUMENT_KEY_TYPE = "struct<id: long, text_hash: long>"

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MAX_ID = (1 << 63) - 1


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(r"\S+"), 0)


def document_key() -> Column:
    """Build the key that identifies and orders documents: id (nulls last), then text hash.

    Rows with the same id and text are treated as the same document.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    # Match the type of a staged key so that joins need no cast and preserve their partitioning.
    return struct(doc_id, xxhash64("text")).cast(DOCUMENT_KEY_TYPE)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective avalanche mix of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_1
    values ^= values >> 27
    values *= MIX_2
    values ^= values >> 31
    return values


class Words:
    """A tokenized batch of texts, with words indexed across the whole batch.

    Text ``i`` contains words ``bounds[i]:bounds[i + 1]``, and word ``j`` is
    ``data[starts[j]:ends[j]]``. ``separators`` must include a space. ``fold`` lowercases A-Z.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold: bool = False
    ):
        data, offsets = get_bytes_and_offsets(texts)
        text_slices = (data[start:end] for start, end in zip(offsets, offsets[1:]))
        # Pad the buffer so an 8-byte read from the start of any word stays in bounds.
        joined = b" ".join([b"", *text_slices, b" " * 8])
        self.data = joined.lower() if fold else joined
        self.text_starts = offsets + np.arange(1, len(offsets) + 1)

        word_byte_table = bytes(code not in separators for code in range(256))
        self._in_word = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def to_arrow(self) -> pa.BinaryArray:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._in_word]
        return to_binary_array(word_bytes, lengths_to_offsets(self.ends - self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """Hash of each word's length and full contents, computed in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        first_chunks = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix_hash64(first_chunks + lengths.view(np.uint64) * GOLDEN)

        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra)
        offsets = 8 * ranges(np.ones_like(long_words), n_extra)
        remaining = lengths[word_idx] - offsets
        extra_chunks = (
            uint64_view[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        np.add.at(
            hashes, word_idx, mix_hash64(extra_chunks + offsets.view(np.uint64) * MIX_1)
        )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word window within a text."""
        n_windows = np.maximum(self.counts - size + 1, 0)
        return lengths_to_run_ids(n_windows), ranges(self.bounds[:-1], n_windows)

    def rolling_hashes(self, size: int | np.ndarray, base: int = GOLDEN) -> np.ndarray:
        """Compute a polynomial rolling hash of the ``size``-word window starting at each word.

        Each hash takes one prefix-sum subtraction, regardless of window size. Hashes are not valid
        for windows that extend past the end of their text.
        """
        n = len(self)
        powers = np.cumprod(np.full(n, base, np.uint64))
        inverse_powers = np.cumprod(np.full(n, pow(base, -1, 1 << 64), np.uint64))
        prefix_sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return mix_hash64(
            (prefix_sums.take(np.arange(n) + size, mode="clip") - prefix_sums[:-1])
            * inverse_powers
        )
