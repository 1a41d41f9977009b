"""Circulant MinHash (Li and Li, "C-MinHash", 2021) over sets of word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from rulepress.llm.batches import to_list_array, run_starts, rebatch_by_size
from rulepress.llm.words import Words

_SLOT_BITS = 20
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class CirculantMinHash:
    """Shingling, similarity threshold and LSH banding for near-duplicate detection.

    Two sets are near-duplicates if their Jaccard similarity, as a percentage, is at least
    ``percent``. Signatures have enough bands of ``band_rows`` values that such a pair shares no
    band with probability below ``miss_rate``: by default 51 bands, or 255 values.
    """

    shingle_words: int = 5
    percent: int = 75
    band_rows: int = 5
    miss_rate: float = 1e-6
    seed: int = 1

    @property
    def n_bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.band_rows
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return a text's unhashed shingle set. A text shorter than a shingle is one shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def are_near(self, left: set, right: set) -> bool:
        n_shared = len(left & right)
        return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted, distinct 64-bit hashes."""
        words = Words(texts, fold=True)
        sizes = np.clip(words.counts, 1, self.shingle_words)
        hashes = words.rolling_hashes(np.repeat(sizes, words.counts))
        spans = zip(words.bounds[:-1], words.bounds[1:] - sizes + 1)
        sorted_hashes = (np.sort(hashes[start:end]) for start, end in spans)
        return [shingles[run_starts(shingles)] for shingles in sorted_hashes]

    def permutations(self) -> np.ndarray:
        """Generate the two permutations of the shingle hash slots (8 MB in total)."""
        rng = np.random.default_rng(self.seed)
        return np.stack(
            [rng.permutation(1 << _SLOT_BITS).astype(np.int32) for _ in range(2)]
        )

    def signatures(
        self, shingle_sets: list[np.ndarray], permutations: np.ndarray
    ) -> np.ndarray:
        """Compute each set's signature: the minimum ``second[first[slot] - k]`` per shift ``k``.

        A slot's values for all shifts are contiguous in memory, so a single read covers the whole
        signature.
        """
        first, second = permutations
        n_shifts = self.n_bands * self.band_rows
        shifted = sliding_window_view(
            np.concatenate([second[-n_shifts:], second]), n_shifts
        )
        min_hashes = np.full((len(shingle_sets), n_shifts), len(second), np.int32)
        for row, shingles in zip(min_hashes, shingle_sets):
            slots = first[shingles >> (64 - _SLOT_BITS)]
            for start in range(0, len(slots), _SHINGLES_PER_BATCH):
                np.minimum(
                    row,
                    shifted[slots[start : start + _SHINGLES_PER_BATCH]].min(axis=0),
                    out=row,
                )
        return min_hashes[:, ::-1]

    def sketch(
        self, batches: Iterable[pa.RecordBatch], permutations: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with shingle set ``size``, 128-bit ``fingerprint`` and LSH ``buckets``."""
        shape = (self.n_bands, self.band_rows)
        weights = np.random.default_rng(self.seed).integers(
            1 << 64, size=shape, dtype=np.uint64
        )
        for batch in rebatch_by_size(batches):
            shingle_sets = self.hashed_sets(batch["text"])
            bands = (
                self.signatures(shingle_sets, permutations)
                .astype(np.uint64)
                .reshape(-1, *shape)
            )
            buckets = ((bands + 1) * weights).sum(axis=2).view(np.int64)
            columns = {
                "size": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "buckets": to_list_array(
                    buckets.ravel(), np.arange(len(shingle_sets) + 1) * self.n_bands
                ),
            }
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                dict(zip(passthrough.column_names, passthrough.columns)) | columns
            )
