"""Shingle sets, their MinHash sketches, and the sequential Bayesian test of Satuluri and Parthasarathy (2012)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mapgrove.llm.arrays import changes, mix64
from mapgrove.llm.texts import TextBuffer

# Number of shingles hashed at a time, which bounds memory use regardless of text length.
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. They become a candidate pair if they match on any of ``bands`` bands of ``rows`` hashes; with
    the defaults, a pair at the threshold is missed about twice in a million. Candidates are then pruned by comparing up
    to ``batches`` batches of ``batch_size`` further hashes, with a false negative rate of about ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 5
    batches: int = 8
    batch_size: int = 48
    miss_probability: float = 1e-6

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles, after lowercasing ASCII letters.

        A text with fewer than ``shingle_words`` words has a single shingle, and a text without words has none.
        """
        words = TextBuffer.of(pc.ascii_lower(texts)).words()
        padded = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], self.shingle_words), 0
        )
        num_windows = len(padded) - self.shingle_words
        window_hashes = np.zeros(num_windows, dtype=np.uint64)
        for offset in range(self.shingle_words):
            window_hashes = mix64(window_hashes + padded[offset : offset + num_windows])
        for text_idx, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            first = start + text_idx * self.shingle_words
            num_words = end - start
            hashes = np.sort(
                window_hashes[
                    first : first
                    + max(num_words - self.shingle_words + 1, min(num_words, 1))
                ]
            )
            yield hashes[changes(hashes)]

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return the shingle set's LSH bucket key for each band."""
        seeds = self._seeds[: self.bands * self.rows]
        return (
            mix64(seeds + _min_hashes(shingles, seeds))
            .reshape(self.bands, self.rows)
            .sum(axis=1)
            .view(np.int64)
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the low 16 bits of the MinHash values used for pruning. Banding uses other seeds to avoid bias."""
        return _min_hashes(shingles, self._seeds[self.bands * self.rows :]).astype(
            np.uint16
        )

    def survivors(
        self, signatures: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that pass the sequential test against ``probe``. Both index ``signatures`` rows."""
        matches = np.zeros(len(candidates), dtype=np.int64)
        for batch_idx, min_matches in enumerate(self.needed_matches):
            if not len(candidates):
                break
            batch = slice(
                batch_idx * self.batch_size, (batch_idx + 1) * self.batch_size
            )
            matches += (signatures[candidates, batch] == signatures[probe, batch]).sum(
                axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def are_linked(
        self, shingles: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Check which candidates meet the exact Jaccard threshold against ``shingles``. All sets must be non-empty."""
        sizes = np.array([len(candidate) for candidate in candidate_sets])
        flattened = np.concatenate(candidate_sets)
        is_shared = (
            shingles.take(np.searchsorted(shingles, flattened), mode="clip")
            == flattened
        )
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(shingles) + sizes - intersection_sizes
        )

    @cached_property
    def needed_matches(self) -> list[int]:
        """Minimum cumulative matches required after each batch, with ``miss_probability`` split evenly across batches.

        With a uniform prior, m matches among n hashes give the similarity a Beta(m + 1, n - m + 1) posterior. Its mass
        above the threshold t is the probability of at most m successes in n + 1 trials with success probability t.
        """
        t, min_matches = self.percent / 100, []
        for n in range(
            self.batch_size, self.batches * self.batch_size + 1, self.batch_size
        ):
            posterior = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches.append(
                sum(mass < self.miss_probability / self.batches for mass in posterior)
            )
        return min_matches

    @cached_property
    def _seeds(self) -> np.ndarray:
        return mix64(
            np.arange(
                1,
                self.bands * self.rows + self.batches * self.batch_size + 1,
                dtype=np.uint64,
            )
        )


def _min_hashes(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the minimum under each seed's permutation. Shingles are already hashed, so an odd multiplier suffices."""
    multipliers = seeds.astype(np.uint32) | np.uint32(1)
    values = shingles.astype(np.uint32)[:, None]
    minima = np.full(len(multipliers), 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minima,
            (values[start : start + _SHINGLE_BATCH_SIZE] * multipliers).min(axis=0),
            out=minima,
        )
    return minima
