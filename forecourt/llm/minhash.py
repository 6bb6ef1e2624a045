"""Shingling, MinHash signatures and near-duplicate clustering within a bounded block of texts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.texts import (
    NOT_WHITE_SPACE,
    distinct,
    ngram_hashes,
    mix64,
    permutation_multipliers,
    split_words,
    word_hashes,
)

_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``percent``
    percent. The false negative rate is at most ``miss_rate`` at the threshold, and far lower for more similar pairs.
    Increasing ``coordinates`` (the signature length) produces more postings but fewer candidate pairs to verify.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Shingles need a word, the percentage must be 1 to 100 and the miss rate a probability"
            )
        if not 0 < self.coordinates <= 1000 or not self.min_collisions():
            raise ValueError(
                "There must be at most 1,000 coordinates, and enough to keep the miss rate"
            )

    def min_collisions(self) -> int:
        """Return the highest collision count that can be required of a candidate pair within ``miss_rate``."""
        num_hashes = self.coordinates
        collision_prob = self.percent / 100
        binomial_pmf = (
            comb(num_hashes, k)
            * collision_prob**k
            * (1 - collision_prob) ** (num_hashes - k)
            for k in range(num_hashes)
        )
        return sum(
            miss_prob <= self.miss_rate for miss_prob in accumulate(binomial_pmf)
        )


class MinHasher:
    """Compute shingles and MinHash signatures, and cluster small blocks of texts, using a `SimilarityConfig`."""

    def __init__(self, config: SimilarityConfig):
        self.similarity = config
        self.min_collisions = config.min_collisions()
        self._orders = permutation_multipliers(config.coordinates)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes.

        A text with at least one word but fewer than the shingle size forms a single shingle.
        """
        words = split_words(pc.ascii_lower(texts), NOT_WHITE_SPACE)
        hashes = word_hashes(words)
        shingle_size = self.similarity.shingle_words
        shingles = ngram_hashes(hashes, shingle_size)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= shingle_size:
                yield distinct(shingles[start : end - shingle_size + 1])
            else:
                yield ngram_hashes(hashes[start:end], max(end - start, 1))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature. Each key is a hash of both the coordinate and its minimum value."""
        min_hashes = np.full(len(self._orders), np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            min_hashes = np.minimum(
                min_hashes,
                (self._orders * shingles[start : start + _SHINGLES_PER_BATCH]).min(
                    axis=1
                ),
            )
        return mix64(min_hashes ^ self._orders[:, 0]).view(np.int64)

    def link(
        self, shingle_sets: Sequence[np.ndarray], probes: np.ndarray
    ) -> np.ndarray:
        """Return each set's connected component ID, using only matches that involve an index in ``probes``.

        Pairs already in the same component are skipped, so n near-duplicates take about n comparisons.
        """
        signatures = np.stack([self.signature(shingles) for shingles in shingle_sets])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        component_ids = np.arange(len(shingle_sets))
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        encoded_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
        in_probe = np.zeros(len(vocabulary), np.int32)
        unvisited = np.ones(len(shingle_sets), bool)
        for probe in probes:
            unvisited[probe] = False
            candidates = np.flatnonzero(
                unvisited & (component_ids != component_ids[probe])
            )
            candidates = candidates[
                (signatures[candidates] == signatures[probe]).sum(axis=1)
                >= self.min_collisions
            ]
            if not len(candidates):
                continue
            in_probe[encoded_sets[probe]] = 1
            overlap_flags = in_probe[
                np.concatenate(
                    [encoded_sets[candidate] for candidate in candidates.tolist()]
                )
            ]
            in_probe[encoded_sets[probe]] = 0
            intersection_sizes = np.add.reduceat(
                overlap_flags,
                np.cumsum(sizes[candidates]) - sizes[candidates],
                dtype=np.int64,
            )
            matches = candidates[
                100 * intersection_sizes
                >= self.similarity.percent
                * (sizes[probe] + sizes[candidates] - intersection_sizes)
            ]
            merge_mask = np.zeros(len(shingle_sets), bool)
            merge_mask[component_ids[matches]] = True
            component_ids[merge_mask[component_ids]] = component_ids[probe]
        return component_ids
