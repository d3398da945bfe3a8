"""Shingling, MinHash signatures, and the pairwise comparisons a task runs within one tile of an LSH bucket.

Candidates are pruned with BayesLSH-Lite: Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012).
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from keyfold.llm.fuse_filter import mix64

# Number of MinHash values compared between posterior checks.
_STEP = 32
# Number of shingles or pairs processed per batch.
_SHINGLE_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 2**16


class JaccardSimilarity:
    """Match sets of ``shingle_words``-word shingles whose Jaccard similarity is at least ``threshold``.

    Signatures have enough bands of ``band_values`` values that a pair at the threshold misses every band with
    probability below ``tolerance``. A candidate pair is pruned once its posterior probability of reaching the
    threshold also falls below ``tolerance``.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        tolerance: float = 1e-6,
        band_values: int = 5,
    ):
        if not 0 < threshold < 1 or not 0 < tolerance < 1:
            raise ValueError("The threshold and the tolerance must lie between 0 and 1")
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.shingle_words = shingle_words
        self.band_values = band_values
        self.bands = math.ceil(math.log(tolerance, 1 - threshold**band_values))
        num_hashes = self.bands * band_values
        # One odd multiplier per MinHash function, and one per position in a shingle or band.
        multipliers = (
            mix64(np.arange(1, 1 + num_hashes + shingle_words, dtype=np.uint64)) | 1
        )
        self._functions = multipliers[:num_hashes, None].astype(np.uint32)
        self._places = multipliers
        prefix_lengths = [*range(_STEP, num_hashes, _STEP), num_hashes]
        self.least_matches = {
            length: _min_matches(length, threshold, tolerance)
            for length in prefix_lengths
        }

    def shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A text with too few words yields a single shingle."""
        num_shingles = max(1, len(word_hashes) - self.shingle_words + 1)
        sums = np.zeros(num_shingles, np.uint64)
        for position in range(min(len(word_hashes), self.shingle_words)):
            sums += (
                word_hashes[position : position + num_shingles] * self._places[position]
            )
        hashes = np.sort(mix64(sums))
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a shingle set, keeping 16 bits of each value."""
        hashes = (shingles | 1).astype(np.uint32)
        starts = range(0, len(hashes), _SHINGLE_BATCH_SIZE)
        minima = np.min(
            [
                (self._functions * hashes[i : i + _SHINGLE_BATCH_SIZE]).min(axis=1)
                for i in starts
            ],
            axis=0,
        )
        return (minima >> 1).astype("<u2")

    def first_met_in(
        self, band: int, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (left, right) row pairs whose signatures first collide in ``band``."""
        band_matches = self._agreements(band + 1, signatures, left, right)
        return band_matches[band] & ~band_matches[:band].any(axis=0)

    def ever_met(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (left, right) row pairs whose signatures collide in any band."""
        return self._agreements(self.bands, signatures, left, right).any(axis=0)

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the row pairs that may reach the threshold, comparing their MinHash values incrementally."""
        results = [pairs[:0]]
        for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
            candidates = pairs[start : start + _PAIR_BATCH_SIZE]
            matches = np.zeros(len(candidates), np.int64)
            offset = 0
            for end, min_matches in self.least_matches.items():
                values = signatures[:, offset:end]
                matches += np.count_nonzero(
                    values[candidates[:, 0]] == values[candidates[:, 1]], axis=1
                )
                candidates = candidates[matches >= min_matches]
                matches = matches[matches >= min_matches]
                offset = end
            results.append(candidates)
        return np.concatenate(results)

    def verify(self, shingle_sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
        """Return the pairs whose exact Jaccard similarity is at least the threshold."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _intersection_sizes(shingle_sets, sizes)[
            pairs[:, 0], pairs[:, 1]
        ]
        unions = sizes[pairs].sum(axis=1) - intersections
        return pairs[
            intersections * self.threshold.denominator
            >= unions * self.threshold.numerator
        ]

    def _agreements(
        self,
        num_bands: int,
        signatures: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a (band, left, right) mask of signature collisions in the first ``num_bands`` bands."""
        values = signatures[:, : num_bands * self.band_values].reshape(
            len(signatures), num_bands, self.band_values
        )
        band_keys = (values * self._places[: self.band_values]).sum(axis=2).T
        return band_keys[:, left, None] == band_keys[:, None, right]


def posterior_tail_probability(
    threshold: float, matches: int, num_compared: int
) -> float:
    """Return P(similarity >= threshold) given ``matches`` out of ``num_compared`` values, under a uniform prior.

    The posterior is a beta distribution, whose tail equals this sum of binomial terms.
    """
    trials = num_compared + 1
    log_p = math.log(threshold)
    log_q = math.log1p(-threshold)
    return sum(
        math.exp(math.log(math.comb(trials, n)) + n * log_p + (trials - n) * log_q)
        for n in range(matches + 1)
    )


def connected_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[edges[:, 0]] != roots[edges[:, 1]]).any():
        edge_roots = roots[edges]
        np.minimum.at(roots, edge_roots.max(axis=1), edge_roots.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _min_matches(length: int, threshold: float, tolerance: float) -> int:
    return next(
        (
            n
            for n in range(length)
            if posterior_tail_probability(threshold, n, length) >= tolerance
        ),
        length,
    )


def _intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using blockwise incidence matrix products."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
    is_first = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    is_first = is_first[is_shared]
    # Group shingles by the first set that contains them, so each column block of the matrix involves few sets.
    order = np.argsort(set_ids[is_first][np.cumsum(is_first) - 1], kind="stable")
    set_ids = set_ids[order]
    column_ids = np.cumsum(is_first[order]) - 1
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    boundaries = np.flatnonzero(np.diff(column_ids // _SHINGLE_BATCH_SIZE)) + 1
    for block_set_ids, block_column_ids in zip(
        np.split(set_ids, boundaries), np.split(column_ids, boundaries)
    ):
        unique_set_ids = np.flatnonzero(np.bincount(block_set_ids))
        block = np.zeros((len(unique_set_ids), _SHINGLE_BATCH_SIZE), np.float32)
        block[
            np.searchsorted(unique_set_ids, block_set_ids),
            block_column_ids % _SHINGLE_BATCH_SIZE,
        ] = 1
        intersections[np.ix_(unique_set_ids, unique_set_ids)] += (
            block @ block.T
        ).astype(np.int64)
    return intersections
