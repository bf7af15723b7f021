"""MinHash signatures, LSH banding and sequential Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass

import numpy as np

from rollbook.llm.texts import hash_shingles, hash_words

# Signatures store 16 bits of each minimum hash. Collisions only produce extra candidate pairs.
SIGNATURE_TYPE = np.dtype(np.uint16)

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and recall settings for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity between two shingle sets, as a percentage.
    min_percent: int = 80
    # False-negative rate for a pair exactly at the threshold. It is far lower for closer pairs.
    miss_probability: float = 1e-5
    hashes: int = 160
    hashes_per_batch: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.hashes, self.hashes_per_batch) < 1:
            raise ValueError("the numbers of words and hashes must be positive")
        if not (0 < self.min_percent <= 100 and 0 < self.miss_probability < 1):
            raise ValueError("need 0 < min_percent <= 100 and 0 < miss_probability < 1")


class MinHasher:
    """Computes MinHash signatures and checks candidate pairs for similarity.

    The allowed miss probability is split evenly between banding and pruning.
    """

    def __init__(self, similarity: SimilaritySettings):
        self._similarity = similarity
        threshold = similarity.min_percent / 100
        miss_probability = similarity.miss_probability / 2
        self.bands, self.band_hashes = _choose_band_params(
            threshold, miss_probability, similarity.hashes
        )
        batch_starts = range(0, similarity.hashes, similarity.hashes_per_batch)
        # In each batch, the probability of pruning a pair at the threshold is at most
        # 1 / (1 - threshold) times the posterior cutoff.
        min_posterior = miss_probability * (1 - threshold) / len(batch_starts)
        self._batches = [
            (slice(start, end), _min_required_matches(end, threshold, min_posterior))
            for start, end in zip(batch_starts, [*batch_starts[1:], similarity.hashes])
        ]
        rng = np.random.default_rng(similarity.seed)
        self._factors = (
            rng.integers(1 << 32, size=(similarity.hashes, 1), dtype=np.uint32) | 1
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the text's full shingle set as sorted 64-bit hashes."""
        return hash_shingles(hash_words(text), self._similarity.shingle_words)

    def sketch(self, text: bytes) -> tuple[int, bytes]:
        """Return the text's distinct shingle count and MinHash signature."""
        shingles = self.shingles(text)
        # Multiplying by an odd number permutes the odd 32-bit integers.
        odd_hashes = shingles.astype(np.uint32) | 1
        min_hashes = np.full(len(self._factors), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            permuted = self._factors * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return len(shingles), (min_hashes >> 1).astype(SIGNATURE_TYPE).tobytes()

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter the candidate pairs from ``band`` to those that need exact verification.

        ``left`` and ``right`` are row indices into ``signatures``. Hashes are compared in batches,
        and a pair is pruned as soon as it is unlikely to reach the threshold (Satuluri and
        Parthasarathy, "BayesLSH", 2012). Pairs that also match in an earlier band are skipped,
        since that band handles them.
        """
        matches = np.zeros(len(left), np.int32)
        for hash_slice, min_matches in self._batches:
            batch = signatures[:, hash_slice]
            matches += (batch[left] == batch[right]).sum(axis=1, dtype=np.int32)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
            if not len(left):
                return left, right
        earlier_bands = signatures[:, : band * self.band_hashes]
        is_match = (earlier_bands[left] == earlier_bands[right]).reshape(
            len(left), band, self.band_hashes
        )
        is_new = ~is_match.all(axis=2).any(axis=1)
        return left[is_new], right[is_new]

    def are_similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_shared = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * n_shared >= self._similarity.min_percent * (
            len(a) + len(b) - n_shared
        )


def _choose_band_params(
    threshold: float, miss_probability: float, n_hashes: int
) -> tuple[int, int]:
    """Return an LSH band count and band size that satisfy ``miss_probability`` at ``threshold``.

    Prefers the largest band size, then the fewest bands.
    """
    for band_size in range(n_hashes, 0, -1):
        for n_bands in range(1, n_hashes // band_size + 1):
            if (1 - threshold**band_size) ** n_bands <= miss_probability:
                return n_bands, band_size
    raise ValueError(
        f"{n_hashes} hashes are too few for this threshold and miss probability"
    )


def _min_required_matches(
    n_compared: int, threshold: float, min_posterior: float
) -> int:
    """Return the fewest matches for which ``P(similarity >= threshold) >= min_posterior``.

    Under a uniform prior the posterior is a beta distribution, whose tail is a binomial sum.
    """
    trials, posterior = n_compared + 1, 0.0
    for matches in range(n_compared):
        probability = threshold**matches * (1 - threshold) ** (trials - matches)
        posterior += math.comb(trials, matches) * probability
        if posterior >= min_posterior:
            return matches
    return n_compared
