"""Gap-weighted subsequence kernel for word similarity (Lodhi et al., 2002).

Each word is padded with boundary markers and represented by its three-character subsequences. A
subsequence's weight is multiplied by ``DECAY`` for each skipped character, so inserting a letter
preserves a word's subsequences and only down-weights some of them.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

DECAY = 0.7
MAX_SKIPPED = 3
# The normalised kernel is raised to this power so that words sharing only one syllable score much
# lower than variants of the same word.
DEGREE = 3

_WORD_BATCH_SIZE = 256
# A 64-bit integer packs the word index, three 16-bit characters and the skip count.
_SKIP_BITS, _CODE_BITS = 2, 48


class Landmarks:
    """A fixed list of landmark words with an inverted subsequence index for fast comparison."""

    def __init__(self, words: Sequence[str]):
        if len(words) > 1 << (64 - _CODE_BITS - _SKIP_BITS):
            raise ValueError("too many landmarks")
        self.words = list(words)
        word_indices, codes, weights = _extract_subsequence_features(self.words)
        order = np.argsort(codes, kind="stable")
        self._owners = word_indices[order]
        self._weights = weights[order]
        # Append a sentinel above all valid codes so that searchsorted always returns a valid index.
        sorted_codes = np.append(codes[order], 1 << _CODE_BITS)
        self._codes, self._starts = np.unique(sorted_codes, return_index=True)

    def kernel_blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between ``words`` and the landmarks in bounded batches of rows."""
        for start in range(0, max(len(words), 1), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            word_indices, codes, weights = _extract_subsequence_features(batch)
            entries = np.searchsorted(self._codes, codes)
            matches = np.flatnonzero(self._codes[entries] == codes)
            offsets = self._starts[entries[matches]]
            counts = self._starts[entries[matches] + 1] - offsets
            postings = np.repeat(
                offsets - counts.cumsum() + counts, counts
            ) + np.arange(counts.sum())
            flat_indices = (
                np.repeat(word_indices[matches] * len(self.words), counts)
                + self._owners[postings]
            )
            products = np.repeat(weights[matches], counts) * self._weights[postings]
            cosines = np.bincount(flat_indices, products, len(batch) * len(self.words))
            kernel = cosines.astype(float)
            for _ in range(DEGREE - 1):
                kernel *= cosines
            yield kernel.reshape(len(batch), len(self.words))

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return the full kernel matrix between a small list of ``words`` and the landmarks."""
        return np.concatenate(list(self.kernel_blocks(words)))

    def nystroem_map(self) -> np.ndarray:
        """Return the map from kernel rows to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.words))
        is_informative = eigenvalues > 1e-8
        return eigenvectors[:, is_informative] / np.sqrt(eigenvalues[is_informative])


def _extract_subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse L2-normalised feature vectors as (word index, subsequence code, weight)."""
    encoded = [f" {word} ".encode("utf-16-le") for word in words]
    characters = np.frombuffer(b"".join(encoded), np.uint16).astype(np.uint64)
    lengths = np.fromiter(map(len, encoded), int, len(encoded)) // 2
    prefixes = (
        np.repeat(np.arange(len(words), dtype=np.uint64), lengths) << 16 | characters
    )
    remaining = np.repeat(lengths.cumsum(), lengths) - np.arange(len(characters))

    packed = []
    for second_offset, third_offset in combinations(range(1, MAX_SKIPPED + 3), 2):
        starts = np.flatnonzero(remaining > third_offset)
        features = (
            prefixes[starts] << 32
            | characters[starts + second_offset] << 16
            | characters[starts + third_offset]
        )
        packed.append(features << _SKIP_BITS | third_offset - 2)
    packed = np.sort(np.concatenate(packed))
    features = (packed >> _SKIP_BITS).astype(int)
    skip_counts = (packed & (1 << _SKIP_BITS) - 1).astype(int)

    is_first = np.diff(features, prepend=-1) != 0
    weights = np.bincount(
        is_first.cumsum() - 1, (DECAY ** np.arange(MAX_SKIPPED + 1))[skip_counts]
    )
    word_indices = features[is_first] >> _CODE_BITS
    codes = features[is_first] & (1 << _CODE_BITS) - 1
    return (
        word_indices,
        codes,
        weights / np.sqrt(np.bincount(word_indices, weights * weights))[word_indices],
    )
