"""Word shingling and MinHash signatures, encoded as paths in an LSH forest of prefix tries."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from authrisk.llm.batches import (
    GOLDEN_RATIO_64,
    Words,
    lengths_to_offsets,
    is_not_space,
    mix64,
    run_starts,
)

# A path packs one byte from each of 8 MinHash values, the first in the most significant byte. Sorting paths numerically
# therefore gives trie order, and dropping a path's low bytes gives its node at a given depth.
FULL_DEPTH = 8

_MATRIX_COLUMNS = 4096


def compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `size`-word shingles.

    Texts are lowercased and split on whitespace. A text with fewer than `size` words, even an empty one, yields a
    single shingle of all its words.
    """
    words = Words.of(texts, is_not_space)
    ngrams = words.ngrams(size)
    shingle_sets = []
    for start, end in zip(words.bounds, words.bounds[1:]):
        shingles = (
            np.sort(ngrams[start : max(end - size, start) + 1])
            if end > start
            else np.zeros(1, np.uint64)
        )
        shingle_sets.append(shingles[run_starts(shingles)])
    return shingle_sets


def find_consensus_shingles(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return the shingles that appear in more than half of the sets."""
    shingles, doc_freqs = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return shingles[2 * doc_freqs > len(shingle_sets)]


def jaccard_matrix(
    shingle_sets: list[np.ndarray],
    full_sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each set indexed by `left` with every other set indexed by `right`.

    Intersection sizes come from multiplying binary incidence matrices, in column chunks, over the shingles shared by
    at least two sets.

    `shingle_sets` may instead hold each set's symmetric difference from a common reference set. This preserves the
    pairwise symmetric differences, which determine the similarity together with the original sizes in `full_sizes`.
    """
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_starts(shingles[order]), append=len(order))
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    offsets = lengths_to_offsets(doc_freqs)

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
        end = min(start + _MATRIX_COLUMNS, len(doc_freqs))
        cells = slice(offsets[start], offsets[end])
        matrix = np.zeros((len(shingle_sets), end - start), np.float32)
        matrix[set_ids[cells], columns[cells] - start] = 1
        overlaps += matrix[left] @ matrix[right].T
    diff_sizes = sizes[left, None] + sizes[right] - 2 * overlaps
    size_sums = full_sizes[left, None] + full_sizes[right]
    return (size_sums - diff_sizes) / (size_sums + diff_sizes)


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest (Bawa, Condie and Ganesan, 2005) for finding text pairs at or above a similarity threshold.

    Attributes:
        threshold: Minimum Jaccard similarity for two texts to match. Must be greater than 0.
        shingle_words: Number of words per shingle.
        trees: Number of tries, each with its own hash functions.
        target_recall: Required recall for pairs exactly at the threshold. More similar pairs are missed far less
            often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    target_recall: float = 0.9998

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count (`shingles`), 128-bit set digest (`high`, `low`), `paths` and `probe_depth`.

        A probe is the text's shingle set with as many shingles removed as the threshold allows. `probe_depth` is the
        length of the longest path prefix that the probe shares with the full set in any tree.
        """
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        starts = lengths_to_offsets(sizes)[:-1]
        high, low = (
            np.add.reduceat(hashes, starts).view(np.int64)
            for hashes in (shingles, mix64(shingles + GOLDEN_RATIO_64))
        )

        probe_sizes = np.ceil(self.threshold * sizes).astype(np.int64)
        segment_starts = np.column_stack(
            [starts, starts + np.minimum(probe_sizes, sizes - 1)]
        ).ravel()
        values = shingles.astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, self.trees * FULL_DEPTH + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.array(
            [
                np.minimum.reduceat(values * multiplier, segment_starts)
                for multiplier in multipliers
            ]
        ).T
        full = self._path_bytes(np.minimum(minhashes[0::2], minhashes[1::2]))
        probe = self._path_bytes(minhashes[0::2])
        probe_depth = np.where(
            probe_sizes < sizes,
            np.cumprod(full == probe, axis=2).sum(axis=2).max(axis=1),
            FULL_DEPTH,
        )

        paths = full.view(">i8").astype(np.int64).ravel()
        path_lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * self.trees, paths
        )
        fields = [sizes, high, low, path_lists, probe_depth.astype(np.int32)]
        return pa.StructArray.from_arrays(
            fields, ["shingles", "high", "low", "paths", "probe_depth"]
        )

    def search_depth(self, probes_by_depth: Mapping[int, int]) -> int:
        """Return the prefix length that a candidate pair must share in at least one tree, given probe counts by depth.

        The prefix is shortened until both the empirical recall on this corpus's probes and the theoretical recall of
        ideal hash functions reach the target. The latter guards against having too few probes to observe a miss.
        """
        for depth in range(FULL_DEPTH, 0, -1):
            n_matched = sum(
                count
                for probe_depth, count in probes_by_depth.items()
                if probe_depth >= depth
            )
            expected_recall = 1 - (1 - self.threshold**depth) ** self.trees
            if (
                expected_recall >= self.target_recall
                and n_matched >= self.target_recall * sum(probes_by_depth.values())
            ):
                return depth
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall}"
        )

    def is_within_half(
        self, diff_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Check whether each set is within half the maximum Jaccard distance of a reference set.

        Any two such sets meet the similarity threshold. `diff_sizes` holds the size of each set's symmetric difference
        from the reference, and `size_sums` holds each set's size plus the reference's size.
        """
        return 2 * (size_sums - diff_sizes) > (1 + self.threshold) * (
            size_sums + diff_sizes
        )

    def _path_bytes(self, minhashes: np.ndarray) -> np.ndarray:
        top_bytes = mix64(np.ascontiguousarray(minhashes, np.uint64)) >> 56
        return top_bytes.astype(np.uint8).reshape(
            len(minhashes), self.trees, FULL_DEPTH
        )
