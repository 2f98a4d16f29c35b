"""Batched word-level Smith-Waterman alignment."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import floor, greatest, least, lit

from authrisk.llm.batches import (
    lengths_to_offsets,
    positions_within_segments,
    run_starts,
)

_START_BITS = 32
_ROW_CELLS = 2**14


@dataclass(frozen=True)
class Aligner:
    """Word-level local alignment, with score thresholds for detecting copies.

    Attributes:
        match: The reward for a matching word.
        mismatch: The penalty for a substituted word.
        gap: The penalty for an inserted or deleted word.
        share: The copy threshold, as a fraction of the item's exact-match score.
        least_words: The minimum threshold in matching words, capped at the item's length.
        enough_words: An alternative threshold in matching words, scored only on the item's own text,
            excluding boilerplate shared by many items.
    """

    match: int = 2
    mismatch: int = 1
    gap: int = 1
    share: float = 0.5
    least_words: int = 8
    enough_words: int = 13

    def __post_init__(self) -> None:
        if min(self.match, self.gap, self.least_words) < 1 or self.mismatch < 0:
            raise ValueError(
                f"a match must earn something, a gap cost something, and a copy have a word, got {self}"
            )

    def needed_score(self, word_count: Column) -> Column:
        """Return the minimum score that counts as a copy of an item, regardless of which words match."""
        return self.match * least(
            greatest(word_count * self.share, lit(self.least_words)), word_count
        )

    def reach(self, word_count: Column) -> Column:
        """Return the maximum alignment span in words: the item's length plus the gaps its match score can offset."""
        return word_count + floor(word_count * self.match / self.gap)

    def align(self, items: pa.Array, passages: pa.Array) -> pa.Array:
        """Return the best Smith-Waterman `score` and its `start` and `end` offsets for each (item, passage) pair."""
        order = np.argsort(-items.value_lengths().to_numpy(), kind="stable")
        cell_offsets = lengths_to_offsets(
            passages.value_lengths().to_numpy()[order] + 1
        )[:-1]
        results = np.zeros((3, len(order)), np.int64)
        for pair_indices in np.split(order, run_starts(cell_offsets // _ROW_CELLS))[1:]:
            results[:, pair_indices] = self._side_by_side(
                items.take(pair_indices), passages.take(pair_indices)
            )
        return pa.StructArray.from_arrays(list(results), ["score", "start", "end"])

    def _side_by_side(
        self, items: pa.Array, passages: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fill the scoring matrices for a batch of pairs row by row. Items must be sorted by descending length.

        Each cell packs its score in the high bits and its start in the low bits, so no traceback is needed. Adding a
        linear gap-penalty bias reduces gaps within a row to a running maximum. Between passages, the bias increases
        by more than any possible score, so gaps cannot cross passage boundaries.
        """
        lengths = items.value_lengths().to_numpy()
        widths = passages.value_lengths().to_numpy() + 1
        item_words = items.flatten().to_numpy()
        item_starts = lengths_to_offsets(lengths)
        positions = positions_within_segments(widths)
        offsets = lengths_to_offsets(widths)
        words = np.zeros(len(positions), item_words.dtype)
        boundaries = offsets[:-1]
        words[positions > 0] = passages.flatten().to_numpy()

        match, mismatch, gap = (
            value << _START_BITS for value in (self.match, self.mismatch, self.gap)
        )
        bias = np.arange(len(positions)) * gap + np.repeat(boundaries, widths) * match
        row, best = positions.copy(), positions.copy()
        for step in range(lengths[0]):
            num_active = np.count_nonzero(lengths > step)
            pairs = slice(num_active)
            cells = slice(offsets[num_active])
            row = row[cells]
            is_match = words[cells] == np.repeat(
                item_words[item_starts[pairs] + step], widths[pairs]
            )
            row[1:] = np.maximum(
                row[:-1] + np.where(is_match[1:], match, -mismatch), row[1:] - gap
            )
            row[boundaries[pairs]] = 0
            row = (
                np.maximum.accumulate(np.maximum(row, positions[cells]) + bias[cells])
                - bias[cells]
            )
            np.maximum(best[cells], row, out=best[cells])

        scores, starts = np.divmod(best, 1 << _START_BITS)
        max_scores = np.maximum.reduceat(scores, boundaries)
        ends = np.minimum.reduceat(
            np.where(
                scores == np.repeat(max_scores, widths), positions, len(positions)
            ),
            boundaries,
        )
        return max_scores, starts[boundaries + ends], ends
