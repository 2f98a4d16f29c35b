"""An indexable skip list (Pugh, 1990) that maps the rank of a text unit to its start offset."""

from dataclasses import dataclass

import numpy as np

from authrisk.llm.batches import mix64

# A node is promoted to the next level with probability 1 / 2**_BITS_PER_LEVEL.
_BITS_PER_LEVEL = 3


@dataclass(frozen=True)
class SkipListLevel:
    """The nodes of one level, in order. Each node links to the next one, or to the end of the list.

    Attributes:
        unit_widths: Number of units spanned by each link.
        point_widths: Number of code points spanned by each link.
        below: Each node's index in the level below. None for the bottom level, which has a node for every unit.
    """

    unit_widths: np.ndarray
    point_widths: np.ndarray
    below: np.ndarray | None = None


class SkipList:
    """A skip list over units with the given `widths` in code points, ending in a zero-width sentinel node.

    A node's height is derived from a hash of its rank, so construction is deterministic. The head is in every level.
    """

    def __init__(self, widths: np.ndarray) -> None:
        self.lanes = [
            SkipListLevel(np.ones(len(widths) + 1, np.int64), np.append(widths, 0))
        ]
        hash_bits = mix64(np.arange(len(widths) + 1, dtype=np.uint64))
        while len(hash_bits) > 1:
            promoted, level = (
                np.flatnonzero(hash_bits & (1 << _BITS_PER_LEVEL) - 1 == 0),
                self.lanes[-1],
            )
            link_widths = (
                np.add.reduceat(lower_widths, promoted)
                for lower_widths in (level.unit_widths, level.point_widths)
            )
            self.lanes.append(SkipListLevel(*link_widths, below=promoted))
            hash_bits = hash_bits[promoted] >> _BITS_PER_LEVEL

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Return the code point offset of each rank. Ranks range from 0 to the number of units, inclusive.

        The search is vectorized over all ranks. Each lookup advances along a level as far as it can without passing
        its rank, accumulating code points, and then descends. This takes a logarithmic number of steps.
        """
        nodes, current_ranks, offsets = np.zeros((3, len(ranks)), np.int64)
        for level in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(
                active := active[
                    current_ranks[active] + level.unit_widths[nodes[active]]
                    <= ranks[active]
                ]
            ):
                current_ranks[active] += level.unit_widths[nodes[active]]
                offsets[active] += level.point_widths[nodes[active]]
                nodes[active] += 1
            if level.below is not None:
                nodes = level.below[nodes]
        return offsets
