"""Bounded-size broadcast filter for approximate key membership and value lookups against a large table."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    log2,
    shiftright,
    udf,
)

_SLOTS_PER_KEY = 32
_LEAST_SLOT_BITS, _MOST_SLOT_BITS = 20, 26
_PAGE_BITS = 16

# Bit offsets used to derive a key's three slot indices.
_SHIFTS = (0, 19, 38)

# Values are quantised to one byte on a log scale, with this many steps per doubling.
_STEPS = 4


class KeyFilter:
    """Bloom-style filter mapping a table's `key` hashes to a `value` of at least 1, using at most 64 MiB per executor.

    Each key maps to three one-byte slots. A slot stores the maximum value written to it and a lookup takes the minimum
    of the three, so there are no false negatives and values are never underestimated. The filter grows with the key
    count up to 2 million keys; beyond that, the false positive rate increases.
    """

    def __init__(self, table: DataFrame, value: Column) -> None:
        slot_bits = min(
            max((table.count() * _SLOTS_PER_KEY).bit_length(), _LEAST_SLOT_BITS),
            _MOST_SLOT_BITS,
        )
        slot = explode(
            array(
                *(
                    shiftright("key", shift).bitwiseAND(2**slot_bits - 1)
                    for shift in _SHIFTS
                )
            )
        )
        slot_levels = table.select(
            slot.alias("slot"), (ceil(_STEPS * log2(value)) + 1).alias("level")
        )

        @udf("binary", useArrow=True)
        def build_page(cells: list[int]) -> bytes:
            page, (slots, levels) = np.zeros(2**_PAGE_BITS, np.uint8), np.divmod(
                cells, 256
            )
            page[slots % len(page)] = levels
            return page.tobytes()

        cells = slot_levels.groupBy("slot").agg(
            (col("slot") * 256 + F.max("level")).alias("cell")
        )
        pages = cells.groupBy(shiftright("slot", _PAGE_BITS)).agg(
            build_page(collect_list("cell"))
        )
        levels_by_page = np.zeros(
            (2 ** (slot_bits - _PAGE_BITS), 2**_PAGE_BITS), np.uint8
        )
        for page_index, page in pages.collect():
            levels_by_page[page_index] = np.frombuffer(page, np.uint8)
        self._levels = table.sparkSession.sparkContext.broadcast(levels_by_page.ravel())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `hashes` that may be keys, and an upper bound on the value of each."""
        levels = self._levels.value
        first_slot_levels = levels.take(hashes & len(levels) - 1)
        candidate_indices = np.flatnonzero(first_slot_levels)
        min_levels = first_slot_levels[candidate_indices]
        for shift in _SHIFTS[1:]:
            min_levels = np.minimum(
                min_levels,
                levels.take(hashes[candidate_indices] >> shift & len(levels) - 1),
            )
        return candidate_indices[min_levels > 0], np.ceil(
            2 ** ((min_levels[min_levels > 0] - 1.0) / _STEPS)
        ).astype(np.int64)
