"""Token bucket simulation over arrays of sorted requests, in 32-bit floats.

Each request has the time `elapsed` since the previous one and an entry in `initial_levels`. That entry is the bucket
level for a key's first request (infinity for a full bucket), and NaN for all later requests.

Rounding makes the recurrence inherently sequential. Short runs of requests are vectorised across runs, and long
bursts use the native loops of Python built-ins and NumPy, which avoids per-request interpreter overhead.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from operator import add, ge, itemgetter, sub

import numpy as np

from authrisk.settings import Bucket

# Below this many active runs, NumPy overhead outweighs the benefit of vectorising.
_MIN_VECTORISED_RUNS = 64

LEVEL_GRID_STEPS = 256

# Span of the fine grid until `Trial.grain` is known.
MIN_LEVEL_RESOLUTION = 2.0**-22

# Number of requests simulated on the full grids at each end of a segment, and the chunk size used in between.
_BOUNDARY_REQUESTS = 256
_REQUESTS_PER_CHUNK = 4096

# Once rounding reduces a grid to at most this many distinct levels, each is simulated individually.
_DISTINCT_LEVELS_THRESHOLD = 8

# Up to this level, subtracting a token is exact in float32.
_FLOAT32_EXACT_INT_LIMIT = 2**24


def consume_tokens(
    elapsed: np.ndarray, initial_levels: np.ndarray, bucket: Bucket, tokens: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each request is allowed and the bucket level after it, resuming from the level `tokens`.

    Requests are split into independent runs, starting at each key's first request and wherever the bucket fully
    refills. Full refills are predicted from the deficit left by late requests, then verified against the levels.
    """
    capacity = np.float32(bucket.capacity)
    refills = elapsed * np.float32(bucket.refill_rate)
    seed_levels = np.where(np.isposinf(initial_levels), capacity, initial_levels)
    if np.isnan(seed_levels[0]):
        seed_levels[0] = tokens
    is_first = ~np.isnan(seed_levels)
    start_levels = np.where(
        is_first, np.minimum(seed_levels + refills, capacity), capacity
    )

    deltas = np.where(is_first, np.minimum(start_levels, 0), refills).astype(np.float64)
    balance = np.cumsum(deltas)
    balance += np.cumsum(is_first) * (np.ptp(balance) + abs(deltas[0]))
    deficits = np.maximum.accumulate(np.maximum(balance, balance - deltas)) - balance
    is_refilled = ~is_first & (refills - np.roll(deficits, 1) >= capacity)
    while True:
        available = _simulate_runs_vectorised(
            refills, start_levels, np.flatnonzero(is_first | is_refilled), capacity
        )
        levels = available - (available >= 1)
        mispredicted = is_refilled & (np.roll(levels, 1) + refills < capacity)
        if not mispredicted.any():
            return available >= 1, levels
        is_refilled &= ~mispredicted


def _simulate_runs_vectorised(
    refills: np.ndarray,
    start_levels: np.ndarray,
    start_rows: np.ndarray,
    capacity: np.float32,
) -> np.ndarray:
    """Return the tokens available to each request. Runs advance in lockstep, and the last few finish individually."""
    available = start_levels.copy()
    rows = start_rows
    last_rows = np.append(start_rows[1:], len(refills)) - 1
    while len(rows) >= _MIN_VECTORISED_RUNS:
        is_active = rows < last_rows
        levels = available[rows[is_active]]
        rows = rows[is_active] + 1
        last_rows = last_rows[is_active]
        available[rows] = np.minimum(levels - (levels >= 1) + refills[rows], capacity)
    for row, last in zip(rows, last_rows):
        available[row : last + 1] = _simulate_single_run(
            float(available[row]), refills[row + 1 : last + 1].tolist(), float(capacity)
        )
    return available


def _simulate_single_run(
    start_level: float, refills: list[float], capacity: float
) -> array:
    """Return the tokens available to each request in one run, using built-in iterators that read their own output."""
    # Storing each level in an "f" array is what rounds it to float32.
    available = array("f", [start_level])
    remaining = map(sub, available, map(ge, available, repeat(1.0)))
    if capacity > _FLOAT32_EXACT_INT_LIMIT:
        remaining = map(float, map(np.float32, remaining))
    available.extend(map(min, map(add, refills, remaining), repeat(capacity)))
    return available


@dataclass(frozen=True)
class Trial:
    """Final bucket levels for a segment of requests, over a coarse and a fine grid of starting levels.

    Attributes:
        lowest: The lowest level of both grids. The coarse grid spans one token in `LEVEL_GRID_STEPS` steps.
        period: The span of the fine grid.
        ends: The level after the last request for each starting level, coarse grid first.
        grain: Four times the largest float32 spacing in the simulation from `lowest`. Shifting the starting level by a
            multiple of it shifts all later levels equally, as long as no request's decision changes.
        is_exact: Whether all `ends` were simulated. Otherwise only the one for `lowest` was; the rest are estimates.
    """

    lowest: float
    period: float
    ends: np.ndarray
    grain: float
    is_exact: bool

    @classmethod
    def run(
        cls,
        elapsed: np.ndarray,
        initial_levels: np.ndarray,
        bucket: Bucket,
        lowest: float,
        period: float,
    ) -> "Trial":
        """Simulate the segment from `lowest` and propagate both grids through it.

        In the middle of a long segment, the coarse grid only keeps its offsets from that baseline simulation.
        """
        capacity = np.float32(bucket.capacity)
        refills = elapsed * np.float32(bucket.refill_rate)
        allowed, levels = consume_tokens(elapsed, initial_levels, bucket, lowest)
        grain = 4 * float(np.spacing(np.abs(levels).max() + np.float32(1)))
        ends = _build_level_grids(lowest, period)
        if not np.isnan(initial_levels).all():
            return cls(lowest, period, np.full_like(ends, levels[-1]), grain, True)
        if len(refills) <= 2 * _BOUNDARY_REQUESTS:
            return cls(
                lowest, period, _step_levels(ends, refills, capacity), grain, True
            )

        middle = slice(_BOUNDARY_REQUESTS, -_BOUNDARY_REQUESTS)
        ends = _step_levels(ends, refills[:_BOUNDARY_REQUESTS], capacity)
        if (levels[middle] + allowed[middle] >= capacity).any():
            return cls(lowest, period, np.full_like(ends, levels[-1]), grain, False)
        coarse, fine = ends.reshape(2, -1)
        # A burst quickly cancels any whole-token surplus or deficit, so only the fractional offset persists.
        coarse = levels[middle][-1] + (coarse - coarse[0]) % 1
        ends = np.concatenate(
            [
                coarse,
                _propagate_levels(fine, refills[middle], allowed[middle], capacity),
            ]
        )
        return cls(
            lowest,
            period,
            _step_levels(ends, refills[-_BOUNDARY_REQUESTS:], capacity),
            grain,
            False,
        )

    def guesses(self, start_level: float) -> Iterator[tuple[tuple[bool, float], float]]:
        """Yield (fit error, estimated final level) per grid, shifting `start_level` by whole tokens and periods."""
        coarse, fine = self.ends.astype(np.float64).reshape(2, -1)
        token_offset = round(start_level - self.lowest)
        for ends, period in ((fine, self.period), (coarse, 1)):
            steps = (
                (start_level - token_offset - self.lowest) / period * LEVEL_GRID_STEPS
            )
            periods, nearest = divmod(round(steps), LEVEL_GRID_STEPS)
            # A one-period shift is either absorbed or preserved. Grid endpoints may also differ by a consumed token.
            shift_per_period = (
                period * (ends[-1] != ends[0]) if period < 1 else ends[-1] - ends[0]
            )
            estimate = (
                ends[nearest]
                + periods * shift_per_period
                + token_offset * round(coarse[-1] - coarse[0])
            )
            yield (abs(token_offset) > 1, abs(steps - round(steps)) * period), estimate


def predict(trials: list[Trial], start_level: float) -> tuple[float, bool]:
    """Return a segment's final level given `start_level`, and whether it is exact rather than estimated."""
    for trial in trials:
        is_exact = trial.is_exact or start_level == trial.lowest
        if is_exact or trial is trials[-1]:
            for end_level in trial.ends[
                _build_level_grids(trial.lowest, trial.period) == start_level
            ]:
                return float(end_level), is_exact
    _, best_estimate = min(trials[-1].guesses(start_level), key=itemgetter(0))
    return float(np.float32(best_estimate)), False


def _build_level_grids(lowest: float, period: float) -> np.ndarray:
    return (
        (
            lowest
            + np.outer([1, period], np.arange(LEVEL_GRID_STEPS + 1) / LEVEL_GRID_STEPS)
        )
        .astype(np.float32)
        .ravel()
    )


def _step_levels(
    levels: np.ndarray, refills: np.ndarray, capacity: np.float32
) -> np.ndarray:
    for refill in refills:
        levels = np.minimum(levels + refill, capacity)
        levels -= levels >= 1
    return levels


def _propagate_levels(
    levels: np.ndarray, refills: np.ndarray, allowed: np.ndarray, capacity: np.float32
) -> np.ndarray:
    """Propagate closely spaced levels. While many are distinct, reuse `allowed` so only cumulative sums are needed."""
    for start in range(0, len(refills), _REQUESTS_PER_CHUNK):
        chunk, (distinct, inverse) = slice(
            start, start + _REQUESTS_PER_CHUNK
        ), np.unique(levels, return_inverse=True)
        if len(distinct) <= _DISTINCT_LEVELS_THRESHOLD:
            start_levels, next_refills = (
                np.minimum(distinct + refills[start], capacity).tolist(),
                refills[chunk][1:].tolist(),
            )
            available = np.float32(
                [
                    _simulate_single_run(level, next_refills, float(capacity))[-1]
                    for level in start_levels
                ]
            )
            levels = (available - (available >= 1))[inverse]
        else:
            deltas = np.column_stack(
                [refills[chunk], -allowed[chunk].astype(np.float32)]
            ).ravel()
            terms = np.column_stack(
                [distinct, np.tile(deltas[deltas != 0], (len(distinct), 1))]
            )
            levels = np.add.accumulate(terms, axis=1)[inverse, -1]
    return levels
