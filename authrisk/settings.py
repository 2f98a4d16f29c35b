"""Deployment settings. Values are validated on construction, before any job starts."""

import math
from dataclasses import dataclass
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

# Sentinel `model_id` for rules-only scoring.
NO_MODEL = ""


@dataclass(frozen=True)
class Thresholds:
    """Decision thresholds: scores at or above `mfa` require MFA, and scores at or above `block` are blocked."""

    mfa: float = 0.3
    block: float = 0.5

    def __post_init__(self) -> None:
        if not 0 <= self.mfa <= self.block <= 1:
            raise ValueError(
                f"thresholds must satisfy 0 <= mfa <= block <= 1, got {self.mfa} and {self.block}"
            )


@dataclass(frozen=True)
class Bucket:
    """A token bucket that holds up to `capacity` tokens and refills at `refill_rate` tokens per second."""

    capacity: float = 3.0
    refill_rate: float = 0.125

    def __post_init__(self) -> None:
        if not (0 <= self.capacity < math.inf and 0 <= self.refill_rate < math.inf):
            raise ValueError(
                f"capacity and refill rate must be finite and not negative, got {self}"
            )


def validate_decay_rate(rate: float) -> float:
    """Check that `rate`, the fraction of risk removed per tick, is in [0, 1] and return it."""
    if not 0 <= rate <= 1:
        raise ValueError(f"the decay rate must lie in 0..1, got {rate}")
    return rate


@dataclass(frozen=True)
class Settings:
    """Job configuration. Each job reads only the settings it needs.

    Attributes:
        thresholds: Score thresholds for an MFA challenge and a block.
        model_id: A fixed model for all logins, overriding the history of load requests.
        timezone: Time zone used to derive login hours.
        decay_rate: Fraction of a user's risk removed per tick.
        tick_seconds: Interval between clock-driven ticks.
        idle_seconds: Inactivity timeout, for jobs that expire sessions.
        bucket: Token bucket configuration for rate limiting.
        limit_by: Rate limit key column. Defaults to the user for actions and the IP address for logins.
        seed: Random seed for sampling and splitting during model training.
        train_before: Cutoff, in epoch seconds, that splits logins into training and evaluation sets.
        drift_limit: Feature drift threshold above which the login stream trains a new model.
        least_logins: Minimum number of logins before that stream measures drift; smaller samples show spurious drift.
        least_verdicts: Minimum number of verdicts per class (attack and genuine) needed to compare two models.
        incident_gap_seconds: Gap between a user's alerts after which a new incident starts.
        state_partitions: Number of streaming state partitions, which cannot be changed later. Defaults to the number
            of shuffle partitions.
        hold_back: Whether a multi-log stream waits for the slowest log, so rows are applied in global order regardless
            of arrival order. Every log shipper must then send heartbeats while idle.
        most_lag: Like `hold_back`, but waits for an idle log only until another is this far ahead in `seq`. This bounds
            the buffer and keeps a dead shipper from stalling the stream. Rows that arrive too late are quarantined.
        retire_at: Reference time, in epoch seconds, for measuring idle time when archiving state. Defaults to now.
        profile_idle_seconds: How long a profile may be idle before it is archived.
        session_idle_seconds: How long a session may be idle before it is archived.
    """

    thresholds: Thresholds = Thresholds()
    model_id: str | None = None
    timezone: str = "UTC"
    decay_rate: float = 0.1
    tick_seconds: int = 21600
    idle_seconds: int = 1800
    bucket: Bucket = Bucket()
    limit_by: str | None = None
    seed: int = 0
    train_before: int | None = None
    drift_limit: float = 0.1
    least_logins: int = 250
    least_verdicts: int = 5
    incident_gap_seconds: int = 3600
    state_partitions: int | None = None
    hold_back: bool = False
    most_lag: int | None = None
    retire_at: int | None = None
    profile_idle_seconds: int = 21 * 86400
    session_idle_seconds: int = 7 * 86400

    def __post_init__(self) -> None:
        validate_decay_rate(self.decay_rate)
        if self.tick_seconds <= 0:
            raise ValueError(
                f"the tick interval must be positive, got {self.tick_seconds}"
            )
        if min(self.least_logins, self.least_verdicts) < 1:
            raise ValueError(
                "a check of the model needs at least one login, and one verdict of each kind"
            )
        if min(self.profile_idle_seconds, self.session_idle_seconds) < 0:
            raise ValueError(
                "the time for which state may be idle must not be negative"
            )
        if self.most_lag is not None and not 0 <= self.most_lag < 2**63:
            raise ValueError(
                f"the lag up to which a log is awaited must lie in 0..2^63-1, got {self.most_lag}"
            )
        if self.seed < 0:
            raise ValueError(f"the seed must not be negative, got {self.seed}")
        try:
            ZoneInfo(self.timezone)
        except ZoneInfoNotFoundError as error:
            raise ValueError(f"unknown time zone {self.timezone!r}") from error

    @property
    def awaits_silent_logs(self) -> bool:
        """Whether a multi-log stream waits for idle logs, either indefinitely or up to `most_lag`."""
        return self.hold_back or self.most_lag is not None
