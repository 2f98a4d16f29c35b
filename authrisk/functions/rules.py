"""Scoring rules: risk factors, their weights, and the mapping from scores to decisions.

Scores are 32-bit floats throughout. Many fall exactly on a threshold, where a 64-bit constant or a different
summation order would change the decision, so every constant goes through `float32`.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    get,
    greatest,
    least,
    lit,
    try_element_at,
    when,
)

from authrisk.settings import Thresholds

ALLOW = "ALLOW"
MFA_REQUIRED = "MFA_REQUIRED"
BLOCK = "BLOCK"

# Risk by local hour of day and by preceding failed attempts, as (inclusive lower bound, risk) bands.
HOUR_RISK = ((0, 1.0), (6, 0.5), (9, 0.0), (19, 0.3), (23, 1.0))
ATTEMPT_RISK = ((0, 0.0), (1, 0.3), (3, 0.7), (5, 1.0))

# Risk of a device or location that is not in the user's profile.
NEW_DEVICE_RISK = 1.0
NEW_LOCATION_RISK = 0.5

# Weights of the login factors, in summation order.
LOGIN_WEIGHTS = {
    "time_risk": 0.25,
    "attempt_risk": 0.3,
    "device_risk": 0.25,
    "location_risk": 0.2,
}

# Weights of the rules and the model in a login's score, and of velocity in an action's score.
RULE_WEIGHT = 0.6
MODEL_WEIGHT = 0.4
VELOCITY_WEIGHT = 0.3

# Base risk of each session action type, ordered by event code.
EVENT_RISK = {
    "LOGIN": 0.1,
    "API_CALL": 0.0,
    "FILE_DOWNLOAD": 0.2,
    "PASSWORD_CHANGE": 0.3,
    "ADMIN_ACTION": 0.4,
    "DATA_EXPORT": 0.5,
    "FAILED_AUTH": 0.6,
}
OTHER_EVENT_RISK = 0.1

# Minimum score for each risk level.
RISK_LEVELS = {"LOW": 0.0, "MEDIUM": 0.3, "HIGH": 0.6, "CRITICAL": 0.8}


@cache
def float32(value: float) -> Column:
    """Return the 32-bit float literal nearest to `value`."""
    return F.expr(f"{float(value)!r}F")


def clamp(score: Column) -> Column:
    """Clamp `score` to [0, 1]. Null becomes 1, so missing input fails closed."""
    return greatest(least(score, float32(1)), float32(0))


def _lookup_band(
    value: Column, bands: Sequence[tuple[Column | int, Column | str]]
) -> Column:
    """Return the outcome of the last band whose lower bound is at most `value`. Nulls fall in the last band."""
    lower_bounds, outcomes = zip(*bands)
    case_expr = when(value < lower_bounds[1], outcomes[0])
    for upper_bound, outcome in zip(lower_bounds[2:], outcomes[1:]):
        case_expr = case_expr.when(value < upper_bound, outcome)
    return case_expr.otherwise(outcomes[-1])


def time_of_day_risk(hour: Column) -> Column:
    """Return the risk for `hour`: zero in office hours, moderate in the morning and evening, highest at night."""
    return _lookup_band(hour, [(start, float32(risk)) for start, risk in HOUR_RISK])


def failed_attempt_risk(attempts: Column) -> Column:
    """Return a risk that increases stepwise with the number of failed attempts before a login."""
    return _lookup_band(
        attempts, [(start, float32(risk)) for start, risk in ATTEMPT_RISK]
    )


def novelty_risk(is_known: Column, risk_if_new: float) -> Column:
    """Return 0 for a known device or location, otherwise `risk_if_new`."""
    return when(is_known, float32(0)).otherwise(float32(risk_if_new))


def weighted_factors() -> list[Column]:
    """Return each factor column in `LOGIN_WEIGHTS` multiplied by its weight."""
    return [col(factor) * float32(weight) for factor, weight in LOGIN_WEIGHTS.items()]


@cache
def login_rule_score() -> Column:
    """Return the weighted sum of the factor columns in `LOGIN_WEIGHTS`."""
    first, *rest = weighted_factors()
    return clamp(sum(rest, start=first))


def blend_scores(rule_score: Column, ml_score: Column) -> Column:
    """Compute a login's final score. Without a model, `ml_score` is 0 and the weights are not renormalised."""
    return clamp(rule_score * float32(RULE_WEIGHT) + ml_score * float32(MODEL_WEIGHT))


def event_type_name(code: Column) -> Column:
    """Map an event code to its name. Unknown codes map to OTHER, and nulls stay null."""
    return when(
        code.isNotNull(),
        coalesce(get(F.expr(f"array{tuple(EVENT_RISK)}"), code), lit("OTHER")),
    )


def event_type_risk(event_type: Column) -> Column:
    """Look up the base score of a session action."""
    risk_map = create_map(
        *(
            expr
            for name, risk in EVENT_RISK.items()
            for expr in (lit(name), float32(risk))
        )
    )
    return coalesce(try_element_at(risk_map, event_type), float32(OTHER_EVENT_RISK))


def velocity(
    score: Column, time: Column, previous_score: Column, previous_time: Column
) -> Column:
    """Compute the increase in base score per second since the previous action, clamped to [0, 1].

    The result is 0 unless `previous_time` is set and `time` is later. A timestamp of 0 means unset.
    """
    elapsed = time - previous_time
    rate = ((score - previous_score) / elapsed.cast("float")).cast("float")
    return when((previous_time != 0) & (elapsed > 0), clamp(rate)).otherwise(float32(0))


def session_score(base_score: Column, score_velocity: Column) -> Column:
    """Compute an action's final score from its base score and its `velocity`."""
    return clamp(base_score + score_velocity * float32(VELOCITY_WEIGHT))


def decide(score: Column, thresholds: Thresholds) -> Column:
    """Map `score` to ALLOW, MFA_REQUIRED or BLOCK. A score equal to a threshold gets the stricter decision."""
    return decide_with_row_thresholds(
        score, float32(thresholds.mfa), float32(thresholds.block)
    )


def decide_with_row_thresholds(
    score: Column, mfa_threshold: Column, block_threshold: Column
) -> Column:
    """Map `score` to a decision as in `decide`, using per-row thresholds."""
    return _lookup_band(
        score, [(0, ALLOW), (mfa_threshold, MFA_REQUIRED), (block_threshold, BLOCK)]
    )


def risk_level(score: Column) -> Column:
    """Map `score` to its risk level, which is independent of the decision thresholds."""
    return _lookup_band(
        score, [(float32(start), level) for level, start in RISK_LEVELS.items()]
    )


@cache
def outcome(thresholds: Thresholds) -> dict[str, Column]:
    """Return the columns derived from a row's final `score`. `reason_code` is reserved and always 0."""
    score = col("score")
    return {
        "decision": decide(score, thresholds),
        "risk_level": risk_level(score),
        "reason_code": F.expr("0L"),
    }


def fail_closed(
    is_unresolved: Column, score: Column, rule_score: Column
) -> dict[str, Column]:
    """Return an action's score columns, assigning the maximum score if its user or session is unresolved."""
    return {
        "score": when(is_unresolved, float32(1)).otherwise(score),
        "rule_score": when(is_unresolved, float32(0)).otherwise(rule_score),
    }
