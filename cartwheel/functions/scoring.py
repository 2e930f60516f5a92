"""Intent weights, time decay and score ordering keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, functions as F

from cartwheel.functions.time import epoch_seconds

EVENT_WEIGHTS = {"add_to_cart": 5, "search": 3, "product_view": 2}
"""Intent weight per event type; every other type, purchases included, weighs 1."""
DEFAULT_WEIGHT = 1
HALF_LIFE_HOURS = 48.0


def event_weight(event_type: Column, weights: dict | None = None,
                 default: int = DEFAULT_WEIGHT) -> Column:
    """Weight of an event type, matched exactly and case-sensitively."""
    weights = EVENT_WEIGHTS if weights is None else weights
    expr = None
    for name, weight in weights.items():
        cond = event_type == F.lit(name)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    return (F.lit(default) if expr is None else expr.otherwise(F.lit(default))).cast("int")


def intent_decay(weight: Column, ts: Column, as_of: datetime,
                 half_life_hours: float = HALF_LIFE_HOURS) -> Column:
    """``weight * 2^(-age_hours / half_life)``; age from whole epoch seconds, not clamped,
    so an event after ``as_of`` scores above its weight."""
    age_seconds = F.lit(epoch_seconds(as_of)) - F.unix_seconds(ts)
    return weight * F.pow(F.lit(2.0), -age_seconds / F.lit(half_life_hours * 3600.0))


def relative_tie_key(score: Column) -> Column:
    """Ordering key that treats scores equal within ~1e-9 relative as ties.

    The score is split into a decimal exponent and a mantissa rounded to nine
    places; the struct sorts like the score itself for positive values, and
    zero or negative values sort below every positive one.
    """
    positive = score > 0
    floor = F.floor(F.log10(score))
    rounded = F.round(score / F.pow(F.lit(10.0), floor), 9)
    carried = rounded >= 10
    exponent, mantissa = F.when(carried, floor + 1).otherwise(floor), F.when(carried, rounded / 10).otherwise(rounded)
    return F.struct(
        F.when(positive, F.lit(1)).when(score == 0, F.lit(0)).otherwise(F.lit(-1)).alias("sign"),
        F.when(positive, exponent).otherwise(F.lit(0.0)).alias("exponent"),
        F.when(positive, mantissa).otherwise(F.round(score, 9)).alias("mantissa"),
    )


def absolute_tie_key(score: Column) -> Column:
    """Ordering key that treats scores within 1e-9 of each other as ties."""
    return F.round(score, 9)
