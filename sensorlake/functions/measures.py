"""Scalar columns on sensor readings: the risk score and event-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.config import DEFAULTS

# An ISO-8601 date and time: 'T' or a space between date and time, seconds
# required, optional fraction, then 'Z', a +HH:MM / -HH:MM offset or nothing.
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def risk_score(
    temperature: Column,
    vibration: Column,
    threshold: float = DEFAULTS.risk_temperature_threshold,
    temperature_scale: float = DEFAULTS.risk_temperature_scale,
    vibration_scale: float = DEFAULTS.risk_vibration_scale,
) -> Column:
    """min(1, max(0, temperature - threshold) / temperature_scale + vibration / vibration_scale).

    A NaN temperature adds nothing; a NaN sum scores 1; there is no lower
    bound, so a negative vibration can give a negative score. Null inputs give
    null (``least`` would otherwise skip them and report 1).
    """
    excess = temperature - F.lit(float(threshold))
    temp_term = (
        F.when(F.isnan(temperature), F.lit(0.0))
        .when(excess > 0, excess)
        .otherwise(F.lit(0.0))
    ) / F.lit(float(temperature_scale))
    total = temp_term + vibration / F.lit(float(vibration_scale))
    return (
        F.when(temperature.isNull() | vibration.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(total), F.lit(1.0))
        .when(total < 1.0, total)
        .otherwise(F.lit(1.0))
    )


def parse_event_time(text: Column) -> Column:
    """ISO-8601 date-time text to a UTC timestamp; null for anything else.

    Text without an offset is read as UTC, independent of the session time
    zone. Bare clock times, dates alone and junk give null.
    """
    has_zone = text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$")
    normalized = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), normalized.try_cast("timestamp"))
