"""Recurrence presets of scheduled refreshes and their firing times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour at which daily and longer presets run.
EXECUTION_HOUR = 4

# The six recurrence presets and their cron text (execution hour 4).
PRESET_CRONS = {
    "* * * * *": "EVERY_MINUTE",
    "0 * * * *": "EVERY_HOUR",
    "0 4 * * *": "EVERY_DAY",
    "0 4 * * 1": "EVERY_WEEK",
    "0 4 1 * *": "EVERY_MONTH",
    "0 4 1 1 *": "EVERY_YEAR",
}

# Period that date_trunc uses for each preset.
_PRESET_PERIODS = {
    "EVERY_DAY": "day",
    "EVERY_WEEK": "week",
    "EVERY_MONTH": "month",
    "EVERY_YEAR": "year",
}


def preset_of(cron: Column) -> Column:
    """Preset name of an exact cron text, else null."""
    mapping = F.create_map(*[F.lit(x) for kv in PRESET_CRONS.items() for x in kv])
    return F.try_element_at(mapping, cron)


def utc_literal(at: dt.datetime) -> Column:
    """A time as a literal; without a zone it is UTC, whatever the driver's own zone."""
    return F.lit(at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def last_fire(cron: Column, at: Column) -> Column:
    """Latest firing of a preset cron at or before ``at`` (UTC).

    Minute and hour presets fire at the start of each minute/hour; the others
    at hour 4 of the first day of their period (weeks start on Monday).
    """
    preset = preset_of(cron)
    shifted = at - F.expr(f"INTERVAL {EXECUTION_HOUR} HOURS")
    out = (F.when(preset == "EVERY_MINUTE", F.date_trunc("minute", at))
           .when(preset == "EVERY_HOUR", F.date_trunc("hour", at)))
    for name, period in _PRESET_PERIODS.items():
        out = out.when(preset == name, F.date_trunc(period, shifted) + F.expr(f"INTERVAL {EXECUTION_HOUR} HOURS"))
    return out
