"""Lap and race times written as text in the result sheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lap time: minutes, a colon, two-digit seconds and an optional fraction
# ("1:18.512", older sheets "01:18.5").
_LAP = r"^([0-9]{1,2}):([0-9]{2}(\.[0-9]+)?)\z"
# A total race time: hours, minutes, seconds ("1:21:07.250").
_TOTAL = r"^([0-9]+):([0-9]{2}):([0-9]{2}(\.[0-9]+)?)\z"
# A gap to the winner in seconds ("+13.548").
_GAP = r"^\+([0-9]+(\.[0-9]+)?)\z"
# Laps behind the winner ("+1 lap", "+3 laps").
_LAPS = r"^\+([0-9]+) laps?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lap_seconds(text: str | Column) -> Column:
    """Seconds of a lap time, or null for DNF, DNS, blanks and junk."""
    c = _col(text)
    minutes = F.regexp_extract(c, _LAP, 1)
    seconds = F.regexp_extract(c, _LAP, 2)
    return F.when(c.rlike(_LAP), minutes.cast("double") * 60 + seconds.cast("double"))


def race_seconds(text: str | Column) -> Column:
    """Seconds of a total race time (the winner's cell), else null."""
    c = _col(text)
    h, m, s = (F.regexp_extract(c, _TOTAL, i).cast("double") for i in (1, 2, 3))
    return F.when(c.rlike(_TOTAL), h * 3600 + m * 60 + s)


def gap_seconds(text: str | Column) -> Column:
    """Seconds behind the winner for a ``+s.SSS`` cell, else null."""
    c = _col(text)
    return F.when(c.rlike(_GAP), F.regexp_extract(c, _GAP, 1).cast("double"))


def laps_down(text: str | Column) -> Column:
    """Laps behind the winner for a ``+n lap(s)`` cell, else null."""
    c = _col(text)
    return F.when(c.rlike(_LAPS), F.regexp_extract(c, _LAPS, 1).cast("int"))


def finish_status(text: str | Column) -> Column:
    """``winner``, ``gap``, ``lapped``, or the cell itself (``DNF``, ``DNS``, ``DSQ``); null stays null."""
    c = _col(text)
    return F.when(c.rlike(_TOTAL), F.lit("winner")).when(c.rlike(_GAP), F.lit("gap")) \
        .when(c.rlike(_LAPS), F.lit("lapped")).otherwise(c)
