"""Text cells of the result sheets: season years, integer checks, codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code given to a sheet name that no map line resolves.
UNKNOWN = "UNKNOWN"

# The season is the four ASCII digits right after the case-sensitive literal
# "Formula1_" in a sheet's file name; the first such occurrence counts.
_YEAR_PATTERN = "Formula1_([0-9]{4})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_from_file_name(file_name: str | Column) -> Column:
    """Season year of a sheet file, or null when the name carries none."""
    found = F.regexp_extract(_col(file_name), _YEAR_PATTERN, 1)
    return F.when(found != "", found.cast("int"))


def is_ascii_digits(text: str | Column) -> Column:
    """True for a non-empty run of ASCII digits only (null stays null)."""
    return _col(text).rlike(r"^[0-9]+\z")


def ascii_int(text: str | Column, dtype: str = "bigint") -> Column:
    """The cell as an integer when it is ASCII digits only, else null."""
    c = _col(text)
    return F.when(is_ascii_digits(c), c.try_cast(dtype))


def counting_position(text: str | Column) -> Column:
    """A classified finishing place: ASCII digits with value 1 or more, else null.

    ``NC``, ``DQ``, blanks and other text give null.
    """
    value = ascii_int(text, "bigint")
    return F.when(value >= 1, value)


def is_signed_int(text: str | Column) -> Column:
    """True for an optionally signed run of ASCII digits (null stays null)."""
    return _col(text).rlike(r"^[+-]?[0-9]+\z")


def signed_int(text: str | Column, dtype: str = "int") -> Column:
    """The cell as an integer when it is an optionally signed digit run."""
    c = _col(text)
    return F.when(is_signed_int(c), c.try_cast(dtype))


def code_or_unknown(code: str | Column) -> Column:
    """A resolved code, with null and empty codes replaced by ``UNKNOWN``."""
    c = _col(code)
    return F.when(c.isNull() | (c == ""), F.lit(UNKNOWN)).otherwise(c)
