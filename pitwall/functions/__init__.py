"""Column expressions shared by the plans. All are built-in Spark SQL functions,
so they stay inside whole-stage code generation."""

from pitwall.functions.text import (
    UNKNOWN,
    ascii_int,
    counting_position,
    is_ascii_digits,
    is_signed_int,
    signed_int,
    year_from_file_name,
)
from pitwall.functions.points import POINTS_BY_POSITION, points_for

__all__ = [
    "UNKNOWN",
    "POINTS_BY_POSITION",
    "ascii_int",
    "counting_position",
    "is_ascii_digits",
    "is_signed_int",
    "points_for",
    "signed_int",
    "year_from_file_name",
]
