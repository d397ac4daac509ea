"""NULL handling, rounding and text cleaning shared by the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(predicate: Column) -> Column:
    """A derived flag is false, never NULL, when its test is unknown."""
    return F.coalesce(predicate, F.lit(False))


def nz(col: Column) -> Column:
    """NULL counts as 0."""
    return F.coalesce(col, F.lit(0))


def ratio(numerator: Column, denominator: Column, scale: int,
          precision: int = 18) -> Column:
    """Exact decimal quotient rounded half up to ``scale`` places.

    NULL when the denominator is NULL or 0.
    """
    quotient = F.when(denominator != 0, numerator / denominator)
    return F.round(quotient, scale).cast(f"decimal({precision},{scale})")


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs stay."""
    return F.btrim(col, F.lit(" "))


def clean_code(col: Column) -> Column:
    """Trim spaces and upper-case, the normal form of codes and statuses."""
    return F.upper(trim_spaces(col))
