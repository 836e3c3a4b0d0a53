"""Whole-column transforms of the cleaning and key-building steps.

Each function takes and returns a ``Column`` made only of built-in
expressions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Masked VIN: the first six characters are replaced by this text.
VIN_MASK = "xxxxxx"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_pad(c: Column | str, width: int) -> Column:
    """Left-pad with '0' to ``width`` characters; longer values are kept whole."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.lit(width), F.length(c)), "0")


def county_from_label(c: Column | str) -> Column:
    """Text before the first comma of a 'County, ST' label; null if that is empty."""
    return F.nullif(F.regexp_extract(_col(c), r"^([^,]+)", 1), F.lit(""))


def state_from_label(c: Column | str) -> Column:
    """Text after the last comma, without trailing '*' and leading blanks; null without a comma."""
    tail = F.nullif(F.regexp_extract(_col(c), r",([^,]+)$", 1), F.lit(""))
    return F.regexp_replace(F.regexp_replace(tail, r"\*+$", ""), r"^\s+", "")


INTEGER_TEXT_PATTERN = r"^\s*[-+]?[0-9]+\s*$"


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optionally signed integer."""
    return _col(c).rlike(INTEGER_TEXT_PATTERN)


def scaled_income(c: Column | str, divisor: int = 100, fail_message: str | None = None) -> Column:
    """Integer text divided by ``divisor`` as an exact decimal with two places.

    With ``fail_message`` a non-integer value stops the job, as the income load
    must not publish a partial table; without it such values become null.
    """
    c = _col(c)
    value = F.trim(c).cast("decimal(38,0)") / F.lit(divisor)
    value = value.cast("decimal(20,2)")
    if fail_message is None:
        return F.when(is_integer_text(c), value)
    return F.when(is_integer_text(c), value).otherwise(F.raise_error(F.concat(F.lit(fail_message), F.coalesce(c, F.lit("null")))))


def integer_text(c: Column | str) -> Column:
    """A code as plain integer text: '06103' -> '6103', 98101 -> '98101', '43.0' -> '43'.

    Goes through a decimal so that text with a fractional zero is accepted
    and large numbers never print in exponent form.
    """
    return _col(c).cast("string").cast("decimal(38,6)").cast("long").cast("string")


def mask_vin(c: Column | str) -> Column:
    """Replace the first six characters with the mask; shorter values stay as they are."""
    return F.regexp_replace(_col(c), r"^.{6}", VIN_MASK)


def longitude_from_point(c: Column | str) -> Column:
    """First negative decimal number of a 'POINT (lon lat)' text, as decimal(10,6)."""
    text = F.regexp_extract(_col(c), r"(-\d+\.\d+)", 1)
    return F.nullif(text, F.lit("")).try_cast("decimal(20,6)")


def latitude_from_point(c: Column | str) -> Column:
    """First unsigned decimal number preceded by a space, as decimal(10,6)."""
    text = F.regexp_extract(_col(c), r" (\d+\.\d+)", 1)
    return F.nullif(text, F.lit("")).try_cast("decimal(20,6)")


def format_key(prefix: str, number: Column | str, digits: int) -> Column:
    """'vm' + 4 digits etc.; numbers wider than ``digits`` keep every digit."""
    if digits <= 1:
        return F.format_string(f"{prefix}%d", _col(number))
    return F.format_string(f"{prefix}%0{digits}d", _col(number))


def vehicle_label(year: Column | str, make: Column | str, model: Column | str) -> Column:
    """'2020 TESLA MODEL 3': the parts joined by single spaces, null parts skipped."""
    return F.concat_ws(" ", _col(year), _col(make), _col(model))
