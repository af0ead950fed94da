"""Parsing of raw CSV text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from immunotally.schema import MISSING_TOKENS

# A decimal number with optional sign, fraction and exponent, such as
# "1200.0", "-12" or "1e4".
_DECIMAL_TEXT = r"^([+-]?)0*(?=[0-9.])([0-9]*)\.?([0-9]*)(?<=[0-9.])(?:[eE]([+-]?[0-9]+))?\z"
_PLAIN_TEXT = r"^[+-]?[0-9]{1,18}\z"


def is_missing(c: Column) -> Column:
    """True when the field is null or one of the missing-value tokens."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def missing_to_null(c: Column) -> Column:
    """The field's text, or null when it is missing."""
    return F.when(~is_missing(c), c)


def _exact(text: Column) -> Column:
    """The bigint that a decimal number's text equals, or null."""
    def piece(i: int) -> Column:
        return F.regexp_extract(text, _DECIMAL_TEXT, i)

    # Digits are moved across the point as text, so that none is rounded away.
    digits = F.concat(piece(2), piece(3))
    shift = F.when(piece(4) == "", 0).otherwise(piece(4).try_cast("int")) - F.length(piece(3))
    kept = F.greatest(F.length(digits) + F.least(shift, F.lit(0)), F.lit(0))
    whole = F.substring(digits, F.lit(1), kept)
    rest = F.substring(digits, kept + 1, F.length(digits))
    number = F.concat(piece(1), F.lit("0"), whole, F.repeat(F.lit("0"), F.greatest(F.least(shift, F.lit(20)), F.lit(0))))
    return F.when(text.rlike(_DECIMAL_TEXT) & text.rlike("[0-9]") & rest.rlike(r"^0*\z"),
                  number.try_cast("decimal(38,0)").try_cast("bigint"))


def whole_number(c: Column) -> tuple[Column, Column]:
    """Parse text as a whole number.

    Returns ``(value, invalid)``: ``value`` is the bigint when the text, after
    trimming spaces, is a decimal number equal to a whole number that fits in a
    bigint; ``invalid`` is true when the field is present but not such a
    number. Missing fields give a null value and ``invalid`` false.
    """
    text = F.trim(c)
    # Few fields need the long way. As a function over an array it stays out of the code that Spark
    # generates for a row, which would grow beyond what the JVM compiles with several such fields.
    value = F.when(text.rlike(_PLAIN_TEXT), text.try_cast("bigint")).otherwise(F.get(F.transform(F.array(text), _exact), F.lit(0)))
    present = ~is_missing(c)
    return F.when(present, value), present & value.isNull()
