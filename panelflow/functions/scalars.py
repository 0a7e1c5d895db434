"""Scalar column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never raise under ANSI mode: bad input becomes null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that a CSV feed uses to mean "no value" (the usual defaults of
# CSV readers), matched on the exact text.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# A decimal number with optional sign, point and exponent, surrounded by
# optional white space.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# A calendar day written year-month-day, the month and day with one or two digits.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

_INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column) -> Column:
    """The text of ``c``, or null when it is one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def parse_number(c: str | Column) -> Column:
    """Lenient text to double.

    The trimmed text must be a decimal number; anything else (junk, tokens,
    ``1,5``, ``inf``, ``NaN``) becomes null, and so does a value that
    overflows to infinity.
    """
    c = _col(c)
    # The pattern only accepts; the cast (which trims the same white space)
    # converts. A match test is several times cheaper than an extraction.
    value = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INF), value)


def parse_date(c: str | Column, fmt: str = "yyyy-M-d") -> Column:
    """Lenient text to date: real calendar days written ``yyyy-M-d``; anything else is null."""
    c = _col(c)
    if fmt == "yyyy-M-d":
        # The cast reads this form too, several times faster than a format.
        return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))
    return F.try_to_date(c, fmt)


def rate_per(num: str | Column, den: str | Column, per: float = 100000.0) -> Column:
    """``num / den * per``; null when the denominator is null or zero."""
    return F.try_divide(_col(num), _col(den)) * F.lit(per)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``; null when either side is null or the denominator is zero."""
    return F.try_divide(_col(num), _col(den))


def latest_date(*cols: str | Column) -> Column:
    """Row-wise latest of several dates, skipping nulls."""
    return F.greatest(*[_col(c) for c in cols])


def format_date(c: str | Column, fmt: str = "dd/MM/yyyy") -> Column:
    """Date to text; null stays null."""
    return F.date_format(_col(c), fmt)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Scale, round half to even with ``rint`` and unscale.

    This matches NumPy-style rounding of metrics: 0.125 gives 0.12 and
    23/40 gives 0.57, where ``round``/``bround`` on decimals would not.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_share(c: str | Column, digits: int = 2) -> Column:
    """Round half to even on the exact binary value (Python's ``round``).

    ``format_number`` formats the exact binary expansion of the double, so
    1.005 (stored just below 1.005) gives 1.0.
    """
    return F.regexp_replace(F.format_number(_col(c), digits), ",", "").cast("double")


def truncate_int(c: str | Column) -> Column:
    """Double to long, toward zero; null when out of range."""
    return _col(c).try_cast("long")
