"""Scalar column expressions for claims.

Everything here compiles to JVM expressions inside whole-stage codegen; there is
no Python UDF on any path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and quantities are summed as decimals so a total does not depend on the
# order in which partitions are combined.
DECIMAL_SUM_TYPE = "decimal(38,10)"

# Above this magnitude a double has no tenth decimal left to round.
_ROUNDING_LIMIT = 9e5

# The one timestamp layout of delivered claim files, without zone.
_CLAIM_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$"

# Text that counts as a decimal number inside a numeric JSON field.
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """True when quantity and price are both present, not NaN and not negative.

    Zero is valid. Spark orders NaN above every number, so ``NaN >= 0`` holds and
    NaN needs its own test. The result is never null.
    """
    q, p = _col(quantity), _col(price)
    return (
        q.isNotNull() & ~F.isnan(q) & (q >= 0) & p.isNotNull() & ~F.isnan(p) & (p >= 0)
    )


def is_invalid(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Exact complement of :func:`is_valid`."""
    return ~is_valid(quantity, price)


def exact_sum(c: str | Column) -> Column:
    """Sum of doubles that does not depend on the order of the rows; null without values.

    Values below 1e17 are added as decimals with ten places and larger ones as whole numbers, which
    loses nothing. An infinite value makes the sum infinite. Only finite values from 1e30 on are
    added as doubles, whose last digit may depend on the order.
    """
    x = _col(c).cast("double")
    size = F.abs(x)
    parts = [
        F.sum(F.when(size < F.lit(1e17), x).cast(DECIMAL_SUM_TYPE)),
        F.sum(F.when((size >= F.lit(1e17)) & (size < F.lit(1e30)), x).cast("decimal(38,0)")),
        F.sum(F.when(size >= F.lit(1e30), x)),
    ]
    small, large, rest = (F.coalesce(part.cast("double"), F.lit(0.0)) for part in parts)
    return F.when(F.count(x) > 0, small + large + rest)


def round_half_up_10(c: str | Column) -> Column:
    """Round half away from zero to ten decimals.

    This removes float noise, so 0.3 and 0.29999999999999993 become equal.
    """
    x = _col(c)
    rounded = F.signum(x) * F.floor(F.abs(x) * F.lit(1e10) + F.lit(0.5)) / F.lit(1e10)
    return F.when(F.abs(x) < F.lit(_ROUNDING_LIMIT), rounded).otherwise(x)


def unit_price(total: str | Column, quantity: str | Column, rounded: bool = True) -> Column:
    """``total / quantity`` as a double; null for a zero divisor or a non-finite quotient."""
    q = F.try_divide(_col(total).cast("double"), _col(quantity).cast("double"))
    q = F.when(F.abs(q) < F.lit(float("inf")), q)
    return round_half_up_10(q) if rounded else q


def trim_white_space(c: str | Column) -> Column:
    """Text without leading and trailing characters that Unicode counts as white space."""
    return F.regexp_replace(_col(c), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that sorts can put both last."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def zero_normalized(c: str | Column) -> Column:
    """-0.0 becomes 0.0 so the two fall into one group."""
    x = _col(c)
    return F.when(x == 0, F.lit(0.0)).otherwise(x)


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp.

    The calendar fields are read as a UTC time, so the result never depends on the
    session time zone (a wall time that a daylight-saving change skips locally is
    still valid).
    """
    x = _col(c)
    utc = F.make_timestamp_ltz(
        F.year(x), F.month(x), F.dayofmonth(x), F.hour(x), F.minute(x), F.date_part(F.lit("SECOND"), x), F.lit("UTC")
    )
    return F.unix_micros(utc)


def epoch_millis(c: str | Column) -> Column:
    """Whole milliseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return F.floor(epoch_micros(c) / F.lit(1000))


def week_start(c: str | Column) -> Column:
    """Monday of the ISO week holding the timestamp, as a date."""
    return F.date_trunc("week", _col(c)).cast("date")


def month_start(c: str | Column) -> Column:
    """First day of the calendar month holding the timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def parse_number_text(c: str | Column) -> Column:
    """A JSON number, or a string holding a decimal number, as a double; other text is null.

    ``c`` is a field parsed as text: a JSON number arrives as its literal (``2.0``) and
    a JSON string as its content (``15``). Words such as ``NaN``, ``N/A`` or ``x``
    give null.
    """
    raw = _col(c)
    return F.when(raw.rlike(_NUMBER_PATTERN), raw.try_cast("double"))


def parse_claim_time(c: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text as a zone-less timestamp; null if unreadable."""
    text = _col(c)
    parts = [F.regexp_extract(text, _CLAIM_TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    return F.when(text.rlike(_CLAIM_TIME_PATTERN), F.try_make_timestamp_ntz(*parts))


def relative_close(a: str | Column, b: str | Column, tolerance: float = 1e-9) -> Column:
    """True when both are null, or both are set and equal within ``tolerance`` relative."""
    x, y = _col(a), _col(b)
    close = F.abs(x - y) <= F.lit(tolerance) * F.greatest(F.abs(x), F.abs(y))
    return (x.isNull() & y.isNull()) | (x.isNotNull() & y.isNotNull() & ((x == y) | close))
