"""Scalar column expressions shared by the jobs.

Everything here is a native Catalyst expression, so it stays inside whole-stage
code generation. Money stays decimal until the last step; integer ratios are
rounded with integer arithmetic so that results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "int_div", "floor_div", "full_name", "percent_hundredths", "hundredths_to_pct",
    "hundredths_label", "round_half_even_ratio", "line_amount", "relative_gap",
    "parse_timestamp", "hour_of_day", "day_of_week", "day_type", "calendar_day",
    "whole_years", "day_label", "hour_label", "dollar_label", "AMOUNT_TYPE", "MICROS_PER_DAY",
]

# Exact type of quantity * price * (1 - discount): scale 0 + 4 + 2.
AMOUNT_TYPE = "decimal(38,6)"
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a, b) -> Column:
    """Integer division truncated toward zero (SQL ``div``); NULL for a zero divisor."""
    return F.call_function("div", _col(a), _col(b))


def floor_div(a, b) -> Column:
    """Integer division rounded toward minus infinity, for a positive divisor."""
    a, b = _col(a), _col(b)
    return int_div(a - F.pmod(a, b), b)


def full_name(first, last) -> Column:
    """First and last name joined by one space; NULL when either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def percent_hundredths(part, whole) -> Column:
    """100 * part / whole in hundredths of a percent, rounded half away from zero.

    Computed as ``(20000 |part| + |whole|) div (2 |whole|)`` with the sign restored, so
    it is exact for any bigint operands; NULL when whole is 0 or NULL.
    """
    p, w = _col(part).cast("long"), _col(whole).cast("long")
    magnitude = int_div(F.abs(p) * 20000 + F.abs(w), F.abs(w) * 2)
    negative = (p < 0) != (w < 0)
    signed = F.when(negative & (p != 0), -magnitude).otherwise(magnitude)
    return F.when(w != 0, signed)


def hundredths_to_pct(hundredths) -> Column:
    """Hundredths of a percent as a double percentage (1430 -> 14.3)."""
    return _col(hundredths).cast("double") / F.lit(100.0)


def hundredths_label(hundredths) -> Column:
    """Hundredths of a percent as text with one or two decimals and a '%' sign.

    1430 -> '14.3%', 1000 -> '10.0%', 725 -> '7.25%', 5 -> '0.05%'.
    """
    h = _col(hundredths)
    a = F.abs(h)
    whole = int_div(a, F.lit(100))
    frac = F.pmod(a, F.lit(100))
    frac_text = F.when(F.pmod(frac, F.lit(10)) == 0, int_div(frac, F.lit(10)).cast("string")) \
        .otherwise(F.lpad(frac.cast("string"), 2, "0"))
    sign = F.when(h < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(h.isNotNull(), F.concat(sign, whole.cast("string"), F.lit("."), frac_text, F.lit("%")))


def round_half_even_ratio(num, den, digits: int = 1) -> Column:
    """num / den rounded to ``digits`` decimals, ties to the even digit, as a double.

    Works on the exact integers (sum and count), so a tie is a true tie.
    """
    scale = 10 ** digits
    n = _col(num).cast("long") * F.lit(scale)
    d = _col(den).cast("long")
    q = floor_div(n, d)
    rem = n - q * d
    twice = rem * 2
    up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) == 1))
    rounded = F.when(up, q + 1).otherwise(q)
    return F.when(d > 0, rounded.cast("double") / F.lit(float(scale)))


def line_amount(quantity="quantity", price="price", discount="discount") -> Column:
    """quantity * price * (1 - discount), exact decimal, NULL when any factor is NULL."""
    q = _col(quantity).cast("decimal(20,0)")
    return (q * _col(price) * (F.lit(1) - _col(discount))).cast(AMOUNT_TYPE)


def relative_gap(a, b) -> Column:
    """100 * |a - b| / min(a, b) as a double; NULL when the smaller value is 0."""
    a, b = _col(a), _col(b)
    smaller = F.least(a, b)
    return F.when(smaller != 0, F.abs(a - b).cast("double") * 100.0 / smaller.cast("double"))


def parse_timestamp(text, strict: bool = False) -> Column:
    """Text to a zone-less timestamp; empty text is NULL.

    The lenient form gives NULL for text it cannot read; the strict form fails the job.
    """
    t = F.trim(_col(text))
    t = F.when(t != "", t)
    return t.cast("timestamp_ntz") if strict else t.try_cast("timestamp_ntz")


def hour_of_day(ts) -> Column:
    return F.hour(_col(ts))


def day_of_week(ts) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(_col(ts))


def day_type(ts, missing_label: str | None = None) -> Column:
    """'weekday' Monday to Friday, otherwise 'weekend'.

    A missing date counts as 'weekend' (so the two add up to the total) unless
    ``missing_label`` names a separate group for it.
    """
    kind = F.when(F.weekday(_col(ts)) < 5, F.lit("weekday")).otherwise(F.lit("weekend"))
    if missing_label is None:
        return kind
    return F.when(_col(ts).isNull(), F.lit(missing_label)).otherwise(kind)


def calendar_day(ts) -> Column:
    return F.to_date(_col(ts))


def whole_years(start, end) -> Column:
    """floor(floor(elapsed days) / 365.25), in exact integer arithmetic.

    365 days give 0, 366 give 1, 1461 give 4 and minus six hours gives -1.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    days = floor_div(micros, F.lit(MICROS_PER_DAY))
    return floor_div(days * 4, F.lit(1461))


def day_label(day) -> Column:
    """A date as ``2018-03-28``."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def hour_label(hour) -> Column:
    """16 -> '16:00', 9 -> '09:00'."""
    return F.concat(F.lpad(_col(hour).cast("string"), 2, "0"), F.lit(":00"))


def dollar_label(money) -> Column:
    """'$' and the amount rounded half away from zero to cents, with thousands commas.

    1234.5 -> '$1,234.50'; -12 -> '$-12.00'.
    """
    cents = F.round(_col(money).cast("decimal(38,6)"), 2)
    return F.concat(F.lit("$"), F.format_number(cents, 2))
