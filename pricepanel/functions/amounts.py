"""Column expressions for amount text and exact decimal price arithmetic.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Division and multiplication narrow their operands first:
Spark types ``decimal(38,9) / decimal(38,9)`` as ``decimal(38,6)``, which
rounds the quotient before the final two-place rounding and can flip a cent.
Narrowed operands keep the quotient at 17 places and the product exact. What an
operand has beyond that is divided or multiplied apart, so amounts have no limit
but that of the decimal type.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pricepanel.config import NUM

# A plain decimal number: optional minus, digits, optional point and digits.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
# The same, with surrounding white space allowed.
PADDED_NUMBER = r"^\s*-?[0-9]+(\.[0-9]+)?\s*$"
# Amount text written with a decimal comma: 1-3 digits, groups of a point and
# three digits, a comma and one or two digits.
DECIMAL_COMMA = r"^-?[0-9]{1,3}(\.[0-9]{3})*,[0-9]{1,2}$"
# Cell text of a date as the workbooks write it.
CELL_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

_AMOUNT = DecimalType(21, 9)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def amount_text(c: Column | str) -> Column:
    """Amount text with every comma deleted (a literal replace, no regex)."""
    return F.replace(_col(c), F.lit(","), F.lit(""))


def is_plain_number(c: Column | str) -> Column:
    """True when the text, commas deleted and white space trimmed, is a plain decimal number."""
    return amount_text(c).rlike(PADDED_NUMBER)


def parse_amount(c: Column | str) -> Column:
    """Amount text to ``decimal(38,9)``: commas are thousands separators.

    ``1,234.5`` is 1234.5, ``1.234,56`` is 1.23456 and junk such as ``-`` or
    ``n.a.`` is NULL. The pattern allows surrounding white space, which the
    cast trims, so the text is scanned once by the regex and once by the cast.
    """
    s = amount_text(c)
    return F.when(s.rlike(PADDED_NUMBER), s.try_cast(NUM)).cast(NUM)


def parse_failed(c: Column | str) -> Column:
    """True for non-NULL text that :func:`parse_amount` turns into NULL."""
    return _col(c).isNotNull() & parse_amount(c).isNull()


def is_decimal_comma(c: Column | str) -> Column:
    """True for amount text written with a decimal comma, such as ``1.234,56``."""
    return _trim_space(_col(c)).rlike(DECIMAL_COMMA)


def decimal_comma_value(c: Column | str) -> Column:
    """The value a decimal-comma text means: points are thousands, the comma the point."""
    s = F.regexp_replace(F.regexp_replace(_trim_space(_col(c)), r"\.", ""), ",", ".")
    return s.try_cast(NUM)


def round_numeric(x: Column, places: int) -> Column:
    """Round half away from zero and keep the ``decimal(38,9)`` type."""
    return F.round(x, places).cast(NUM)


def rounded_quotient(a: Column, b: Column, places: int) -> Column:
    """``a / b`` rounded half away from zero, exact for amounts of any size.

    A quotient of two wide decimals keeps six places only. So the remainder, which is
    smaller than ``b``, is divided by itself, and the whole part is added to it. Only for
    a ``b`` of a trillion or more is the quotient rounded from its first six places.
    """
    a, b = a.cast(NUM), b.cast(NUM)
    part = (a % b).cast(_AMOUNT) / b.cast(_AMOUNT)
    whole = F.round(a / b - part, 0).cast(DecimalType(29, 0))
    return F.when(F.abs(b) < 10**12, (whole + F.round(part, places)).cast(NUM)).otherwise(F.round(a / b, places).cast(NUM))


def convert_currency(amount: Column, rate: Column, in_euros: Column) -> Column:
    """Amount in euros: euro amounts pass unrounded, others are divided by the rate
    and rounded to two places. A NULL rate gives NULL for converted amounts.
    """
    return F.when(in_euros, amount).otherwise(rounded_quotient(amount, rate, 2)).cast(NUM)


def invert_rate(rate: Column) -> Column:
    """Units per euro to euros per unit, rounded to five places."""
    return rounded_quotient(F.lit(1), rate, 5)


def fail_on_zero_rate(rate: Column) -> Column:
    """The rate itself, raising an error on a zero rate whatever the ANSI setting."""
    return F.when(rate == 0, F.raise_error(F.lit("zero exchange rate cannot be converted"))).otherwise(rate)


def gross_from_parts(net: Column, excise: Column, vat: Column) -> Column:
    """``(net + excise) * (1 + vat / 100)``, exact, rounded to two places.

    The product with 100 + VAT is the price in cents. Both operands are split into whole
    billions and a rest, and only the product of the rests has a fraction to round.
    """
    addend, whole = DecimalType(37, 9), DecimalType(38, 0)
    rests, billions = [], []
    for x in (net.cast(addend) + excise.cast(addend), F.lit(100) + vat.cast(addend)):
        rests.append((x % F.lit(10**9)).cast(DecimalType(18, 9)))
        billions.append(((x - rests[-1]) / F.lit(10**9)).cast(DecimalType(20, 0)))
    shifted = [(r * F.lit(10**9)).cast(DecimalType(18, 0)) for r in rests]
    cents = (
        F.round(rests[0] * rests[1], 0).cast(whole)
        + (billions[0] * shifted[1]).cast(whole)
        + (billions[1] * shifted[0]).cast(whole)
        + ((billions[0] * billions[1]).cast(DecimalType(19, 0)) * F.lit(10**18)).cast(whole)
    )
    return (cents * F.lit(Decimal("0.01"))).cast(NUM)


def impute_gross(gross: Column, net: Column, excise: Column, vat: Column) -> Column:
    """Fill a NULL gross price from its parts; any NULL part leaves it NULL."""
    return F.coalesce(gross, gross_from_parts(net, excise, vat)).cast(NUM)


def resolve_currency(rate: Column, national: Column) -> Column:
    """``EUR`` when the rate equals 1, else the national currency (also for NULL rates)."""
    return F.when(rate == 1, F.lit("EUR")).otherwise(national)


def parse_flag(c: Column | str) -> Column:
    """True only for the exact text ``True``; NULL and anything else give false."""
    return _col(c).eqNullSafe(F.lit("True"))


def parse_cell_date(c: Column | str) -> Column:
    """Date part of ``YYYY-MM-DD HH:MM:SS`` cell text; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(CELL_DATETIME), F.to_date(F.substring(c, 1, 10)))


def parse_int_strict(c: Column | str, what: str = "value") -> Column:
    """Integer the text spells; NULL and text that is not an integer fail the job."""
    c = _col(c)
    s = _trim_space(c)
    ok = s.rlike(r"^[+-]?[0-9]+$")
    return F.when(ok, s.cast("long")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), F.coalesce(c, F.lit("NULL")))).cast("long")
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """The instant 00:00 UTC of a date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * 86_400)


def utc_timestamp(text: str) -> Column:
    """A ``YYYY-MM-DD HH:MM:SS`` literal read as UTC, whatever the session time zone."""
    return F.lit(text if ("+" in text[10:] or text.endswith("Z")) else f"{text}+00:00").cast("timestamp")
