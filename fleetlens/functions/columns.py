"""Column expressions shared by every layer.

All are built from native Spark SQL functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A JSON object or array starts with one of these characters once serialised.
_NESTED_PREFIXES = ("{", "[")
# Decimal numbers with optional sign, fraction and exponent.
_NUMERIC_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# How a number with a point or an exponent reads after parsing.
_REWRITTEN_NUMBER = r"^-?\d+\.\d+(E-?\d+)?\z"
# Whole numbers with optional sign.
_INTEGER_TEXT = r"^[+-]?\d+\z"
# ISO-8601 UTC datetime: date, 'T', time, optional fraction, then 'Z'.
_ISO_UTC_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"
# Calendar date written exactly as year-month-day.
_ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
# Unicode white space (the White_Space property): tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WHITE_SPACE = "".join(
    chr(c)
    for c in (
        *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
        0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)


def parse_document(data: Column, keys: Sequence[str]) -> Column:
    """Parse a JSON document once into a struct of the named top-level members, as text.

    Select it into its own column before reading its fields: the optimizer
    keeps an expensive parse in its own projection, so the document is parsed
    once per row rather than once per field. Text after the document makes it
    unparsable.
    """
    whole = F.when(F.rtrim(data, F.lit(" \t\r\n")).endswith("}"), data)
    return F.from_json(whole, T.StructType([T.StructField(k, T.StringType()) for k in keys]))


def scalar_text(document: Column, data: Column, key: str) -> Column:
    """Text of one top-level scalar member of a parsed document.

    A missing key, a JSON null, an object, an array or an unparsable document
    gives NULL; a string gives its unescaped text and a number or boolean its
    literal. Only values that look nested are parsed again (as a variant) to
    tell a real object or array from a string that merely starts with a
    brace, so the common path costs nothing extra.
    """
    text = document.getField(key)
    looks_nested = text.startswith(_NESTED_PREFIXES[0]) | text.startswith(_NESTED_PREFIXES[1])
    value_type = F.schema_of_variant(F.variant_get(F.try_parse_json(data), f"$.{key}", "variant"))
    return F.when(
        looks_nested, F.when(value_type == F.lit("STRING"), text)
    ).otherwise(text)


def number_as_sent(text: Column, data: Column, key: str) -> Column:
    """The text of a top-level member, with a number spelled as in the document.

    Parsing rewrites numbers that have a point or an exponent: 1.10 becomes 1.1.
    Such a text is replaced by the document's own spelling: the first number
    under that key, at any depth, that is equal to it. Text in quotes stays.
    """
    pattern = rf'"{re.escape(key)}"\s*:\s*(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*[,}}]'
    value = text.try_cast(T.DoubleType())
    sent = F.filter(F.regexp_extract_all(data, F.lit(pattern), F.lit(1)), lambda number: number.try_cast(T.DoubleType()) == value)
    quoted = F.schema_of_variant(F.variant_get(F.try_parse_json(data), f"$.{key}", "variant")) == "STRING"
    return F.when(text.rlike(_REWRITTEN_NUMBER) & ~quoted, F.coalesce(F.get(sent, 0), text)).otherwise(text)


def clean_text(col: Column, lower: bool = True, empty_to_null: bool = True) -> Column:
    """Trim Unicode white space at both ends, optionally lowercase and null out ''."""
    out = F.btrim(col, F.lit(WHITE_SPACE))
    if lower:
        out = F.lower(out)
    if empty_to_null:
        out = F.nullif(out, F.lit(""))
    return out


def iso_to_local(col: Column, timezone: str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.f]Z`` as UTC and return local wall clock.

    Anything else (offsets, bare dates, impossible dates, blanks) gives NULL.
    """
    # Once the shape is checked, 'T' becomes a space and the final 'Z' goes.
    utc_wall = F.when(
        col.rlike(_ISO_UTC_TEXT), F.translate(col, "TZ", " ").try_cast(T.TimestampNTZType())
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_wall)


def instant_to_local(col: Column, timezone: str) -> Column:
    """An instant (zoned timestamp) as local wall clock; assumes a UTC session."""
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), col.cast(T.TimestampNTZType()))


def to_double(col: Column) -> Column:
    """Double from numeric text, else NULL."""
    return F.when(col.rlike(_NUMERIC_TEXT), col.try_cast(T.DoubleType()))


def to_bigint(col: Column) -> Column:
    """64-bit integer only from text of an optional sign and digits, else NULL."""
    return F.when(col.rlike(_INTEGER_TEXT), col.try_cast(T.LongType()))


def to_boolean(col: Column) -> Column:
    """True or false written in any letter case, else NULL."""
    lowered = F.lower(col)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def to_date_strict(col: Column) -> Column:
    """A date only from text that is exactly YYYY-MM-DD and a real day, else NULL."""
    return F.when(col.rlike(_ISO_DATE_TEXT), col.try_cast(T.DateType()))


def flag(condition: Column) -> Column:
    """True where the condition holds, false otherwise (never NULL)."""
    return F.coalesce(condition, F.lit(False))


def discount(kind: Column, amount: Column, base: Column) -> Column:
    """Discount of a promotion: fixed amount, or a whole percent of ``base``; else 0."""
    return (
        F.when(kind == "fixed", amount)
        .when(kind == "percentage", amount / F.lit(100.0) * base)
        .otherwise(F.lit(0.0))
    )


def to_eur(amount: Column, rate: Column) -> Column:
    """Amount times its euro rate; the amount unchanged where no rate is known."""
    return F.when(rate.isNull(), amount).otherwise(amount * rate)


def round_half_away(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero.

    The double is first snapped to nine decimals, which removes the noise
    that summing in a different order (another partitioning) leaves in the
    last bits, so a value such as 83.295 rounds the same way every run. A
    value too large for that has no decimals worth rounding and stays as it is.
    """
    snapped = col.try_cast(T.DecimalType(38, 9))
    return F.coalesce(F.round(snapped, places).cast(T.DoubleType()), col)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division that gives NULL on a zero or NULL divisor."""
    return F.try_divide(numerator.cast(T.DoubleType()), denominator.cast(T.DoubleType()))


def boundaries_between(start: Column, end: Column, unit: str) -> Column:
    """Number of ``unit`` boundaries crossed from start to end (may be negative).

    Both ends are truncated to the unit and then differenced, so 10:59 to
    11:01 is one hour. Works on wall-clock timestamps or dates without
    reference to any time zone. Units: minute, hour, day, week (weeks start
    on Sunday), month.
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast(T.LongType())
    if unit == "day":
        return days
    if unit == "hour":
        return days * 24 + (F.hour(end) - F.hour(start))
    if unit == "minute":
        return days * 1440 + (F.hour(end) * 60 + F.minute(end)) - (
            F.hour(start) * 60 + F.minute(start)
        )
    if unit == "week":
        return (
            F.datediff(week_start(F.to_date(end)), week_start(F.to_date(start))) / F.lit(7)
        ).cast(T.LongType())
    if unit == "month":
        return (
            (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))
        ).cast(T.LongType())
    raise ValueError(f"unsupported unit: {unit}")


def week_start(date: Column) -> Column:
    """The Sunday that starts the week of ``date``."""
    return F.date_sub(date, F.dayofweek(date) - 1)


def period_start(date: Column, unit: str) -> Column:
    """First day of the day, Sunday-started week, month, quarter or year of ``date``."""
    if unit == "day":
        return date
    if unit == "week":
        return week_start(date)
    if unit in ("month", "quarter", "year"):
        return F.trunc(date, unit)
    raise ValueError(f"unsupported unit: {unit}")
