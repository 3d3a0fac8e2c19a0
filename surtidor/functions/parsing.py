"""Typed parsing of feed text: ids, decimal prices, lenient integers and report dates.

Every parser is a JVM-side column expression, so it stays inside whole-stage codegen, and
none of them throws on bad input: text that does not have the expected shape gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent ('22.49', '-1', '2.31e1').
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# An optional sign and digits, optionally followed by '.' and digits ('01234', '44100.0').
LENIENT_INT_PATTERN = r"^([+-]?\d+)(\.\d+)?\z"
# Day-first report dates with a four-digit year ('5/3/2016', '05/03/2016').
DAY_FIRST_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
# ISO dates ('2016-03-05').
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


# White space removed at both ends of a text: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_outer_space(c: Column) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def to_int32(c: Column) -> Column:
    """Narrow an integral id to 32 bits; NULL when it does not fit."""
    return F.when(c.between(INT32_MIN, INT32_MAX), c.cast("int"))


def parse_decimal(c: Column) -> Column:
    """Read decimal text as DOUBLE; NULL unless the trimmed text is a plain decimal number."""
    t = strip_outer_space(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_float32(c: Column) -> Column:
    """Read decimal text as a 32-bit float (the staged type of prices and coordinates)."""
    return parse_decimal(c).cast("float")


def parse_lenient_int(c: Column) -> Column:
    """Integer part of '01234', ' 44100.0 ' or '-7'; NULL for 'S/N', '', '.5' or beyond 32 bits."""
    t = strip_outer_space(c)
    return F.when(t.rlike(LENIENT_INT_PATTERN), F.regexp_extract(t, LENIENT_INT_PATTERN, 1).try_cast("int"))


def parse_report_date(c: Column) -> Column:
    """Report date: day/month/four-digit year first, else ISO year-month-day.

    Impossible dates such as 31/02/2016, two-digit years, words and empty text give NULL.
    """
    t = strip_outer_space(c)
    day_first = F.when(
        t.rlike(DAY_FIRST_DATE_PATTERN),
        F.try_to_date(
            F.concat_ws(
                "-",
                F.regexp_extract(t, DAY_FIRST_DATE_PATTERN, 3),
                F.lpad(F.regexp_extract(t, DAY_FIRST_DATE_PATTERN, 2), 2, "0"),
                F.lpad(F.regexp_extract(t, DAY_FIRST_DATE_PATTERN, 1), 2, "0"),
            ),
            "yyyy-MM-dd",
        ),
    )
    iso = F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    return F.coalesce(day_first, iso)


def classify_fuel(product: Column) -> Column:
    """'diesel' for exactly 'diesel'; anything else, NULL included, is 'gasolina'."""
    return F.when(product == F.lit("diesel"), F.lit("diesel")).otherwise(F.lit("gasolina"))
