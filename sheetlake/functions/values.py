"""Column expressions that read report cell text as typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Cells are text as the workbook stores it; these helpers
decide what counts as a number, a level or a report date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetlake.layout import MEASURE_TYPE

# A plain decimal number with an optional exponent. NaN, infinities, hex and
# type suffixes are not numbers in a report.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# The only characters such a number uses.
NUMBER_CHARS = "0123456789eE+-."

# A report date such as 30-SEP-2020 (month name in any case).
REPORT_DATE_PATTERN = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c: Column | str) -> Column:
    """Cell text trimmed of spaces and stripped of thousands separators."""
    return F.replace(F.trim(_col(c)), F.lit(","), F.lit(""))


def _plain_number(txt: Column) -> Column:
    """True when ``txt`` uses only digits, sign, point and exponent characters
    and casts to a double. Together this is the plain decimal form: NaN,
    infinities, hex and type suffixes are refused without a regex per cell."""
    return (F.translate(txt, NUMBER_CHARS, "") == "") & txt.try_cast("double").isNotNull()


def is_number(c: Column | str) -> Column:
    """True when the cell reads as a finite number, false otherwise (also for NULL)."""
    return F.coalesce(_plain_number(number_text(c)), F.lit(False))


def text_double(txt: Column) -> Column:
    """Cleaned cell text (see ``number_text``) as a double, NULL when it is not a finite number."""
    return F.when(F.translate(txt, NUMBER_CHARS, "") == "", txt.try_cast("double"))


def measure_double(c: Column | str) -> Column:
    """The cell as a double, NULL when it does not read as a finite number."""
    return text_double(number_text(c))


def measure_decimal(c: Column | str, data_type: str = MEASURE_TYPE) -> Column:
    """The cell as a decimal; NULL when unreadable or outside the type's range."""
    txt = number_text(c)
    return F.when(_plain_number(txt), txt.try_cast(data_type))


def apply_range_rule(
    txt: Column | str,
    d: Column | str,
    low: float | None = -1.0,
    high: float | None = 1_000_000.0,
    data_type: str = MEASURE_TYPE,
) -> Column:
    """The range rule on a measure given its cleaned text and its double value.

    A value below ``low`` or above ``high`` becomes 0 (tested on the double,
    so huge numbers such as 1e+30, which overflow the decimal type, are
    zeroed rather than lost); the bounds themselves and NULL stay. ``None``
    disables a bound. The first condition reads the double more than once, so
    Spark computes it once per cell and shares it between the branches.
    """
    d = _col(d)
    inside = d.isNotNull()
    if low is not None:
        inside = inside & (d >= F.lit(float(low)))
    if high is not None:
        inside = inside & (d <= F.lit(float(high)))
    return F.when(inside, _col(txt).try_cast(data_type)).when(d.isNotNull(), F.lit(0).cast(data_type))


def bounded_measure(
    c: Column | str,
    low: float | None = -1.0,
    high: float | None = 1_000_000.0,
    data_type: str = MEASURE_TYPE,
) -> Column:
    """Range rule on a raw cell: see ``apply_range_rule``."""
    return apply_range_rule(number_text(c), measure_double(c), low, high, data_type)


def level_value(c: Column | str) -> Column:
    """Column E as an int when it holds an integral number ('3', '3.0'; not '1,3'), else NULL."""
    txt = F.trim(_col(c))
    d = F.when(F.translate(txt, NUMBER_CHARS, "") == "", txt.try_cast("double"))
    integral = (d == F.floor(d)) & (F.abs(d) < F.lit(2147483648.0))
    return F.when(integral, d.cast("int"))


def report_date(c: Column | str) -> Column:
    """Parse DD-MON-YYYY text (month name in any case) to a date; NULL if invalid."""
    txt = F.upper(F.trim(_col(c)))
    return F.when(
        txt.rlike(REPORT_DATE_PATTERN), F.try_to_date(txt, "d-MMM-yyyy")
    )


def date_day(d: Column | str) -> Column:
    """Two-digit day of a date."""
    return F.date_format(_col(d), "dd")


def date_month(d: Column | str) -> Column:
    """Upper-case three-letter month of a date."""
    return F.upper(F.date_format(_col(d), "MMM"))


def date_year(d: Column | str) -> Column:
    """Four-digit year of a date."""
    return F.date_format(_col(d), "yyyy")


def date_text(d: Column | str) -> Column:
    """A date as the report writes it: 30-SEP-2020."""
    return F.upper(F.date_format(_col(d), "dd-MMM-yyyy"))


def portfolio_code(c: Column | str) -> Column:
    """D4 trimmed and upper-cased; NULL when absent or blank."""
    code = F.upper(F.trim(_col(c)))
    return F.when(code != "", code)
