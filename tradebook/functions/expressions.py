"""Column expressions shared by the jobs: formats, code lists, money, percentages and the calendar.

All are built from Spark's own functions, so they stay inside generated code and need no Python
at run time.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradebook.sources.schema import LICENSE_NUMBER_FORMAT

MONEY = T.DecimalType(10, 4)
MONEY_TOTAL = T.DecimalType(38, 4)
MONEY_MEAN = T.DecimalType(14, 4)
PERCENT = T.DecimalType(18, 2)
LICENSE_NUMBER = T.DecimalType(20, 0)
QUANTITY_AS_DECIMAL = T.DecimalType(10, 0)
COUNT_AS_DECIMAL = T.DecimalType(20, 0)


def as_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal; constant-folded, so filters on it reach the scan."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast(T.TimestampNTZType())


def date_literal(value: dt.date | str) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    return F.lit(value.isoformat()).cast(T.DateType())


def minus_months(moment: dt.datetime, months: int) -> dt.datetime:
    """Calendar subtraction that keeps the time of day and clamps to the month's last day."""
    index = moment.year * 12 + (moment.month - 1) - months
    year, month = divmod(index, 12)
    day = min(moment.day, calendar.monthrange(year, month + 1)[1])
    return moment.replace(year=year, month=month + 1, day=day)


def matches(column: Column | str, pattern: str) -> Column:
    """Whole-value regular-expression test; a trailing newline does not pass. NULL stays NULL."""
    return F.col(column).rlike(rf"\A(?:{pattern})\z") if isinstance(column, str) else column.rlike(
        rf"\A(?:{pattern})\z"
    )


def one_of(column: Column | str, values: tuple[str, ...] | list[str]) -> Column:
    """Exact membership in a list of codes; NULL stays NULL."""
    column = F.col(column) if isinstance(column, str) else column
    return column.isin(list(values))


def license_number(column: Column | str) -> Column:
    """The number a licence string stands for: trimmed of spaces, an optional sign and digits.

    Anything else, and values too long for 20 digits, give NULL.
    """
    column = F.col(column) if isinstance(column, str) else column
    trimmed = F.trim(column)
    return F.when(matches(trimmed, LICENSE_NUMBER_FORMAT), trimmed.try_cast(LICENSE_NUMBER))


def line_value(quantity: Column | str, price: Column | str) -> Column:
    """Exact quantity times price at four decimals."""
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    price = F.col(price) if isinstance(price, str) else price
    return quantity.cast(QUANTITY_AS_DECIMAL) * price


def whole_percent(part: Column, whole: Column) -> Column:
    """part / whole rounded half up to two places, then times 100 (2 of 3 gives 67.00).

    NULL when whole is 0 or NULL.
    """
    ratio = F.try_divide(part.cast(COUNT_AS_DECIMAL), whole.cast(COUNT_AS_DECIMAL)).cast(T.DecimalType(20, 2))
    return (ratio * F.lit(100)).cast(PERCENT)


def percent_rounded(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to two places; NULL when whole is 0 or NULL."""
    ratio = F.try_divide(part.cast(COUNT_AS_DECIMAL) * F.lit(100), whole.cast(COUNT_AS_DECIMAL))
    return ratio.cast(PERCENT)


def mean_half_up(total: Column, count: Column, scale: int = 4) -> Column:
    """total / count rounded half up (away from zero) to `scale` places, exactly.

    Spark's decimal division rounds the quotient to a few places first, and rounding that again
    can move a value across the half; here the quotient is an integer division of the total in
    units of 10^-scale, corrected by its remainder. `total` must have at most `scale` decimals.
    """
    whole = T.DecimalType(38, 0)
    units = (total * F.lit(10**scale)).cast(whole)
    weight = count.cast(whole)
    q0 = F.floor(units / weight).cast(whole)
    r0 = units - q0 * weight
    q = q0 - F.when(r0 < 0, 1).otherwise(0) + F.when(r0 >= weight, 1).otherwise(0)
    r = units - q * weight
    up = F.when(units >= 0, F.lit(2) * r >= weight).otherwise(F.lit(2) * r > weight)
    rounded = q + F.when(up, 1).otherwise(0)
    result = (rounded.cast(whole) * F.lit(10 ** -scale).cast(T.DecimalType(scale + 1, scale))).cast(
        T.DecimalType(14, scale)
    )
    return F.when(weight != 0, result)


def money_mean(column: Column | str) -> Column:
    """Mean of a money column, rounded half up to four places."""
    column = F.col(column) if isinstance(column, str) else column
    return mean_half_up(F.sum(column), F.count(column))


def weighted_money_mean(value_times_weight: Column, weight: Column) -> Column:
    """sum(w * p) / sum(w), rounded half up to four places."""
    return mean_half_up(F.sum(value_times_weight), F.sum(weight))


def in_year_of(column: Column | str, as_of: dt.datetime) -> Column:
    """Same calendar year as `as_of`, written as a range so that it reaches the parquet scan."""
    column = F.col(column) if isinstance(column, str) else column
    start = dt.datetime(as_of.year, 1, 1)
    end = dt.datetime(as_of.year + 1, 1, 1)
    return (column >= ts_literal(start)) & (column < ts_literal(end))


def month_from(column: Column | str, as_of: dt.datetime, months_back: int = 6) -> Column:
    """Month number at least that of `as_of` minus `months_back`, in any year."""
    column = F.col(column) if isinstance(column, str) else column
    return F.month(column) >= F.lit(as_of.month - months_back)


def month_until(column: Column | str, as_of: dt.datetime, months_back: int = 6) -> Column:
    """Month number at most that of `as_of` minus `months_back`, in any year."""
    column = F.col(column) if isinstance(column, str) else column
    return F.month(column) <= F.lit(as_of.month - months_back)


def in_trailing_months(column: Column | str, as_of: dt.datetime, months: int) -> Column:
    """The window (as_of - months, as_of], time of day kept."""
    column = F.col(column) if isinstance(column, str) else column
    return (column > ts_literal(minus_months(as_of, months))) & (column <= ts_literal(as_of))


def count_where(condition: Column) -> Column:
    return F.count(F.when(condition, F.lit(1)))
