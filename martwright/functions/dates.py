"""Local time, durations and reporting periods.

All timestamps here are `timestamp_ntz`. Spark's `date_trunc`, `date_format` and `unix_timestamp`
convert such values through the session time zone, which shifts those that fall into a daylight
saving gap, so this module uses interval arithmetic instead.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    date_format,
    extract,
    lit,
    pmod,
    substring_index,
    try_multiply,
    weekofyear,
)

from martwright.functions import ColumnOrName, as_column
from martwright.settings import LOCAL_ZONE

MICROSECOND = timedelta(microseconds=1)
MICROS_PER_HOUR = timedelta(hours=1) // MICROSECOND
_EPOCH = date(1970, 1, 1)


def moment(value: date) -> Column:
    """Return a `timestamp_ntz` literal; a plain date is treated as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def months_before(day: date, num_months: int) -> date:
    """Return the first day of the month `num_months` months before `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 - num_months, 12)
    return date(year, month + 1, 1)


def epoch_millis(day: date) -> int:
    return (day - _EPOCH) // timedelta(milliseconds=1)


def from_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null if out of range."""
    return moment(_EPOCH) + try_multiply(lit(timedelta(milliseconds=1)), millis)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return call_function("div", as_column(end) - as_column(start), lit(MICROSECOND))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR


def floor_to(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `interval`."""
    remainder = pmod(
        micros_between(moment(_EPOCH), timestamp), lit(interval // MICROSECOND)
    )
    return as_column(timestamp) - lit(MICROSECOND) * remainder


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date").cast("timestamp_ntz")


def to_local(utc: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert UTC to `zone`, either a fixed offset such as '+05:30' or a DST-aware zone name."""
    if zone.startswith(("+", "-")):
        return as_column(utc) + lit(datetime.strptime(zone, "%z").utcoffset())
    return convert_timezone(lit("UTC"), lit(zone), as_column(utc))


def local_seconds(utc: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the local time truncated to whole seconds."""
    return floor_to(to_local(utc, zone), timedelta(seconds=1))


def local_date(utc: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    return to_local(utc, zone).cast("date")


def local_text(utc: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Format the local time as 'yyyy-MM-dd HH:mm:ss', truncating fractional seconds."""
    return substring_index(to_local(utc, zone).cast("string"), ".", 1)


def format_month(day: ColumnOrName, pattern: str = "yyyy-MM") -> Column:
    return date_format(as_column(day).cast("date"), pattern)


def local_month(utc: ColumnOrName) -> Column:
    return format_month(to_local(utc))


def week_label(day: ColumnOrName, iso_year: bool = False) -> Column:
    """Format `day` as 'year/week', using the unpadded ISO week number.

    The marts have always used the calendar year, so 2021-01-01 is '2021/53' and both the first and
    last days of 2019 are '2019/1'. With `iso_year`, each label identifies exactly one week.
    """
    day = as_column(day).cast("date")
    year = extract(lit("YEAROFWEEK"), day) if iso_year else F.year(day)
    return concat(year.cast("string"), lit("/"), weekofyear(day).cast("string"))
