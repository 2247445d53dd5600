"""Report dates, calendar periods and date ranges."""

from datetime import date, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import ColumnOrName, as_column

# By default, the dashboard covers this date through today.
REPORT_START = date(2025, 1, 1)
TODAY = "today"

DateLike = date | str


def resolve_date(spark: SparkSession, day: DateLike) -> date:
    """Resolve a date, a `YYYY-MM-DD` string or `today` (in the session time zone) to a date."""
    if day == TODAY:
        return spark.sql("SELECT current_date()").first()[0]
    return day if isinstance(day, date) else date.fromisoformat(day)


def date_range(start: date, end: date) -> list[date]:
    """Return every date from `start` to `end`, inclusive."""
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds for time-zone-independent `unix_micros` arithmetic."""
    return duration // timedelta(microseconds=1)


def dash_date(raw_date: ColumnOrName) -> Column:
    """Reformat `YYYYMMDD` as `YYYY-MM-DD` by position only, so `(other)` becomes `(oth-er-)`."""
    year, month, day = (
        F.substring(raw_date, *span) for span in ((1, 4), (5, 2), (7, 2))
    )
    return F.concat(year, F.lit("-"), month, F.lit("-"), day)


def format_compact_date(day: ColumnOrName) -> Column:
    """Format a date as the `YYYYMMDD` string used in reports."""
    return F.replace(as_column(day).cast("string"), F.lit("-"))


def parse_date(raw_date: ColumnOrName) -> Column:
    """Parse a `YYYYMMDD` string, returning null if the date is invalid or before 1900."""
    raw_date = as_column(raw_date)
    # An eight-byte string can only cast to a number this large if every byte is a digit.
    is_well_formed = (F.octet_length(raw_date) == 8) & (
        raw_date.try_cast("int") >= 1900_01_01
    )
    return F.when(is_well_formed, dash_date(raw_date).try_cast("date"))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(day, "month")


def whole_periods(micros: Column, period: timedelta) -> Column:
    """Floor-divide microseconds by `period` using exact integer arithmetic."""
    period_micros = F.lit(to_microseconds(period))
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def utc_day(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(whole_periods(micros, timedelta(days=1)))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)
