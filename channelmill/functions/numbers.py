"""Parse string-typed metrics and check them for activity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmill.functions.columns import ColumnOrName, as_column

# Spark's casts also accept control characters, hexadecimal floats and suffixes such as "1.5d",
# so strings are validated against these patterns before casting.
_COUNT_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_AMOUNT_PATTERN = r"(?i)\A\s*+(?:[+-]?(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)|nan)\s*+\z"


def parse_count(text: ColumnOrName) -> Column:
    """Parse a signed integer as bigint, or return null. `2.0` and `1e2` are rejected."""
    text = as_column(text)
    return F.when(text.rlike(_COUNT_PATTERN), text.try_cast("bigint"))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a decimal, `nan` or `inf` as double, or return null. Allows exponents, not commas."""
    text = as_column(text)
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast("double"))


def has_activity(sessions: ColumnOrName, revenue: ColumnOrName) -> Column:
    """Return whether either metric is positive, or null if either is null. NaN is not positive."""
    sessions = as_column(sessions)
    revenue = as_column(revenue)
    has_revenue = F.nanvl(revenue.cast("double"), F.lit(0.0)) > 0
    # Unlike OR, addition always propagates nulls, so each argument is parsed only once.
    return (sessions > 0).cast("int") + has_revenue.cast("int") > 0


def has_activity_from_text(sessions: ColumnOrName, revenue: ColumnOrName) -> Column:
    """Return whether string-typed metrics show activity, or null if either fails to parse."""
    return has_activity(parse_count(sessions), parse_amount(revenue))


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the unrounded quotient as double, or null if the divisor is not positive."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    return F.when(divisor > 0, dividend.cast("double") / divisor.cast("double"))
