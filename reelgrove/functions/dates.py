"""UTC calendar fields of Unix timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, substring_index, when

SECONDS_PER_DAY = 86_400
LAST_SECOND_OF_9999 = 253_402_300_799


def utc_day(epoch_seconds: Column) -> Column:
    """Return the UTC date, or null outside the years 1970 to 9999."""
    epoch_days = floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int")
    return when(
        epoch_seconds.between(0, LAST_SECOND_OF_9999), date_from_unix_date(epoch_days)
    )


def utc_month(epoch_seconds: Column) -> Column:
    """Return the UTC month as ``YYYY-MM``, or null outside the years 1970 to 9999."""
    return substring_index(utc_day(epoch_seconds).cast("string"), "-", 2)
