"""Extract UTC date and time parts from epoch seconds, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# The first second of the year 1 and the last second of the year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def _null_if_out_of_range(epoch: Column) -> Column:
    return F.when(epoch.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), epoch)


def utc_date(epoch: Column) -> Column:
    """Return the UTC date, or null outside the years 1 to 9999."""
    return F.date_from_unix_date(
        F.floor(_null_if_out_of_range(epoch) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(epoch: Column) -> Column:
    """Return the UTC hour of day, or null outside the years 1 to 9999."""
    return (
        F.pmod(_null_if_out_of_range(epoch), SECONDS_PER_DAY) / SECONDS_PER_HOUR
    ).cast("int")
