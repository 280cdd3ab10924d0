"""UTC time conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, pmod, unix_micros, unix_seconds

_SECONDS_PER_DAY = 86_400
_MAX_EPOCH_SECONDS = 253_402_300_799


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to integer epoch seconds, rounding half to even."""
    seconds = unix_seconds(timestamp)
    micros = pmod(unix_micros(timestamp), lit(1_000_000))
    rounds_up = micros + seconds.bitwiseAND(1) > 500_000
    return seconds + rounds_up.cast("int")


def is_valid_epoch_seconds(seconds: Column) -> Column:
    """Check whether epoch seconds fall in the years 1970 to 9999."""
    return seconds.between(0, _MAX_EPOCH_SECONDS)


def to_epoch_day(seconds: Column) -> Column:
    """Convert valid epoch seconds to the number of UTC days since 1970-01-01."""
    return floor(seconds / _SECONDS_PER_DAY).try_cast("int")
