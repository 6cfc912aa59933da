"""Wall-clock time arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` first convert to zoned timestamps, which shifts
readings on daylight saving transition days. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted timestamp format: yyyy-MM-dd HH:mm:ss, from year 0001 onwards.
_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def epoch_day(timestamp: Column) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return F.unix_date(timestamp.cast("date"))


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch, used as the hourly bucket key."""
    return epoch_day(timestamp) * 24 + F.hour(timestamp)


def epoch_hour_to_day(hour: Column) -> Column:
    """Convert an epoch hour to the epoch day that contains it."""
    return F.floor(hour / 24)


def epoch_hour_to_timestamp(hour: Column) -> Column:
    """Convert an epoch hour to the timestamp at which it starts."""
    return timestamp_ntz_literal("1970-01-01") + F.expr("INTERVAL 1 HOUR") * hour


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return (timestamp - timestamp_ntz_literal("1970-01-01")).cast("long")


def parse_timestamp_strict(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp; return null for other formats or invalid values."""
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))
