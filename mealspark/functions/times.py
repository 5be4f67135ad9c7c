"""Column expressions for timezone-naive timestamps.

Meal times have no time zone. Spark's ``date_format``, ``date_trunc`` and ``timestamp_diff`` convert through the
session time zone and shift timestamps that fall in a daylight-saving gap, so these expressions avoid them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: Column) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd HH:mm:ss. Other formats and invalid dates (e.g. 31 April) yield null."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as yyyy-MM-dd HH:mm:ss."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as yyyyMMdd_HHmmss, for IDs and file names."""
    return F.translate(format_timestamp(timestamp), " -:", "_")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return F.trunc(date, "week")


def format_month(date: Column) -> Column:
    """Format ``date`` as yyyy-MM."""
    return date.cast("string").substr(1, 7)
