"""Date arithmetic on UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_sql(value: datetime) -> str:
    """Return a TIMESTAMP_NTZ SQL literal. ``F.lit`` would apply the system time zone."""
    return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"


def timestamp_ntz_lit(value: datetime) -> Column:
    return F.expr(timestamp_ntz_sql(value))


def to_utc_ntz(timestamp_column: str) -> Column:
    """Convert a timestamp column to TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp_column), timestamp_ntz_lit(EPOCH)
    )


def truncate_to_day(timestamp_column: str) -> Column:
    return F.col(timestamp_column).cast("date")


def truncate_to_month(timestamp_column: str) -> Column:
    return F.trunc(truncate_to_day(timestamp_column), "month")


def truncate_to_quarter(timestamp_column: str) -> Column:
    return F.trunc(truncate_to_day(timestamp_column), "quarter")
