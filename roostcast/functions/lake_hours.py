"""Conversions between timestamps and the lake's hourly partitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roostcast.functions.clock import to_utc_timestamp_ntz

# The lake's partition keys with their zero-padded widths, and the year range that readers accept.
PARTITION_DIGITS = {"year": 4, "month": 2, "day": 2, "hour": 2}
FIRST_YEAR, LAST_YEAR = 2024, 2030

HOUR_TEXT_PATTERN = r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3])\z"
PARTITION_KEYS = tuple(PARTITION_DIGITS)
PARTITION_COLUMNS = tuple(f"dir_{key}" for key in PARTITION_KEYS)


def hour_partition_values(timestamp: str) -> dict[str, Column]:
    """Return the partition values for the UTC hour that contains ``timestamp``."""
    utc_time = to_utc_timestamp_ntz(timestamp)
    return {
        key: F.lpad(F.extract(F.lit(key), utc_time), width, "0")
        for key, width in PARTITION_DIGITS.items()
    }


def partition_hour_sql(year: str, month: str, day: str, hour: str) -> str:
    """Build SQL that parses partition values into a timestamp; null unless valid, zero-padded and in range."""
    hour_text = f"concat({year}, '-', {month}, '-', {day}, 'T', {hour})"
    is_valid = f"{hour_text} RLIKE r'{HOUR_TEXT_PATTERN}' AND {year} BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}'"
    return (
        f"IF({is_valid}, try_cast(concat({hour_text}, ':00:00Z') AS TIMESTAMP), NULL)"
    )
