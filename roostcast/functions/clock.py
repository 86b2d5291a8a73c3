"""Time bucketing, local datetime parsing and time zone conversion, based on epoch arithmetic."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from roostcast.schemas import STATION_ZONE

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MAX_EPOCH_MILLIS = 253_402_300_799_999
LOCAL_DATETIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?\z"
)


def to_micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    duration = value - EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=epoch_micros)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_time(timestamp: str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned bucket."""
    return F.expr(
        f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {to_micros(interval)}))"
    )


def time_bucket_index(
    timestamp: str, interval: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Return the epoch-aligned bucket index of ``timestamp`` plus ``offset``, negative before the epoch."""
    micros_sql = f"(unix_micros({timestamp}) + {to_micros(offset)})"
    return F.expr(
        f"({micros_sql} - pmod({micros_sql}, {to_micros(interval)})) div {to_micros(interval)}"
    )


def micros_since_midnight(timestamp: str) -> Column:
    """Return the microseconds since midnight UTC."""
    return F.expr(f"pmod(unix_micros({timestamp}), {to_micros(DAY)})")


def utc_date(timestamp: str) -> Column:
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def to_utc_timestamp_ntz(timestamp: str) -> Column:
    """Convert a timestamp to a UTC TIMESTAMP_NTZ with second precision, regardless of the session time zone."""
    return F.expr(
        f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )


def elapsed_time(start: str | Column, end: str | Column, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(unit)


def from_epoch_millis(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1970 to 9999."""
    return F.expr(
        f"timestamp_millis(IF({millis} BETWEEN 0 AND {MAX_EPOCH_MILLIS}, {millis}, NULL))"
    )


def parse_local_datetime(text: str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` with optional seconds as UTC; null for other formats and invalid datetimes."""
    utc_text = f"concat(rpad({text}, 19, ':00'), 'Z')"
    return F.expr(
        f"IF({text} RLIKE r'{LOCAL_DATETIME_PATTERN}', try_cast({utc_text} AS TIMESTAMP), NULL)"
    )


def local_to_utc(local_time: str | Column, zone: str = STATION_ZONE) -> Column:
    """Convert a local time in ``zone``, stored as if it were UTC, to the actual UTC timestamp.

    An ambiguous time (DST overlap) resolves to the earlier instant. A nonexistent time (DST gap) uses the
    offset before the transition.
    """
    return F.to_utc_timestamp(local_time, zone)


def classify_local_time(
    local_time: str, utc_time: str, zone: str = STATION_ZONE
) -> Column:
    """Classify a local time as 'normal', 'repeated' or 'skipped', given its ``local_to_utc`` result."""
    next_day = F.timestamp_micros(F.unix_micros(utc_time) + to_micros(DAY))
    next_offset = F.unix_micros(F.from_utc_timestamp(next_day, zone)) - F.unix_micros(
        next_day
    )
    alternate_utc = F.timestamp_micros(F.unix_micros(local_time) - next_offset)
    matches_local_time = F.from_utc_timestamp(alternate_utc, zone) == F.col(local_time)
    return (
        F.when(F.from_utc_timestamp(utc_time, zone) != F.col(local_time), "skipped")
        .when((alternate_utc > F.col(utc_time)) & matches_local_time, "repeated")
        .otherwise("normal")
    )
