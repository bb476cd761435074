"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# ISO-8601 calendar dates with an optional time and offset, with or without separators.
_ISO_FULL = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
_ISO_ANY = (
    r"^(\d{4})(-?)(\d\d)\2(\d\d)"
    r"(?:[T ](\d\d)(?:(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(moment: datetime) -> int:
    """Return microseconds since the Unix epoch, treating naive datetimes as UTC."""
    return to_micros((moment if moment.tzinfo else moment.replace(tzinfo=UTC)) - EPOCH)


def from_epoch_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def timestamp_literal(moment: datetime) -> str:
    """Format a datetime as a SQL timestamp literal."""
    return f"timestamp_micros({epoch_micros(moment)})"


def interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamp(timestamp: str, duration: timedelta) -> str:
    return f"timestamp_micros(unix_micros({timestamp}) + {to_micros(duration)})"


def elapsed_micros(start: str, end: str) -> str:
    """Return SQL for the microseconds elapsed from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def _floor_micros(timestamp: str, period: timedelta) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {to_micros(period)}))"


def period_start(timestamp: str, period: timedelta) -> str:
    """Return SQL for the start of the epoch-aligned period containing ``timestamp``."""
    return f"timestamp_micros({_floor_micros(timestamp, period)})"


def period_end(timestamp: str, period: timedelta) -> str:
    """Return SQL for the exclusive end of the epoch-aligned period containing ``timestamp``."""
    return f"timestamp_micros({_floor_micros(timestamp, period)} + {to_micros(period)})"


def period_number(timestamp: str, period: timedelta) -> str:
    """Return SQL for the index of the period containing ``timestamp``, counted from the epoch."""
    return f"({_floor_micros(timestamp, period)} div {to_micros(period)})"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int({period_number(timestamp, DAY)}))"


def trunc_date(timestamp: str, unit: str) -> str:
    """Return SQL that truncates the UTC date to the start of its ``week`` (Monday) or ``month``."""
    return f"trunc({utc_date(timestamp)}, '{unit}')"


def midnight(day: str) -> str:
    return f"timestamp_micros(unix_date({day}) * {to_micros(DAY)})"


def iso_time(value: str) -> str:
    """Return SQL that parses an ISO-8601 string (UTC by default), yielding null if invalid.

    A plain cast would also accept strings such as ``2025`` or ``10:15`` and would apply the session
    time zone, so the format is validated first and shorter forms are expanded.
    """
    expanded = f"regexp_replace({value}, r'{_ISO_ANY}', '$1-$3-$4T$5:$7:$8.$9UTC$10')"
    zero_filled = rf"regexp_replace({expanded}, r'(?<=[T:.])(?=[:.U])', '00')"
    return f"""try_cast(CASE
        WHEN {value} RLIKE r'{_ISO_FULL}' THEN {value}
        WHEN {value} RLIKE r'{_ISO_ANY}' THEN replace({zero_filled}, 'Z')
    END AS TIMESTAMP)"""
