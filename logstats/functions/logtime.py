"""Column builders for the bracketed access-log time, e.g. ``[07/Feb/2023:14:05:09 +0800]``.

Results never depend on the session time zone: the text carries its own UTC
offset, the instant is taken as epoch seconds, and local wall-clock text is
rendered with an explicit zone through ``TIMESTAMP_NTZ`` arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark datetime pattern of the log time: one- or two-digit day, English
# three-letter month, four-digit year, time of day, then a +hhmm/-hhmm offset.
LOG_TIME_PATTERN = "d/MMM/yyyy:HH:mm:ss Z"

# The text between the first '[' (or the start when there is none) and the
# last ']'. No ']' means no match, which parses as a failure.
_BRACKETED = r"(?s)^(?:[^\[]*\[)?(.*)\]"

# Zone in which the access log is reported; matches the site's +0800 logs.
DEFAULT_ZONE = "Asia/Shanghai"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_time_instant(raw: Column | str) -> Column:
    """The instant a bracketed log time denotes, or null when it does not parse.

    Impossible dates such as 31 April count as unparsable.
    """
    inner = F.regexp_extract(_col(raw), _BRACKETED, 1)
    # the pattern alone would also take a day of three digits
    return F.try_to_timestamp(F.when(inner.rlike(r"^[0-9]{1,2}/"), inner), F.lit(LOG_TIME_PATTERN))


def log_time_to_epoch_millis(raw: Column | str) -> Column:
    """Milliseconds since the epoch; 0 marks an unparsable time."""
    return F.coalesce(F.unix_millis(log_time_instant(raw)), F.lit(0).cast("bigint"))


def epoch_seconds_to_local_text(epoch_seconds: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Render epoch seconds as ``yyyy-MM-dd HH:mm:ss`` wall-clock time in ``zone``.

    Works on ``TIMESTAMP_NTZ`` values so that the session zone, and its
    daylight-saving rules, play no part.
    """
    utc_wall = F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    # A cast, not date_format: formatting goes through the session zone and
    # can shift an hour around its daylight-saving changes.
    return local_wall.cast("string")


def normalize_log_time(raw: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """The log time as local text in ``zone``; an unparsable time gives the
    epoch rendered in that zone (``1970-01-01 08:00:00`` for Asia/Shanghai)."""
    seconds = F.coalesce(F.unix_seconds(log_time_instant(raw)), F.lit(0).cast("bigint"))
    return epoch_seconds_to_local_text(seconds, zone)


def day_key(time_text: Column | str) -> Column:
    """``yyyyMMdd`` partition key: the first ten characters with dashes removed."""
    return F.replace(F.substring(_col(time_text), 1, 10), F.lit("-"), F.lit(""))


def hour_of_time(time_text: Column | str) -> Column:
    """Hour of day from characters 12-13 of a normalized time, null unless two digits."""
    hh = F.substring(_col(time_text), 12, 2)
    return F.when(hh.rlike(r"^[0-9]{2}\z"), hh.cast("int"))
