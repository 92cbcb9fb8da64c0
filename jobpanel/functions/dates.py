"""Time zone conversion for fetch timestamps, and parsers for the date formats used in pages and files."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobpanel.functions.text import WHITESPACE_PATTERN, extract_group, extract_number
from jobpanel.sites import TIME_ZONE

_YEAR = r"(?!0000)[0-9]{4}"
_HOUR = r"(?:[01]?[0-9]|2[0-3])"
_MINUTE = r"[0-5][0-9]"

# Example: 5 Sep
_CARD_DATE_PATTERN = rf"\A([0-9]{{1,2}}){WHITESPACE_PATTERN}*([A-Za-z]{{3}})\z"
# Example: Added at 9:05, 3 December 2017, Ad ID: 123
_CLASSIFIED_TIMESTAMP_PATTERN = (
    rf"at ({_HOUR}:{_MINUTE}), ([0-9]{{1,2}} [A-Za-z]+ {_YEAR})(?![0-9])"
)
# Example: Monday, December 18, 2017 at 3:15PM
_BOARD_TIMESTAMP_PATTERN = rf"\A[A-Za-z]+, ([A-Za-z]+ [0-9]{{1,2}}, {_YEAR}) at ?({_HOUR}):({_MINUTE})([AP]M)\z"


def local_time(timestamp: Column | str, time_zone: str = TIME_ZONE) -> Column:
    """Convert a timestamp to wall-clock time in ``time_zone``, regardless of the session time zone."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp)


def local_date(timestamp: Column | str, time_zone: str = TIME_ZONE) -> Column:
    return local_time(timestamp, time_zone).cast("date")


def format_local_time(timestamp: Column | str, time_zone: str = TIME_ZONE) -> Column:
    """Format the local time as ``HH:mm``. Avoids ``date_format``, which converts via the session time zone."""
    return F.substring(local_time(timestamp, time_zone).cast("string"), 12, 5)


def start_of_day(day: date, time_zone: str = TIME_ZONE) -> Column:
    """Return the timestamp at the start of a local day. Unlike ``local_date``, this allows predicate pushdown."""
    return F.make_timestamp(
        *map(F.lit, (day.year, day.month, day.day, 0, 0, 0, time_zone))
    )


def age_in_days(day: Column | str, run_date: date) -> Column:
    return F.datediff(F.lit(run_date), day)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def iso_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, e.g. ``2017-08-31``."""
    return extract_group(text, rf"\A({_YEAR}-[0-9]{{2}}-[0-9]{{2}})\z").try_cast("date")


def compact_date(text: Column | str) -> Column:
    """Parse a date in strict ``MMddyyyy`` format, e.g. ``08312017``."""
    return F.try_to_date(extract_group(text, rf"\A([0-9]{{4}}{_YEAR})\z"), "MMddyyyy")


def slashed_date(text: Column | str) -> Column:
    """Parse a date in ``M/d/yyyy`` format, e.g. ``8/31/2017``, ignoring anything after a space."""
    return F.try_to_date(
        extract_group(text, rf"\A([0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR})(?: |\z)"),
        "M/d/yyyy",
    )


def card_date(text: Column, fetch_date: Column | str) -> Column:
    """Parse a listing card date such as ``Today``, ``Yesterday`` or ``5 Sep``, relative to the fetch date.

    Cards omit the year, so a month later than the fetch month is assumed to be in the previous year.
    """
    month_name = extract_group(text, _CARD_DATE_PATTERN, 2)
    month = F.month(F.try_to_date(month_name, "MMM"))
    year = F.year(fetch_date) - (month > F.month(fetch_date)).cast("int")
    date_text = F.concat(
        year.cast("string"), month_name, extract_group(text, _CARD_DATE_PATTERN, 1)
    )
    return (
        F.when(text.contains("Today"), F.to_date(fetch_date))
        .when(text.contains("Yesterday"), F.date_sub(fetch_date, 1))
        .otherwise(F.try_to_date(date_text, "yyyyMMMd"))
    )


def parse_classified_date(text: Column | str) -> Column:
    return F.try_to_date(
        extract_group(text, _CLASSIFIED_TIMESTAMP_PATTERN, 2), "d MMMM yyyy"
    )


def parse_classified_time(text: Column | str) -> Column:
    """Extract the time as ``HH:mm``, or null if any part of the timestamp is invalid."""
    time_text = F.lpad(extract_group(text, _CLASSIFIED_TIMESTAMP_PATTERN, 1), 5, "0")
    return F.when(F.isnotnull(parse_classified_date(text)), time_text)


def parse_board_date(text: Column | str) -> Column:
    return F.try_to_date(
        extract_group(text, _BOARD_TIMESTAMP_PATTERN, 1), "MMMM d, yyyy"
    )


def board_stamp_clock(text: Column | str) -> Column:
    """Extract the time as 24-hour ``HH:mm``. The job board uses both ``3:15PM`` and ``15:15PM``."""
    raw_hour = extract_number(text, _BOARD_TIMESTAMP_PATTERN, 2, "int")
    hour = (
        F.when(raw_hour > 12, raw_hour)
        .when(
            extract_group(text, _BOARD_TIMESTAMP_PATTERN, 4) == "PM", raw_hour % 12 + 12
        )
        .otherwise(raw_hour % 12)
    )
    time_text = F.concat_ws(
        ":",
        F.lpad(hour.cast("string"), 2, "0"),
        extract_group(text, _BOARD_TIMESTAMP_PATTERN, 3),
    )
    return F.when(F.isnotnull(parse_board_date(text)), time_text)
