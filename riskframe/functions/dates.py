"""Date expressions for ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.columns import as_column, integer_divide

_WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"


def parse_launch_date(datum: Column | str, require_time: bool = False) -> Column:
    """Parse ``Sat Jan 01, 2000 17:12 UTC``; any other shape or an impossible date gives null.

    The suffix is optional and the weekday may be wrong. A date without a time means midnight,
    unless ``require_time`` rejects it.
    """
    text = F.replace(datum, F.lit(" UTC"))
    time_pattern = r"(?: \d\d:\d\d)" + ("" if require_time else "?")
    matches_format = text.rlike(
        rf"\A(?:{_WEEKDAYS}) (?:{_MONTHS}) \d\d, (?!0000)\d{{4}}{time_pattern}\z"
    )
    year = text.substr(13, 4)
    day = text.substr(9, 2)
    time = text.substr(17, 6)
    month = F.find_in_set(text.substr(5, 3), F.lit(_MONTHS.replace("|", ","))).cast(
        "string"
    )
    return F.when(
        matches_format,
        F.concat(F.concat_ws("-", year, month, day), time).try_cast("timestamp_ntz"),
    )


def parse_iso_day(text: Column | str) -> Column:
    """Parse a ``YYYY-MM-DD`` date, or return null if invalid. A plain cast would also accept ``2000`` or ``2000-1-1``."""
    text = as_column(text)
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def decade(year: Column | str) -> Column:
    return as_column(year) - F.pmod(year, F.lit(10))


def to_calendar_date(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def timestamp_diff(unit: str, start: Column | str, end: Column | str) -> Column:
    """Count whole ``unit`` intervals from ``start`` to ``end``. Days are 24-hour periods, not calendar days."""
    return integer_divide(
        as_column(end) - as_column(start), F.expr(f"INTERVAL 1 {unit}")
    )


def epoch_micros(timestamp: Column | str) -> Column:
    return timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp
    )
