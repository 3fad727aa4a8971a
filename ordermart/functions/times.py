"""Calendar and duration expressions for timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_*`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

DURATION_TYPE = "interval day to second"
_EXACT_SECONDS_TYPE = "decimal(18,6)"

# Match duration strings such as '3 days 01:02:03.25', '1 day' and '00:00:07'.
_DAYS_PATTERN = r"(\d+) days?(?: (?=\d)|\z)"
_TIME_PATTERN = r"(\d\d):([0-5]\d):([0-5]\d(?:\.\d{1,6})?)"
_DURATION_PATTERN = rf"^(?=\d)(?:{_DAYS_PATTERN})?(?:{_TIME_PATTERN})?\z"


def date_of(ts_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(ts_col).cast("date")


def month_start(ts_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(date_of(ts_col), "month")


def quarter_start(ts_col: str) -> Column:
    """Return the first day of the timestamp's quarter."""
    return F.trunc(date_of(ts_col), "quarter")


def quarter_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of quarter start dates from ``start`` to ``end``, inclusive."""
    return F.sequence(start, end, F.expr("INTERVAL 3 MONTH"))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return F.expr(f"INTERVAL {int(num_days)} DAY")


def exact_seconds(duration: Column) -> Column:
    """Convert a duration to decimal seconds, which can be summed over any number of rows.

    Spark sums and averages intervals in 64-bit microseconds, overflowing at about 300,000 years.
    """
    return duration.cast(_EXACT_SECONDS_TYPE)


def seconds(duration: Column) -> Column:
    """Convert a duration to fractional seconds."""
    return exact_seconds(duration).cast("double")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the fractional seconds between two timestamp columns."""
    return seconds(F.col(end_col) - F.col(start_col))


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the fractional hours between two timestamp columns."""
    return seconds_between(start_col, end_col) / SECONDS_PER_HOUR


def days_between(start_col: str, end_col: str) -> Column:
    """Return the fractional 24-hour days between two timestamp columns."""
    return seconds_between(start_col, end_col) / SECONDS_PER_DAY


def epoch_seconds(ts_col: str) -> Column:
    """Convert a timestamp to exact decimal seconds since the Unix epoch."""
    return exact_seconds(F.col(ts_col) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def seconds_to_interval(total_seconds: Column) -> Column:
    """Convert seconds to an interval, rounded to the nearest microsecond."""
    return total_seconds.cast(_EXACT_SECONDS_TYPE).cast(DURATION_TYPE)


def interval_to_text(duration: Column) -> Column:
    """Spell a non-negative duration like ``3 days 01:02:03.25``.

    Zero days are left out, as are a zero time after days and trailing zeros of the fraction.
    """
    whole_days, hours, minutes, secs = (
        F.extract(F.lit(field), duration)
        for field in ("DAY", "HOUR", "MINUTE", "SECOND")
    )
    padded = F.format_string(
        "%02d:%02d:%s", hours, minutes, F.lpad(secs.cast("string"), 9, "0")
    )
    time_str = F.regexp_replace(padded, r"\.?0*$", "")
    day_part = F.when(whole_days == 1, "1 day").when(
        whole_days > 1, F.format_string("%d days", whole_days)
    )
    time_part = F.when((whole_days == 0) | (time_str != "00:00:00"), time_str)
    return F.when(duration >= days(0), F.concat_ws(" ", day_part, time_part)).when(
        duration.isNotNull(), F.raise_error("A negative duration has no text form")
    )


def text_to_interval(text: Column) -> Column:
    """Parse a duration in the :func:`interval_to_text` format. Malformed input fails the job."""
    whole_days, hours, minutes, secs = (
        F.concat(F.lit("0"), F.regexp_extract(text, _DURATION_PATTERN, group)).cast(
            data_type
        )
        for group, data_type in enumerate(
            ("int", "int", "int", _EXACT_SECONDS_TYPE), start=1
        )
    )
    return F.when(
        text.rlike(_DURATION_PATTERN),
        F.make_dt_interval(whole_days, hours, minutes, secs),
    ).when(
        text.isNotNull(),
        F.raise_error(F.format_string("Malformed duration '%s'", text)),
    )
