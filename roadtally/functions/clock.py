"""Date and time helpers. Timestamps are stored in UTC as TIMESTAMP_NTZ; local time is UTC+9.

No conversion uses the session time zone, so results are independent of that setting.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, timestamp_add, trunc

LOCAL_OFFSET_HOURS = 9

# Night runs from 20:00 (inclusive) to 06:00 (exclusive) local time.
NIGHT_FROM_HOUR = 20
NIGHT_UNTIL_HOUR = 6

# Durations, in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Realtime readings are sampled about every 30 seconds and periodic ones about every 150. The gap
# threshold for each series is four times its sampling interval.
READING_GAP_SECONDS = 2 * MINUTE
PERIODIC_GAP_SECONDS = 10 * MINUTE

# An arrival lag of more than this many days indicates a faulty device clock.
MAX_PLAUSIBLE_LAG_DAYS = 30

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Buckets are indexed from year 1, so that integer division also rounds down before 1970.
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_DAYS_TO_EPOCH = (date(1970, 1, 1) - date.min).days


def interval(seconds: int) -> Column:
    """Return an interval literal to add to a timestamp or compare with a timestamp difference."""
    return expr(f"INTERVAL '{seconds}' SECOND")


def local_date(column: str = "timestamp") -> Column:
    """Return the local date of a UTC timestamp."""
    day_bucket = _time_bucket_sql(DAY, column, LOCAL_OFFSET_HOURS * HOUR)
    return expr(f"date_from_unix_date(int({day_bucket} - {_DAYS_TO_EPOCH}))")


def local_month(column: str = "timestamp") -> Column:
    """Return the first day of the local month of a UTC timestamp."""
    return trunc(local_date(column), "month")


def is_night(column: str = "timestamp") -> Column:
    """Check whether a UTC timestamp falls within local night hours."""
    hour_bucket = _time_bucket_sql(
        HOUR, column, (LOCAL_OFFSET_HOURS - NIGHT_FROM_HOUR + 24) * HOUR
    )
    return expr(f"{hour_bucket} % 24 < {NIGHT_UNTIL_HOUR - NIGHT_FROM_HOUR + 24}")


def arrival_lag_days() -> Column:
    """Return the days from local event date to arrival; negative if the device clock is ahead."""
    return datediff("folder_date", local_date())


def has_plausible_time() -> Column:
    """Check whether a row's arrival lag is between 0 and `MAX_PLAUSIBLE_LAG_DAYS`."""
    return arrival_lag_days().between(0, MAX_PLAUSIBLE_LAG_DAYS)


def epoch_micros(column: str = "timestamp") -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return expr(f"({column} - {_EPOCH}) div {_MICROSECOND}")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def elapsed(start: str, end: str, unit_seconds: int = 1) -> Column:
    """Return the fractional duration from `start` to `end`, in units of `unit_seconds`."""
    return expr(
        f"(({end} - {start}) div {_MICROSECOND}) / {unit_seconds * MICROS_PER_SECOND}D"
    )


def time_bucket(seconds: int, column: str = "timestamp", shift: int = 0) -> Column:
    """Return the index of the `seconds`-wide bucket for a timestamp offset by `shift` seconds.

    Buckets whose width evenly divides a day are aligned to midnight UTC.
    """
    return expr(_time_bucket_sql(seconds, column, shift))


def _time_bucket_sql(seconds: int, column: str, shift: int) -> str:
    # On TIMESTAMP_NTZ, `unix_timestamp` is a plain division, far cheaper than calendar arithmetic.
    # It truncates toward zero, though, so timestamps before 1970 take the slow path.
    fast_sql = f"unix_timestamp({column}) + {_DAYS_TO_EPOCH * DAY}"
    exact_sql = f"({column} - {_YEAR_ONE}) div INTERVAL '1' SECOND"
    return (
        f"((if({column} < {_EPOCH}, {exact_sql}, {fast_sql}) + {shift}) div {seconds})"
    )


def time_bucket_start(seconds: int, bucket: Column) -> Column:
    """Return the start timestamp for a bucket index from `time_bucket`."""
    return timestamp_add("SECOND", bucket * seconds, expr(_YEAR_ONE))


def whole_seconds_between(start: str, end: str) -> Column:
    """Return `end` minus `start` after truncating both to whole seconds: 0.9 to 1.1 gives 1."""
    return time_bucket(1, end) - time_bucket(1, start)


@dataclass(frozen=True)
class Period:
    """An inclusive range of local dates from `first` to `last`. None means unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"The period ends on {self.last}, before it starts on {self.first}."
            )

    @classmethod
    def day(cls, day: date) -> Period:
        """Return the period containing only `day`."""
        return cls(day, day)

    @classmethod
    def month(cls, day: date) -> Period:
        """Return the calendar month containing `day`."""
        return cls.day(day).whole_months()

    def whole_months(self) -> Period:
        """Return this period expanded to calendar month boundaries."""
        last = self.last
        if last:
            next_month_date = last.replace(day=28) + timedelta(days=4)
            last = next_month_date - timedelta(days=next_month_date.day)
        return Period(self.first and self.first.replace(day=1), last)

    def __contains__(self, day: date | None) -> bool:
        return day is not None and (self.first or date.min) <= day <= (
            self.last or date.max
        )

    def holds_date(self, column: str) -> Column:
        """Check whether a date column falls within the period; false for null."""
        predicates = [f"{column} IS NOT NULL"]
        if self.first:
            predicates.append(f"{column} >= DATE '{self.first}'")
        if self.last:
            predicates.append(f"{column} <= DATE '{self.last}'")
        return expr(" AND ".join(predicates))

    def holds_timestamp(self, column: str = "timestamp") -> Column:
        """Check whether a UTC timestamp's local date falls within the period.

        The bounds are converted to UTC, rather than the column to local time, to allow predicate
        pushdown.
        """
        predicates = [f"{column} IS NOT NULL"]
        if self.first:
            predicates.append(f"{column} >= TIMESTAMP_NTZ '{_utc_start(self.first)}'")
        if self.last:
            predicates.append(
                f"{column} < TIMESTAMP_NTZ '{_utc_start(self.last) + timedelta(days=1)}'"
            )
        return expr(" AND ".join(predicates))


ALL_TIME = Period()


def days_before(day: date) -> Period:
    """Return the period of all dates before `day`."""
    return Period(last=day - timedelta(days=1))


def days_from(day: date, num_days: int) -> Period:
    """Return the period of `num_days` days starting on `day`."""
    return Period(day, day + timedelta(days=num_days - 1))


def is_on_days(days: Iterable[date], column: str = "timestamp") -> Column:
    """Match UTC timestamps on any of the local dates, using ranges to allow predicate pushdown."""
    starts = {_utc_start(day) for day in days}
    ends = {start + timedelta(days=1) for start in starts}
    predicates = [
        f"{column} >= TIMESTAMP_NTZ '{start}' AND {column} < TIMESTAMP_NTZ '{end}'"
        for start, end in zip(sorted(starts - ends), sorted(ends - starts))
    ]
    return expr(" OR ".join(predicates) or "false")


def analysis_day(run_date: date) -> Period:
    """Return the day to analyse, which is the day before `run_date`."""
    return Period.day(run_date - timedelta(days=1))


def analysis_month(run_date: date) -> Period:
    """Return the month to analyse, which contains the day before `run_date`."""
    return analysis_day(run_date).whole_months()


def _utc_start(day: date) -> datetime:
    return datetime.combine(day, time.min) - timedelta(hours=LOCAL_OFFSET_HOURS)
