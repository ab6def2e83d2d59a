"""SQL expressions for dates and calendar periods, all independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

MICROS_PER_DAY = 86_400_000_000


def date_literal(value: date) -> str:
    """Format a Python date as a SQL literal."""
    return f"DATE'{value.isoformat()}'"


def _format_year_period(date_expr: str, period_expr: str) -> str:
    return f"concat(lpad(string(year({date_expr})), 4, '0'), '-', lpad(string({period_expr}), 2, '0'))"


def sales_month(date_expr: str) -> str:
    """Format the date's month as ``YYYY-MM``."""
    return _format_year_period(date_expr, f"month({date_expr})")


def sales_week(date_expr: str) -> str:
    """Format the date's week as ``YYYY-WW``. This is not the ISO week.

    Weeks start on Monday and are split at the year boundary. Days before the year's first Monday
    are week 00, so 2024-12-30 is ``2024-53`` and 2025-01-01 is ``2025-00``.
    """
    return _format_year_period(
        date_expr, f"(dayofyear({date_expr}) + 6 - weekday({date_expr})) div 7"
    )


def month_start(date_expr: str) -> str:
    """Truncate a date to the start of its month, a cheaper grouping key than the month label."""
    return f"trunc({date_expr}, 'month')"


def iso_week_start(date_expr: str) -> str:
    """Truncate a date to the Monday on or before it."""
    return f"trunc({date_expr}, 'week')"


def sales_week_start(date_expr: str) -> str:
    """Truncate a date to the start of its ``sales_week``, a cheaper grouping key than the label."""
    return f"greatest({iso_week_start(date_expr)}, trunc({date_expr}, 'year'))"


def _date_from_micros(micros_expr: str) -> str:
    micros_since_midnight = f"pmod({micros_expr}, {MICROS_PER_DAY})"
    return f"date_from_unix_date(int(({micros_expr} - {micros_since_midnight}) div {MICROS_PER_DAY}))"


def utc_date(timestamp_expr: str) -> str:
    """Convert a timestamp to its UTC date."""
    return _date_from_micros(f"unix_micros({timestamp_expr})")


def first_full_utc_date(timestamp_expr: str) -> str:
    """Round a timestamp up to the first date whose 00:00 UTC is at or after it."""
    return _date_from_micros(f"unix_micros({timestamp_expr}) + {MICROS_PER_DAY - 1}")


@dataclass(frozen=True)
class HistoryRange:
    """The inclusive range of valid sales dates.

    Time series are built only from this range, which excludes placeholder dates such as
    1970-01-01 and bounds the length of every series.
    """

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the history ends on {self.last_day}, before {self.first_day}"
            )

    @property
    def days(self) -> int:
        """The number of days in the range."""
        return (self.last_day - self.first_day).days + 1

    @property
    def last_monday(self) -> date:
        """The start of the last week in the range."""
        return self.last_day - timedelta(days=self.last_day.weekday())

    @property
    def weeks(self) -> int:
        """The number of Monday-to-Sunday weeks that overlap the range."""
        return ((self.last_monday - self.first_day).days + 6) // 7 + 1

    @property
    def next_day(self) -> date:
        """The first day to forecast or plan for."""
        return self.last_day + timedelta(days=1)

    def covers(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether a date is within the range."""
        return f"{date_expr} BETWEEN {date_literal(self.first_day)} AND {date_literal(self.last_day)}"

    def days_from(self, date_expr: str) -> str:
        """Count the days from a date through the end of the range, inclusive."""
        return f"(datediff({date_literal(self.last_day)}, {date_expr}) + 1)"

    def weeks_after(self, week_start_expr: str) -> str:
        """Count the weeks in the range that follow the week starting on the given Monday."""
        return (
            f"int(datediff({date_literal(self.last_monday)}, {week_start_expr}) div 7)"
        )
