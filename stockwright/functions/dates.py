"""Reporting periods and calendar arithmetic."""

from calendar import monthrange
from datetime import date, timedelta
from typing import NamedTuple

from stockwright.functions.sql import literal

PERIOD_NAMES = ("ytd", "rolling_12m", "calendar_year", "last_year")


class Period(NamedTuple):
    """A named, inclusive date range."""

    name: str
    first: date
    last: date

    def contains(self, date_expr: str) -> str:
        return f"{date_expr} BETWEEN {literal(self.first)} AND {literal(self.last)}"


def period(name: str, as_of: date) -> Period:
    """Return the named standard reporting period relative to ``as_of``."""
    match name:
        case "ytd":
            return Period(name, date(as_of.year, 1, 1), as_of)
        case "rolling_12m":
            return Period(name, as_of - timedelta(days=365), as_of)
        case "calendar_year" | "last_year":
            year = as_of.year - (name == "last_year")
            return Period(name, date(year, 1, 1), date(year, 12, 31))
    raise ValueError(f"Unknown period {name!r}; choose from {', '.join(PERIOD_NAMES)}")


def add_months(start_date: date, months: int) -> date:
    """Add months to a date, clamping to the last day of the target month."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(year, month + 1, min(start_date.day, monthrange(year, month + 1)[1]))


def within_years(date_expr: str, years: int, as_of: date) -> str:
    """Build a predicate for dates at most ``years`` before ``as_of``, with no upper bound."""
    return f"{date_expr} >= {literal(add_months(as_of, -12 * years))}"


def month_index(date_expr: str) -> str:
    """Convert a date to months since year 0, a compact grouping key that supports subtraction."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def format_year_month(index_expr: str) -> str:
    """Format a :func:`month_index` as YYYY-MM."""
    return f"lpad({index_expr} DIV 12, 4, '0') || '-' || lpad({index_expr} % 12 + 1, 2, '0')"


def count_working_days(start_expr: str, end_expr: str) -> str:
    """Count weekdays (Monday to Friday) between two dates, inclusive."""

    def count_weekdays_before(days_since_monday: str) -> str:
        return (
            f"(({days_since_monday}) DIV 7 * 5 + least(({days_since_monday}) % 7, 5))"
        )

    start, end = (
        f"datediff({date_expr}, DATE '0001-01-01')"
        for date_expr in (start_expr, end_expr)
    )
    return (
        f"int({count_weekdays_before(f'{end} + 1')} - {count_weekdays_before(start)})"
    )
