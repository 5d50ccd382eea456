"""Date ranges, strict date parsing and calendar features."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    def contains(self, date_col: str) -> Column:
        """Build a range predicate on ``date_col`` that can be pushed down to a Parquet or database scan."""
        return (F.col(date_col) >= self.start) & (F.col(date_col) < self.end)

    def months(self) -> list[int]:
        """Return the months that overlap this range as YYYYMM integers, such as 202401."""
        first, last = (
            12 * day.year + day.month - 1 for day in (self.start, self.last_day)
        )
        return [
            100 * (month // 12) + month % 12 + 1 for month in range(first, last + 1)
        ]

    def before(self, cutoff: date) -> "DateRange":
        """Return the part of this range before ``cutoff``."""
        return DateRange(self.start, min(self.end, cutoff))


TRAINING_PERIOD = DateRange(date(2024, 1, 1), date(2026, 1, 1))

# Calendar features in model input order. Weeks start on Monday (0) and use ISO 8601 numbering.
_CALENDAR = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "dayofweek": F.weekday,
    "dayofyear": F.dayofyear,
    "weekofyear": F.weekofyear,
    "is_weekend": lambda day: F.weekday(day) >= 5,
    "is_month_start": lambda day: F.dayofmonth(day) == 1,
    "is_month_end": lambda day: day == F.last_day(day),
    "is_quarter_start": lambda day: day == F.trunc(day, "quarter"),
    "is_quarter_end": lambda day: F.quarter(day) != F.quarter(F.date_add(day, 1)),
}
CALENDAR_FEATURES = tuple(_CALENDAR)


def calendar_features(date_col: str) -> dict[str, Column]:
    """Return the eleven integer calendar features of ``date_col``, keyed by feature name."""
    day = F.col(date_col)
    return {
        feature: feature_fn(day).cast("int")
        for feature, feature_fn in _CALENDAR.items()
    }


def year_and_month(date_col: str) -> list[Column]:
    """Extract ``year`` and ``month`` grouping columns from ``date_col``."""
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def is_in_dates(date_col: str, days: Collection[date]) -> Column:
    """Build an IN predicate that supports pushdown. Unlike ``isin``, it takes one JVM call for all dates."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return F.expr(f"{date_col} IN ({date_literals})") if days else F.lit(False)


def extract_first_date(text: Column) -> Column:
    """Extract the first valid YYYY-MM-DD date from free text, ignoring matches adjacent to other digits."""
    candidates = F.regexp_extract_all(
        text, F.lit(rf"(?<![0-9])(?=({ISO_DATE})(?![0-9]))"), 1
    )
    return F.get(
        F.array_compact(
            F.transform(candidates, lambda candidate: candidate.try_cast("date"))
        ),
        0,
    )
