"""The date range that a job run processes."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"The range starts on {self.first}, after its end on {self.last}."
            )

    def __str__(self) -> str:
        return f"{self.first or 'start'}_to_{self.last or 'end'}"

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def dates(self) -> list[date]:
        """Return every date in the range, or an empty list if either side is unbounded."""
        if not (self.first and self.last):
            return []
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def widened(self, before: int = 0, after: int = 0) -> "DayRange":
        return DayRange(
            self.first and self.first - timedelta(before),
            self.last and self.last + timedelta(after),
        )

    def with_day_before(self) -> "DayRange":
        """Extend the range back by one day to cover the source data for its reports."""
        return self.widened(before=1)

    def covers(self, df: DataFrame, column: str) -> Column:
        """Build a range predicate on a date or timestamp ``column`` that can be pushed down to the scan."""
        data_type = df.schema[column].dataType
        predicate = F.lit(True)
        if self.first:
            predicate &= F.col(column) >= F.lit(self.first).cast(data_type)
        if self.last:
            predicate &= F.col(column) < F.date_add(F.lit(self.last), 1).cast(data_type)
        return predicate

    def select(self, df: DataFrame, column: str = "day") -> DataFrame:
        """Filter to rows whose ``column`` falls within the range."""
        return df.filter(self.covers(df, column)) if self.first or self.last else df


ALL_DAYS = DayRange()
