"""Inclusive UTC date ranges used as analysis windows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

DEFAULT_LOOKBACK_DAYS = 180


@dataclass(frozen=True)
class DateWindow:
    """Inclusive date range from `start` to `end`. Empty if `end` is before `start`."""

    start: date
    end: date

    @classmethod
    def ending(
        cls, end: date, lookback_days: int = DEFAULT_LOOKBACK_DAYS
    ) -> DateWindow:
        """Return the window that starts `lookback_days` before `end`."""
        return cls(end - timedelta(days=lookback_days), end)

    @classmethod
    def spanning(cls, df: DataFrame) -> DateWindow:
        """Return the window from the min to the max `event_date` in `df`, using one aggregation."""
        min_date, max_date = df.agg(F.min("event_date"), F.max("event_date")).first()
        return EMPTY_WINDOW if min_date is None else cls(min_date, max_date)

    @property
    def days(self) -> int:
        return max((self.end - self.start).days + 1, 0)

    def contains(self, day: Column) -> Column:
        return day.between(self.start, self.end)

    def calendar(self, spark: SparkSession, col_name: str = "event_date") -> DataFrame:
        """Return a date spine with one row per day in the window."""
        offsets = spark.range(self.days, numPartitions=1)
        return offsets.select(
            date_add(lit(self.start), col("id").cast("int")).alias(col_name)
        )

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"


EMPTY_WINDOW = DateWindow(date(1970, 1, 2), date(1970, 1, 1))
