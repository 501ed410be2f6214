"""Ratios of counts. All return null on division by zero."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, try_divide, when

from clickloom.functions.values import ColumnLike, as_column

_WIDE_INTEGER = "decimal(38,0)"


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    return try_divide(numerator, denominator)


def change_pct(value: ColumnLike, baseline: ColumnLike) -> Column:
    """Return the percentage change from `baseline` to `value`."""
    return safe_ratio(100 * (as_column(value) - as_column(baseline)), baseline)


@dataclass(frozen=True)
class ExactRatio:
    """A ratio of counts stored as an integer numerator and denominator.

    Avoids floating-point errors at exact thresholds and rounding midpoints, both of which are
    common with small counts. The denominator is never negative.
    """

    numerator: Column
    denominator: Column

    @classmethod
    def of(cls, numerator: ColumnLike, denominator: ColumnLike) -> ExactRatio:
        return cls(
            as_column(numerator).cast(_WIDE_INTEGER),
            as_column(denominator).cast(_WIDE_INTEGER),
        )

    def __sub__(self, other: ExactRatio) -> ExactRatio:
        numerator = (
            self.numerator * other.denominator - other.numerator * self.denominator
        )
        return ExactRatio(numerator, self.denominator * other.denominator)

    def __abs__(self) -> ExactRatio:
        return ExactRatio(F.abs(self.numerator), self.denominator)

    def __gt__(self, threshold: float) -> Column:
        return self._excess_over(threshold) > 0

    def __lt__(self, threshold: float) -> Column:
        return self._excess_over(threshold) < 0

    def percent(self, digits: int) -> Column:
        """Return the percentage to `digits` decimal places, rounding half away from zero."""
        scale = 10**digits
        doubled_numerator = self.numerator * (200 * scale)
        rounding_offset = when(self.numerator < 0, -self.denominator).otherwise(
            self.denominator
        )
        divisor = when(self.denominator > 0, self.denominator * 2)
        return (
            call_function("div", doubled_numerator + rounding_offset, divisor) / scale
        )

    def _excess_over(self, threshold: float) -> Column:
        limit = Fraction(str(threshold))
        excess = self.numerator * limit.denominator - self.denominator * limit.numerator
        return when(self.denominator > 0, excess)
