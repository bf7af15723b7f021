"""Validate and scale raw measurements for use as model features."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.choices import ColumnOrName, as_column


class ValidRange(NamedTuple):
    """The inclusive range of valid values for a measurement."""

    low: float
    high: float

    def valid(self, value: ColumnOrName) -> Column:
        """Return the value, or null if out of range, such as a percentage entered as a GPA."""
        value = as_column(value).cast("double")
        return F.when(value.between(self.low, self.high), value)

    def clipped(self, value: ColumnOrName) -> Column:
        """Clip the value to the range. Null becomes the lower bound."""
        lower_bounded = F.greatest(as_column(value).cast("double"), F.lit(self.low))
        return F.least(lower_bounded, F.lit(self.high))

    def centred(self, value: ColumnOrName) -> Column:
        """Scale valid values to [-1, 1] and impute 0 otherwise. Pair with the ``known`` flag."""
        midpoint = (self.low + self.high) / 2
        half_range = (self.high - self.low) / 2
        return F.coalesce((self.valid(value) - midpoint) / half_range, F.lit(0.0))

    def known(self, value: ColumnOrName) -> Column:
        return self.valid(value).isNotNull().cast("double")


ACT = ValidRange(1, 36)
SAT_RANGE = ValidRange(400, 1600)
GPA_RANGE = ValidRange(0, 5)
MATH_PLACEMENT_RANGE = ValidRange(0, 100)
TERM_CREDITS_RANGE = ValidRange(0, 21)
