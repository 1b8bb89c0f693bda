"""Validate and parse dates and numbers stored as strings.

Spark's casts are lenient: they accept `1e3` as a number and `2023-1-5` as a date. The exports must
follow stricter formats, so a regex validates each value and the cast only converts it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TextFormat:
    """A string format, defined by a validation regex and a SQL template that casts valid values."""

    pattern: str
    conversion: str

    def convert(self, column: str) -> Column:
        """Cast a well-formed string to the target type."""
        return F.expr(self.conversion.format(f"`{column}`"))

    def fits(self, column: str) -> Column:
        """Return whether the value matches the regex, or null for null. A matching date may still be invalid."""
        return F.col(column).rlike(self.pattern)

    def is_malformed(self, column: str) -> Column:
        """Return whether a non-null value fails the regex or the cast. Empty strings are malformed; nulls are not."""
        return F.isnotnull(column) & ~(
            self.fits(column) & self.convert(column).isNotNull()
        )


DAY = TextFormat(
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "try_cast(substring(ltrim({}), 1, 10) AS date)",
)
WHOLE_NUMBER = TextFormat(
    r"\A *-?[0-9]{1,9}(\.0+)? *\z", "try_cast(substring_index({}, '.', 1) AS bigint)"
)
CODE = replace(WHOLE_NUMBER, conversion="try_cast(substring_index({}, '.', 1) AS int)")
AMOUNT = TextFormat(
    r"\A *-?[0-9]{1,14}(\.[0-9]{1,4})? *\z", "try_cast({} AS decimal(18,4))"
)
