"""Window expressions over a monthly panel."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MonthlyWindow:
    """A window partitioned by key and ordered by month.

    A panel has one row per key and month, so each partition holds a few dozen rows regardless of
    customer size. All expressions over the same window share one shuffle and one sort. Offsets
    count rows, not calendar months. Operands are column names or SQL expressions.
    """

    key: str = "org_id"
    month: str = "cohort_month"

    def _over(self, frame: str = "") -> str:
        return f"OVER (PARTITION BY {self.key} ORDER BY {self.month} {frame})"

    def _over_last(self, num_rows: int, skip: int) -> str:
        return self._over(
            f"ROWS BETWEEN {skip + num_rows - 1} PRECEDING AND {skip} PRECEDING"
        )

    def position(self) -> Column:
        """Return the 1-based row number within the partition."""
        return F.expr(f"row_number() {self._over()}")

    def lag(self, value: str, offset: int, default: int | None = None) -> Column:
        """Return the value ``offset`` rows before the current row."""
        default_arg = "" if default is None else f", {default}"
        return F.expr(f"lag({value}, {offset}{default_arg}) {self._over()}")

    def last(self, agg_func: str, value: str, num_rows: int, skip: int = 0) -> Column:
        """Aggregate over a trailing frame of up to ``num_rows`` rows, ending ``skip`` rows before the current row."""
        return F.expr(f"{agg_func}({value}) {self._over_last(num_rows, skip)}")

    def mean(self, amount: str, num_rows: int, skip: int = 0) -> Column:
        """Return the mean of a count or two-decimal amount over the same frame as ``last``, as a double.

        Values are scaled to integer hundredths, which sum exactly as doubles. A charge and its reversal
        therefore net to exactly zero without the cost of much slower decimal arithmetic.
        """
        return F.expr(
            f"avg(rint(double({amount}) * 100)) {self._over_last(num_rows, skip)} / 100"
        )

    def earlier(self, agg_func: str, value: str, skip: int = 1) -> Column:
        """Aggregate over all preceding rows. Pass ``skip=0`` to include the current row."""
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {skip} PRECEDING"
        return F.expr(f"{agg_func}({value}) {self._over(frame)}")

    def upcoming(self, agg_func: str, value: str, num_rows: int) -> Column:
        """Aggregate over the following ``num_rows`` rows."""
        frame = f"ROWS BETWEEN 1 FOLLOWING AND {num_rows} FOLLOWING"
        return F.expr(f"{agg_func}({value}) {self._over(frame)}")
