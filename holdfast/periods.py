"""Run dates and month ranges. The system clock is never read, so runs are reproducible."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported and default prediction horizons for attrition labels, in months.
HORIZONS = (3, 6, 8, 12)
DEFAULT_HORIZON = 8


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    """Return the last day of the month of ``day``."""
    return month_start(day, 1) - timedelta(days=1)


@dataclass(frozen=True)
class MonthSpan:
    """A range of ``count`` consecutive calendar months, starting with the month of ``first``."""

    first: date
    count: int = 1

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError(
                f"a span from {self.first} needs at least one month, not {self.count}"
            )

    @classmethod
    def ending(cls, end_date: date, count: int) -> MonthSpan:
        """Create a span of ``count`` months up to and including the month of ``end_date``."""
        return cls(month_start(end_date, 1 - count), count)

    @classmethod
    def between(cls, start_date: date, end_date: date) -> MonthSpan:
        """Create a span from the month of ``start_date`` to the month of ``end_date``, inclusive."""
        return cls(
            start_date,
            12 * (end_date.year - start_date.year)
            + end_date.month
            - start_date.month
            + 1,
        )

    @property
    def starts(self) -> list[date]:
        return [month_start(self.first, offset) for offset in range(self.count)]

    @property
    def ends(self) -> list[date]:
        return [month_end(start) for start in self.starts]

    def holds(self, column: str) -> Column:
        """Test whether a date or timestamp column is in the span, using a range to allow predicate pushdown."""
        value = F.col(column)
        return (value >= month_start(self.first)) & (
            value < month_start(self.first, self.count)
        )


@dataclass(frozen=True)
class Calendar:
    """Date configuration for a pipeline run.

    Attributes:
        run_date: The date the sources were extracted. Its month is incomplete.
        anchor_date: The date from which the ownership history is reliable.
        first_month: The first month of the feature panels.
        panel_months: Length of the feature panels; by default up to the last complete month.
        status_months: Months of status history, including the incomplete current month.
        call_cutover: The date the new phone system replaced the old one.
        extra_maturity_months: Additional months after the horizon before a label is considered mature.
    """

    run_date: date = date(2026, 5, 15)
    anchor_date: date = date(2026, 3, 1)
    first_month: date = date(2023, 1, 1)
    panel_months: int | None = None
    status_months: int = 37
    call_cutover: date = date(2025, 11, 1)
    extra_maturity_months: int = 0

    def dates(self) -> dict[str, str]:
        """Serialize all settings to strings, to be stored as metadata on dependent tables."""
        return {name: str(value) for name, value in asdict(self).items()}

    @property
    def current_month(self) -> date:
        return month_start(self.run_date)

    @property
    def last_complete_month(self) -> date:
        return month_start(self.run_date, -1)

    @property
    def panel_span(self) -> MonthSpan:
        if self.panel_months is not None:
            return MonthSpan(self.first_month, self.panel_months)
        return MonthSpan.between(self.first_month, self.last_complete_month)

    @property
    def status_span(self) -> MonthSpan:
        return MonthSpan.ending(self.run_date, self.status_months)

    def last_mature_month(self, horizon: int) -> date:
        """Return the latest month whose label for ``horizon`` is considered mature.

        Silent attrition is only confirmed by subsequent months, so extra maturity months are safer.
        """
        return month_start(self.run_date, -horizon - self.extra_maturity_months)

    def complete_months(self, count: int) -> MonthSpan:
        """Return the span of the latest ``count`` complete months."""
        return MonthSpan.ending(self.last_complete_month, count)


DEFAULT_CALENDAR = Calendar()
