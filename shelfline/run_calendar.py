"""Report dates and lookback windows derived from the run date of a daily job."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


@dataclass(frozen=True)
class RunCalendar:
    """Report dates and lookback windows for the run on ``run_date``."""

    run_date: date

    def days_ago(self, days: int) -> date:
        return self.run_date - timedelta(days)

    @property
    def yesterday(self) -> date:
        return self.days_ago(1)

    @property
    def two_weeks_ago(self) -> date:
        return self.days_ago(14)

    @property
    def four_weeks_ago(self) -> date:
        return self.days_ago(28)

    @property
    def report_dates(self) -> list[date]:
        """The three as-of dates of the availability snapshot, oldest first."""
        return [self.four_weeks_ago, self.two_weeks_ago, self.yesterday]

    @property
    def stock_start(self) -> date:
        """Start date of the thirteen weeks of shop and warehouse history."""
        return self.days_ago(91)

    @property
    def sourcing_start(self) -> date:
        """Start date of the sourcing history: two weeks before the oldest report date."""
        return self.days_ago(42)

    @property
    def panel_start(self) -> date:
        """Start date of the 56-day window, ending yesterday, for which reorder decisions are recomputed."""
        return self.days_ago(56)

    @property
    def sales_start(self) -> date:
        """Start date of the 90-day window, ending yesterday, used for sales totals."""
        return self.days_ago(90)
