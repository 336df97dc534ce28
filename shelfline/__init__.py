"""Stock availability and replenishment analytics on Spark."""

from shelfline.run_calendar import RunCalendar
from shelfline.session import build_session
from shelfline.sources.tables import SourceTables

__all__ = ["RunCalendar", "SourceTables", "build_session"]
