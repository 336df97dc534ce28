"""Prepared inputs for a daily run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.series import collect_daily_series
from shelfline.keys import SKU
from shelfline.operators.catalog import resolve_purchase_type, build_sku_catalog
from shelfline.operators.chain import filter_actual_purchases
from shelfline.operators.sourcing import (
    filter_days_to_sourcing_cutoff,
    filter_to_sourcing_cutoff,
)
from shelfline.plans.extracts import EXTRACTS, warehouse_history
from shelfline.run_calendar import RunCalendar
from shelfline.sources.folders import materialise
from shelfline.sources.tables import SourceTables


class RunInputs:
    """A run's calendar and extracts, read from the source tables or from a saved stage.

    Extracts are loaded lazily on first access, so a plan reads only the tables it needs.
    In addition to the ten standard extracts, 'warehouse' provides cost and colour together.
    """

    def __init__(
        self, calendar: RunCalendar, extract: Callable[[str], DataFrame]
    ) -> None:
        self.calendar = calendar
        self.extract = cache(extract)

    @classmethod
    def from_tables(
        cls,
        tables: SourceTables,
        calendar: RunCalendar,
        countries: Sequence[str] | None = None,
    ) -> RunInputs:
        """Create inputs for ``countries`` (default: all), skipping other countries' partitions and regional tables.

        The exception is the brand extract, which covers the SKUs listed in any country of ``tables``.
        """

        def load_extract(name: str) -> DataFrame:
            extract_fn = (EXTRACTS | {"warehouse": warehouse_history})[name]
            if countries is None:
                return extract_fn(tables, calendar)
            df = extract_fn(
                tables if name == "brand" else tables.of_countries(countries), calendar
            )
            return df.filter(F.col("country").isin(*countries))

        return cls(calendar, load_extract)

    def with_shared_chain(self) -> RunInputs:
        """Return a copy with the purchase chain materialised, since the tracker plans read it several times."""
        pruned_chain = self.chain.drop("status_text", "sourcing_status", "po_quantity")
        return self.with_extract("chain", materialise(pruned_chain, "chain"))

    def with_shared_stock(self) -> RunInputs:
        """Return a copy with the stock extract exploded from :attr:`stock_days`, so both reuse one shuffle."""
        return self.with_extract(
            "stock", self._packed_stock.select(*SKU, F.inline("stock_days"))
        )

    def with_extract(self, extract_name: str, df: DataFrame) -> RunInputs:
        """Return a copy with the named extract replaced by ``df``."""
        return RunInputs(
            self.calendar,
            lambda name: df if name == extract_name else self.extract(name),
        )

    @property
    def stock(self) -> DataFrame:
        return self.extract("stock")

    @property
    def sourcing(self) -> DataFrame:
        return self.extract("sourcing")

    @cached_property
    def stock_history(self) -> DataFrame:
        """The stock extract, filtered to dates up to the end of each country's sourcing feed."""
        return filter_to_sourcing_cutoff(self.stock, self.sourcing)

    @cached_property
    def stock_days(self) -> DataFrame:
        """:attr:`stock_history` as one row per SKU, with its daily records in the ``stock_days`` array column."""
        return filter_days_to_sourcing_cutoff(
            self._packed_stock, "stock_days", self.sourcing
        )

    @cached_property
    def _packed_stock(self) -> DataFrame:
        is_decision_day = F.col("grass_date") == self.calendar.four_weeks_ago
        label_columns = (
            F.when(is_decision_day, F.col(name)).alias(name)
            for name in ("category", "shopid")
        )
        daily_series = collect_daily_series(
            "real_sales",
            "sales",
            "flash_sales",
            "be_stock",
            "l30d_forecast",
            *label_columns,
        )
        valid_stock = self.stock.filter("sku_id IS NOT NULL AND country IS NOT NULL")
        return valid_stock.groupBy(*SKU).agg(daily_series.alias("stock_days"))

    @cached_property
    def chain(self) -> DataFrame:
        return filter_actual_purchases(self.extract("chain"))

    @cached_property
    def catalog(self) -> DataFrame:
        return build_sku_catalog(self.extract("profile"), self.extract("category"))

    @cached_property
    def purchase_types(self) -> DataFrame:
        return resolve_purchase_type(self.extract("purchase_type"))
