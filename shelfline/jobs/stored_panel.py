"""Incrementally maintained reorder panel: each daily run recomputes only the rows affected by new or late data.

::

    <folder>/<last day>/rows/country=<code>/*.parquet
    <folder>/<last day>/purchases/country=<code>/*.parquet
    <folder>/<last day>/files/feed=<name>/*.parquet      manifest of the source files seen by an update
    <folder>/<last day>/_finished.json

Each daily *version* is derived from the previous one without modifying it, so a refresh can safely
fail or be retried at any point. Cleaning up old versions is left to the owner's retention policy.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.stock import is_out, is_own_stock
from shelfline.keys import SKU, SKU_DAY
from shelfline.operators.bloom import BloomFilter
from shelfline.operators.chain import filter_actual_purchases
from shelfline.operators.demand import LONGEST_WINDOW_DAYS
from shelfline.operators.relational import union_all
from shelfline.operators.reorder import (
    PANEL_MEASURES,
    decide_days,
    panel_histories,
    collect_purchase_spans,
)
from shelfline.plans.extracts import whole_chain
from shelfline.run_calendar import RunCalendar
from shelfline.session import run_concurrently
from shelfline.sources.arrivals import read_new_arrivals, build_file_manifest
from shelfline.sources.folders import Folder, ScratchWorkspace
from shelfline.sources.splits import scale_shuffles_to_input
from shelfline.sources.stored import PartitionedTable
from shelfline.sources.tables import SourceTables

log = logging.getLogger(__name__)

# New and late-arriving rows of the stock and sourcing feeds, keyed by feed name.
Arrivals = SourceTables | Mapping[str, DataFrame]

# Each SKU's stale days are stored as a bitmask in a single long.
MAX_PANEL_DAYS = 62

_PANEL_KEY = [*SKU, "reorder_date"]
_COMMIT_MARKER = "_finished.json"


@dataclass(frozen=True)
class PanelPeriod:
    """The date range of a panel and the start dates of the stock and sourcing history it depends on."""

    first: date
    last: date
    stock_start: date
    sourcing_start: date

    def __post_init__(self) -> None:
        if not (
            self.stock_start <= self.first
            and 0 <= (self.last - self.first).days < MAX_PANEL_DAYS
        ):
            raise ValueError(
                f"a stored panel has 1 to {MAX_PANEL_DAYS} days, all within the stock history"
            )

    @classmethod
    def of(cls, calendar: RunCalendar) -> PanelPeriod:
        return cls(
            calendar.panel_start,
            calendar.yesterday,
            calendar.stock_start,
            calendar.sourcing_start,
        )

    @property
    def history_starts(self) -> dict[str, date]:
        return {"daily_stock": self.stock_start, "sourcing_daily": self.sourcing_start}

    def moved(self, days: int) -> PanelPeriod:
        """Return the period shifted forward by ``days``, with the same history start dates."""
        return replace(
            self, first=self.first + timedelta(days), last=self.last + timedelta(days)
        )


class StoredPanel:
    """Persisted output of :func:`shelfline.operators.reorder.reorder_panel`, with change-tracking columns.

    ``recomputed`` flags the rows computed by the last refresh. ``earlier_reorder_point`` and
    ``earlier_recommendation`` hold the previous version's values, or null if it had no such row.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def editions(self) -> list[date]:
        """Return the end dates of the committed versions, oldest first."""
        return [
            day
            for day in map(date.fromisoformat, self.folder.names("????-??-??"))
            if self._edition(day).note()
        ]

    def read(self, last: date | None = None) -> DataFrame:
        """Read the version that ends on ``last``, or the latest version by default."""
        if not (
            committed_dates := [day for day in self.editions() if last in (None, day)]
        ):
            raise FileNotFoundError(f"{self.folder.path} has no such finished panel")
        return self._edition(committed_dates[-1]).rows.read()

    def build(self, tables: SourceTables, period: PanelPeriod) -> None:
        """Compute and store every row of ``period``."""
        version = self._edition(period.last)
        end_dates = version.begin(tables, period)
        histories = panel_histories(
            _stock_history(tables, period, end_dates), period.first, period.last
        )
        computed = decide_days(
            histories, _sourcing_history(tables, period), version.purchases.read()
        )
        with scale_shuffles_to_input(tables["daily_stock"]):
            version.finish(_merged(computed, computed.limit(0)), period, end_dates)

    def refresh(
        self, tables: SourceTables, arrivals: Arrivals, period: PanelPeriod
    ) -> None:
        """Produce the same result as :meth:`build` incrementally, reusing unaffected rows of the previous version.

        ``tables`` must contain all rows, and ``arrivals`` at least the stock and sourcing rows that the
        previous version did not process. Purchases are diffed against the stored ones instead, since
        a document's status can change without it being redelivered. Only these days are computed:

        * days that the previous version did not cover;
        * for a late stock row, its day and, if the SKU was available, later days whose windows include it;
        * for a late sourcing row, its day;
        * days on which a purchase is now open but was not before, or vice versa.

        Rows added or dropped by a change in the history start date are treated as late rows.
        Falls back to a full build if there is no previous version or it starts after ``period.first``.
        """
        previous = self._edition_before(period)
        if not previous or period.first < previous.period.first:
            self.build(tables, period)
            return
        version = self._edition(period.last)
        end_dates = version.begin(tables, period)
        with ScratchWorkspace(
            tables.spark, "panel"
        ) as scratch, scale_shuffles_to_input(tables["daily_stock"]):
            stale = scratch.store(
                _stale_days(
                    tables, arrivals, period, previous, version.purchases.read()
                ),
                "stale",
            )
            bloom = BloomFilter(_explode_stale_days(stale, period), SKU_DAY)
            watermark = _lookup_country_date(previous.reach, period)
            is_candidate = F.col("may_be_stale") | (F.col("grass_date") > watermark)

            def needs_recompute(position: Column) -> Column:
                is_stale = (
                    F.getbit(
                        "stale_days", F.datediff(position.as_of, F.lit(period.first))
                    )
                    == 1
                )
                return (position.as_of > watermark) | is_stale

            histories = (
                bloom.mark(_stock_history(tables, period, end_dates), "may_be_stale")
                .transform(
                    panel_histories, period.first, period.last, where=is_candidate
                )
                .join(stale, SKU, "left")
                .withColumn("positions", F.filter("positions", needs_recompute))
            )
            sourcing = bloom.mark(
                _sourcing_history(tables, period), "may_be_stale"
            ).filter(is_candidate)
            computed = decide_days(histories, sourcing, version.purchases.read())
            stored = previous.rows.read().filter(
                F.col("reorder_date").between(
                    period.first, _lookup_country_date(end_dates, period)
                )
            )
            stored = stored.withColumn("grass_date", F.col("reorder_date"))
            # Rows that the Bloom filter rules out as stale are copied over without a shuffle.
            rows = _merged(computed, bloom.keep(stored)).unionByName(
                _merged(computed.limit(0), bloom.reject(stored))
            )
            version.finish(rows, period, end_dates)

    def update(self, tables: SourceTables, period: PanelPeriod) -> None:
        """Run :meth:`refresh` on append-only feeds, using the rows of newly added files as the arrivals.

        Falls back to a full build if the previous version was not written by this method, or if one
        of its source files has since been deleted or modified, for example by compaction.
        """
        previous = self._edition_before(period)
        with ScratchWorkspace(tables.spark, "files") as scratch:
            # List files before reading any rows, so a file that lands mid-run is picked up by the next run.
            manifest = scratch.store(
                build_file_manifest(tables, period.history_starts), "register"
            )
            previous_manifest = previous.seen_files() if previous else None
            if previous_manifest is not None and (
                arrivals := read_new_arrivals(
                    tables, previous_manifest, manifest, previous.period.history_starts
                )
            ):
                self.refresh(tables, arrivals, period)
            else:
                log.info(
                    "no earlier panel rests on the present files; computing all days up to %s",
                    period.last,
                )
                self.build(tables, period)
            self._edition(period.last).record_files(manifest)

    def _edition(self, last: date) -> _PanelVersion:
        return _PanelVersion(self.folder / last.isoformat())

    def _edition_before(self, period: PanelPeriod) -> _PanelVersion | None:
        return next(
            (
                self._edition(day)
                for day in reversed(self.editions())
                if day < period.last
            ),
            None,
        )


class _PanelVersion:
    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self.rows = PartitionedTable(folder / "rows")
        self.purchases = PartitionedTable(folder / "purchases")
        self._files = PartitionedTable(folder / "files", ["feed"])

    def note(self) -> dict:
        """Return the commit metadata, or an empty dict if the version is not committed."""
        return json.loads(
            self._folder.contains(_COMMIT_MARKER)
            and self._folder.read_text(_COMMIT_MARKER)
            or "{}"
        )

    @property
    def period(self) -> PanelPeriod:
        return PanelPeriod(**self._dates("period"))

    @property
    def reach(self) -> dict[str, date]:
        """The panel's end date per country, capped at the latest date in that country's sourcing feed."""
        return self._dates("reach")

    def begin(self, tables: SourceTables, period: PanelPeriod) -> dict[str, date]:
        """Invalidate any previous attempt, store the open purchases, and return the end dates for :attr:`reach`."""
        spans = collect_purchase_spans(
            filter_actual_purchases(whole_chain(tables)), period.first, period.last
        )
        cutoffs = tables.latest_dates("sourcing_daily").filter(
            F.col("latest_date") >= period.sourcing_start
        )
        self._folder.write_text(_COMMIT_MARKER, "")
        _, latest_dates = run_concurrently(
            tables.spark,
            lambda: self.purchases.replace(spans, compact=False),
            cutoffs.collect,
        )
        return {country: min(day, period.last) for country, day in latest_dates}

    def finish(
        self, rows: DataFrame, period: PanelPeriod, reach: Mapping[str, date]
    ) -> None:
        self.rows.replace(rows, compact=False)
        self._folder.write_text(
            _COMMIT_MARKER,
            json.dumps({"period": asdict(period), "reach": reach}, default=str),
        )

    def record_files(self, manifest: DataFrame) -> None:
        """Add the source file manifest to a committed version. A rerun invalidates it along with the commit marker."""
        self._files.replace(manifest)
        self._folder.write_text(
            _COMMIT_MARKER, json.dumps(self.note() | {"has_files": True})
        )

    def seen_files(self) -> DataFrame | None:
        return self._files.read() if self.note().get("has_files") else None

    def _dates(self, name: str) -> dict[str, date]:
        return {key: date.fromisoformat(day) for key, day in self.note()[name].items()}


def _stock_history(
    tables: SourceTables, period: PanelPeriod, reach: Mapping[str, date]
) -> DataFrame:
    in_range = F.col("grass_date").between(
        period.stock_start, _lookup_country_date(reach, period)
    )
    return tables["daily_stock"].filter(is_own_stock() & in_range)


def _sourcing_history(tables: SourceTables, period: PanelPeriod) -> DataFrame:
    start_date = max(period.sourcing_start, period.first)
    return tables["sourcing_daily"].filter(
        F.col("grass_date").between(start_date, period.last)
    )


def _lookup_country_date(reach: Mapping[str, date], period: PanelPeriod) -> Column:
    """Look up the row's country in ``reach``, defaulting to the day before the panel starts."""
    cases = (F.when(F.col("country") == country, day) for country, day in reach.items())
    return F.coalesce(*cases, F.lit(period.first - timedelta(1)))


def _stale_days(
    tables: SourceTables,
    arrivals: Arrivals,
    period: PanelPeriod,
    previous: _PanelVersion,
    purchases: DataFrame,
) -> DataFrame:
    """Return the SKUs whose stored rows may have changed. Bit ``k`` of ``stale_days`` marks panel day ``k``."""
    day = F.col("grass_date")
    previous_period = previous.period
    watermark = _lookup_country_date(previous.reach, period)

    def build_day_mask(first: Column, last: Column) -> Column:
        """Return a bitmask of the stored days from ``first`` to ``last``, inclusive."""
        start = F.greatest(F.datediff(first, F.lit(period.first)), F.lit(0))
        end = F.datediff(F.least(last, watermark), F.lit(period.first)) + 1
        start_bit, end_bit = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), shift)
            for shift in (start, end)
        )
        return F.when(start < end, end_bit - start_bit)

    def get_changed_rows(feed: str, *start_dates: date) -> DataFrame:
        """Return a feed's late rows, plus the rows between its old and new history ``start_dates``."""
        min_start, max_start = sorted(start_dates)
        late_rows = arrivals[feed].filter(day >= max_start)
        return (
            late_rows
            if min_start == max_start
            else late_rows.union(
                tables[feed].filter((day >= min_start) & (day < max_start))
            )
        )

    def select_open_day_masks(spans: DataFrame, name: str) -> DataFrame:
        return spans.select(*SKU, F.inline("spans")).select(
            *SKU, build_day_mask(F.col("first"), F.col("last")).alias(name)
        )

    stock = get_changed_rows(
        "daily_stock", previous_period.stock_start, period.stock_start
    ).filter(is_own_stock())
    sourcing = get_changed_rows(
        "sourcing_daily", previous_period.sourcing_start, period.sourcing_start
    )
    last_affected = F.when(is_out(), day).otherwise(
        F.date_add(day, LONGEST_WINDOW_DAYS - 1)
    )
    mask_dfs = [
        stock.select(*SKU, build_day_mask(day, last_affected).alias("late")),
        sourcing.select(*SKU, build_day_mask(day, day).alias("late")),
        select_open_day_masks(previous.purchases.read(), "was_open"),
        select_open_day_masks(purchases, "is_open"),
    ]
    late_mask, was_open_mask, is_open_mask = (
        F.zeroifnull(F.bit_or(name)) for name in ("late", "was_open", "is_open")
    )
    stale_mask = late_mask.bitwiseOR(was_open_mask.bitwiseXOR(is_open_mask))
    return (
        union_all(mask_dfs)
        .groupBy(*SKU)
        .agg(stale_mask.alias("stale_days"))
        .filter("stale_days != 0")
    )


def _explode_stale_days(stale: DataFrame, period: PanelPeriod) -> DataFrame:
    """Explode the bitmasks from :func:`_stale_days` into one row per SKU and stale day."""
    day_offsets = F.explode(
        F.sequence(F.lit(0), F.lit((period.last - period.first).days))
    )
    exploded = stale.withColumn("number", day_offsets).filter(
        F.getbit("stale_days", F.col("number")) == 1
    )
    return exploded.select(
        *SKU, F.date_add(F.lit(period.first), F.col("number")).alias("grass_date")
    )


def _merged(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert the ``fresh`` rows into the ``stored`` rows on the panel key."""
    measures = F.struct(*PANEL_MEASURES)
    new = fresh.select(*_PANEL_KEY, measures.alias("new"))
    old = stored.select(*_PANEL_KEY, measures.alias("old"))
    return new.join(old, _PANEL_KEY, "full").selectExpr(
        *("country", "sku_id", "reorder_date"),
        *(f"coalesce(new, old).{name} AS {name}" for name in PANEL_MEASURES),
        "old.reorder_point AS earlier_reorder_point",
        "old.reorder_recommendation AS earlier_recommendation",
        "new IS NOT NULL AS recomputed",
    )
