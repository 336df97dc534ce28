"""Directory layout of a daily run's tables and the progress log that tracks its finished stages.

::

    <output>/<run date>/<stage>/<table>/country=<code>/part-*.parquet
    <output>/<run date>/_progress/<number>.json
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from shelfline.run_calendar import RunCalendar
from shelfline.sources.bucketed import BucketedFeed
from shelfline.sources.folders import Folder
from shelfline.sources.stored import PartitionedTable

STAGES = ("extracts", "snapshots", "tracker", "reports")


class RunFolder:
    """The stage outputs of one run date. This folder is the only state shared between attempts."""

    def __init__(self, output: Folder, calendar: RunCalendar) -> None:
        self.spark = output.spark
        self.calendar = calendar
        self.folder = output / calendar.run_date.isoformat()
        self._progress = self.folder / "_progress"

    def table(self, stage: str, name: str) -> PartitionedTable:
        partition_by = ["country", "as_of"] if stage == "snapshots" else ["country"]
        return PartitionedTable(self.folder / stage / name, partition_by)

    def feed(self, name: str) -> BucketedFeed:
        """Return the bucketed extract called ``name``."""
        return BucketedFeed(self.folder / STAGES[0] / name)

    def finished_stages(self) -> dict[str, dict[str, int]]:
        """Return each country's finished stages, mapped to the attempt that built them.

        Starting a stage invalidates it and all downstream stages until they are rebuilt, so partially
        written tables and tables built from stale inputs are never treated as finished.
        """
        finished: dict[str, dict[str, int]] = {}
        for event in self._events():
            upstream = STAGES[: STAGES.index(event["stage"])]
            for country in event["countries"]:
                stages = {
                    stage: attempt
                    for stage, attempt in finished.get(country, {}).items()
                    if stage in upstream
                }
                finished[country] = stages | (
                    {event["stage"]: event["attempt"]} if event["finished"] else {}
                )
        return finished

    def countries_with(self, stage: str, countries: Iterable[str]) -> list[str]:
        """Return the subset of ``countries`` that have finished ``stage``."""
        finished = self.finished_stages()
        return [country for country in countries if stage in finished.get(country, {})]

    def next_attempt(self) -> int:
        return 1 + max((event["attempt"] for event in self._events()), default=0)

    def record(
        self, stage: str, countries: Sequence[str], attempt: int, *, finished: bool
    ) -> None:
        """Atomically write a progress event marking ``stage`` as about to be written or as finished."""
        event = {
            "attempt": attempt,
            "stage": stage,
            "countries": list(countries),
            "finished": finished,
        }
        event_id = f"{len(self._progress.names('*.json')):06d}"
        self._progress.write_text(f"{event_id}.draft", json.dumps(event))
        (self._progress / f"{event_id}.draft").move_to(
            self._progress / f"{event_id}.json"
        )

    def _events(self) -> list[dict]:
        return [
            json.loads(self._progress.read_text(name))
            for name in self._progress.names("*.json")
        ]
