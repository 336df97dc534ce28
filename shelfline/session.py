"""SparkSession setup and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 10

# These settings only affect performance: results are the same in any session, regardless of its time zone.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Static filters already prune partitions. Dynamic pruning on every country join only bloats the plan.
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "false",
    # Capturing the Python call site of every column slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference count and original config values for each active override.
_overrides: dict[tuple, tuple[int, dict]] = {}
_overrides_lock = threading.Lock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs, in local mode if ``local_cores`` is set, otherwise on the submitted master."""
    builder = SparkSession.builder.appName("shelfline").config(map=SETTINGS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(
                "spark.sql.sources.parallelPartitionDiscovery.parallelism", local_cores
            )
            # Local files are cheap to open, so even small ones are worth splitting across cores.
            .config("spark.sql.files.openCostInBytes", "512k")
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL ``settings`` for the whole session for the duration of a ``with`` block.

    Blocks with the same settings may overlap across threads; the last one to exit restores the original values.
    """
    key = spark, frozenset(settings.items())
    with _overrides_lock:
        ref_count, original_settings = _overrides.get(key) or (
            0,
            {name: spark.conf.get(name, None) for name in settings},
        )
        _overrides[key] = ref_count + 1, original_settings
        _apply_settings(spark, settings)
    try:
        yield
    finally:
        with _overrides_lock:
            if ref_count := _overrides.pop(key)[0] - 1:
                _overrides[key] = ref_count, original_settings
            else:
                _apply_settings(spark, original_settings)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently so that small jobs can use the cores a large job leaves idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item using :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
