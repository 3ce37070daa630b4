"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no JARs, and a per-session class loader slows code generation for every stage.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Job results do not depend on them."""
    builder = SparkSession.builder.appName("starmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent steps concurrently so that a small step doesn't leave the cluster idle.

    Returns the results keyed by step name. A failure is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}


def map_concurrently(
    spark: SparkSession, func: Callable[[str], T], names: Iterable[str]
) -> dict[str, T]:
    """Apply ``func`` to each name using ``run_concurrently``."""
    return run_concurrently(spark, {name: partial(func, name) for name in names})
