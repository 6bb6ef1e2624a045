"""Helpers for creating a Spark session and running actions concurrently."""

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_SKEWED_BLOCK_FACTOR_SETTING = "spark.shuffle.accurateBlockSkewedFactor"

SESSION_OPTIONS = {
    # An amount that overflows its type must fail the load instead of turning into null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark records only average block sizes above 2,000 shuffle partitions, which hides skew.
    _SKEWED_BLOCK_FACTOR_SETTING: "5",
    # A load runs a few hundred small query plans. These two options reduce plan construction and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # List ten years of monthly partitions on the driver without launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session configured for the warehouse; ``options`` override the defaults."""
    builder = SparkSession.builder.appName("forecourt").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, used as a proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def warn_if_skew_undetectable(spark: SparkSession) -> None:
    """Log a warning if an externally created session would not detect and split skewed join partitions."""
    if (
        get_shuffle_partitions(spark) > 2000
        and float(spark.conf.get(_SKEWED_BLOCK_FACTOR_SETTING, "-1")) < 0
    ):
        log.warning(
            "Hot keys will not be split: start the session with %s=5",
            _SKEWED_BLOCK_FACTOR_SETTING,
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]], max_workers: int
) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets jobs for small tables use the cores that a large one leaves idle. Every action runs even
    if another fails; the first failure in input order is raised once all have finished.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
