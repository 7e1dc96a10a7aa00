"""Spark session setup and configuration helpers."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows each micro-batch down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_settings_lock = threading.RLock()


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def choose_partition_count(spark: SparkSession, estimated_partitions: int) -> int:
    """Choose a partition count given ``estimated_partitions``, an estimate based on data size.

    Intended for shuffles whose small partitions Spark does not coalesce automatically. Uses at
    least one partition per core, capped at the session's shuffle partition count.
    """
    target_partitions = max(estimated_partitions, spark.sparkContext.defaultParallelism)
    return min(target_partitions, get_shuffle_partitions(spark))


def run_concurrently(
    spark: SparkSession, first_action: Callable, *other_actions: Callable
) -> None:
    """Run independent Spark actions concurrently, raising any error only after all have finished.

    Actions inherit the caller's job group and other local properties, so they are cancelled
    with the caller.
    """

    def run_in_session(action: Callable) -> None:
        # New threads have no active session, which Spark needs to resolve registered data sources.
        session_class = getattr(spark._jvm, "org.apache.spark.sql.SparkSession")
        session_class.setActiveSession(spark._jsparkSession)
        action()

    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inherit_properties(run_in_session), action)
            for action in other_actions
        ]
        first_action()
    for future in futures:
        future.result()


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries in ``defaults`` that are not already set in the session config."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, holding a lock so each thread restores the correct values."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
