"""SparkSession helpers and default configuration for the jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# These can only be set at session startup.
STARTUP_CONFIG = {
    # Above 2,000 shuffle partitions, Spark would otherwise report only average block sizes, hiding key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing a column expression's call site takes PySpark longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``settings``. Master, memory and partition counts are left to spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    _apply_missing_defaults(spark, SESSION_DEFAULTS)
    return spark


def is_local_master(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    added_keys = _apply_missing_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a small number of items concurrently so that their Spark jobs can use idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _apply_missing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys
