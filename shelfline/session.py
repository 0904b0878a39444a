"""Spark session configuration and helpers for sharing a session between threads."""

import contextlib
import contextvars
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Sources send duplicate JSON keys. Keep the last value instead of rejecting the record.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions, even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Settings for sessions created by this library, whose jobs build many large, similar expressions.
OWN_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_STATE_STORE = "spark.sql.streaming.stateStore"
STREAMING_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session and return it."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def configure_streaming(spark: SparkSession) -> None:
    """Apply the required settings and default to the RocksDB state store if none is configured."""
    configure(spark)
    for name, value in STREAMING_DEFAULTS.items():
        _set_default(spark, name, value)


def limit_python_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a limit is already configured."""
    _set_default(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def build_session(app_name: str) -> SparkSession:
    """Get or create a session. Master, memory and storage settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=OWN_SESSION_SETTINGS)
    return configure(builder.getOrCreate())


@contextlib.contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the actions in a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run Spark actions concurrently, wait for all of them, and raise the first error."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    for future in futures:
        future.result()


def _set_default(spark: SparkSession, name: str, value: str) -> None:
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)
