"""Spark session setup for the CLI, and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job can generate more than the default 100 classes, and the next reuses most of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

_settings_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit.

    These settings don't affect results, so the library also runs on an externally created session.
    """
    builder = SparkSession.builder.appName("panelcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Apply `settings` and any `defaults` the user hasn't set, restoring the old values on exit.

    A lock is held for the whole block, so only one thread overrides settings at a time.
    """
    with _settings_lock:
        previous = {
            key: spark.conf.get(key, None) for key in [*settings, *(defaults or ())]
        }
        overrides = {
            key: value
            for key, value in (defaults or {}).items()
            if previous[key] is None
        }
        overrides.update(settings)
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key in overrides:
                if previous[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous[key])
