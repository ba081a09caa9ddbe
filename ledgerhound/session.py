"""Spark session setup with the recommended settings for these jobs.

The settings don't affect results: every function in the library also works with your own session.
"""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A few consecutive reports generate more classes than the default 100-entry codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python stack trace for each Column call costs more than running most small reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For each currently overridden setting: its original value, followed by the active overrides.
_ACTIVE_SETTING_VALUES: dict[tuple[SparkSession, str], list[str | None]] = {}
_SETTINGS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Omit `master` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("ledgerhound").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block. Blocks in different threads may overlap."""
    with ExitStack() as stack:
        for name, value in settings.items():
            with _SETTINGS_LOCK:
                values = _ACTIVE_SETTING_VALUES.get((spark, name)) or [
                    spark.conf.get(name, None)
                ]
                spark.conf.set(name, value)
                _ACTIVE_SETTING_VALUES[spark, name] = [*values, value]
            stack.callback(_remove_setting_override, spark, name, value)
        yield


def _remove_setting_override(spark: SparkSession, name: str, value: str) -> None:
    with _SETTINGS_LOCK:
        original, *overrides = _ACTIVE_SETTING_VALUES.pop((spark, name))
        del overrides[
            max(i for i, override in enumerate(overrides) if override == value)
        ]
        if overrides:
            _ACTIVE_SETTING_VALUES[spark, name] = [original, *overrides]
        if (current := [original, *overrides][-1]) is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, current)
