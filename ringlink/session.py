"""Spark session configuration used by the library."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Source timestamps are timezone-naive UTC; adaptive query execution (AQE) handles skewed join keys.
_REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Tuning defaults for sessions the library creates, applied only if the cluster has not set them.
_TUNING_SETTINGS = {
    # Write timestamps with Parquet statistics so that filters on them can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Prefer shuffled hash join to sort-merge join when runtime statistics show every partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Most aggregations here have nearly as many keys as rows, so the two-level hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # The JVM won't JIT-compile larger methods, and interpreting them is far slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let repeated stages reuse their generated classes.
    "spark.sql.codegen.useIdInClassName": "false",
    # Constraint propagation time is exponential in a predicate's column count, and pair scores use dozens of columns.
    "spark.sql.constraintPropagation.enabled": "false",
}

# Static settings that can only be set at session startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # One run generates more classes than the default codegen cache holds, and streams need them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Share one class loader across sessions so that streaming queries also hit the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scopes_lock = Lock()
_open_scopes: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Apply only the settings required for correctness and skew handling to an existing session."""
    for key, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session and override its runtime settings without affecting jobs in the original session."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply runtime settings. The last thread to exit a scope for a key restores its original value."""
    with _scopes_lock:
        for key, value in settings.items():
            _original_settings.setdefault((spark, key), spark.conf.get(key, None))
            _open_scopes[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _scopes_lock:
            for key in settings:
                _open_scopes[spark, key] -= 1
                if _open_scopes[spark, key]:
                    continue
                del _open_scopes[spark, key]
                if (value := _original_settings.pop((spark, key))) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def create_session(
    app_name: str = "ringlink", settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a tuned session. Master, memory and shuffle partitions come from ``settings`` or spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in _TUNING_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure(spark)
