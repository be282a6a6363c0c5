"""Spark session utilities: configuration, task code serialization and concurrent job execution."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for every Column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a per-session class loader, compiling generated code sends a request for every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single job exceeds the default cache size of 100 classes, forcing the next job to recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# In local mode one JVM runs all tasks, so throughput matters more than short GC pauses.
LOCAL_JVM_SETTINGS = {"spark.driver.extraJavaOptions": "-XX:+UseParallelGC"}

# These can be changed on a running session.
TUNING_SETTINGS = {
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile longer methods, so stages over wide tables would run several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single value can be a whole document or file, so a batch of 4,096 rows does not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Raw text compresses so well that even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # State can outgrow memory in streams that never drop late data.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Spark's defaults for these are sized for a cluster. In local mode, one task per core is enough.
LOCAL_PARALLELISM_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session and tune it. The settings affect only performance, not results."""
    jvm_settings = LOCAL_JVM_SETTINGS if master and _is_local_master(master) else {}
    builder = SparkSession.builder.appName("millpond").config(
        map={**SETTINGS, **jvm_settings, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    tune_session(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    return _is_local_master(spark.sparkContext.master)


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"


def tune_session(spark: SparkSession) -> None:
    """Apply ``TUNING_SETTINGS`` and local-mode parallelism without overriding values that are already set."""
    local_settings = (
        dict.fromkeys(
            LOCAL_PARALLELISM_KEYS, str(spark.sparkContext.defaultParallelism)
        )
        if is_local(spark)
        else {}
    )
    for name, value in (TUNING_SETTINGS | local_settings).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for jobs started inside the context, and restore them on exit."""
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


def register_pickle_by_value(function: Callable) -> None:
    """Register a function's module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])


def map_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs can use cores that large jobs leave idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
