"""Spark session configuration and helpers for the library's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20

RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # HotSpot does not JIT-compile larger methods, so very wide stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("modelyard")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the expected number of tasks in a large stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores before expensive per-row work. Larger inputs are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = (
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    return (
        df.repartition(num_cores)
        if max(source_bytes) < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def freeze_partitioning(df: DataFrame) -> DataFrame:
    """Keep the partitioning of ``df`` stable across actions without persisting it.

    File splits and range bounds are computed once. Each action recomputes from the files or the last shuffle.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def release_freed_memory(spark: SparkSession) -> bool:
    """Trim the driver JVM's native heap and return whether the JVM supports the command.

    JIT-compiling the planner code for large queries uses temporary off-heap memory. The C allocator retains it
    after it is freed, so it would otherwise count against the container's limit for the rest of the session.
    """
    jvm = spark._jvm
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args = [
        mbean_name,
        "systemTrimNativeHeap",
        _to_java_array(spark, "Object", []),
        _to_java_array(spark, "String", []),
    ]
    # The platform MBean server's class is not public, so Py4J can only call it through its interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        invoke_method.invoke(mbean_server, _to_java_array(spark, "Object", args))
        return True
    return False


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the context and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_java_array(spark: SparkSession, element_type: str, values: Sequence[object]):
    array = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm.java.lang, element_type), len(values)
    )
    for index, value in enumerate(values):
        array[index] = value
    return array
