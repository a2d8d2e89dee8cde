"""Limit the driver JVM's memory footprint during a long chain of queries.

Completed queries leave plans, broadcasts and task records on the driver, which Spark's ContextCleaner removes only
after a full GC. The C allocator also retains freed native memory, which can reach hundreds of megabytes.
"""

import logging
import time
from threading import Lock

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Minimum interval between releases, both in seconds and as a multiple of the previous release's duration.
LEAST_INTERVAL = 10.0
WORK_TO_GC_PAUSE_RATIO = 20

_lock = Lock()
_next_release = 0.0


def release_memory_if_due(spark: SparkSession) -> None:
    """Run a rate-limited GC on the driver and return free memory to the OS. Executors are not paused."""
    global _next_release
    with _lock:
        if (start_time := time.monotonic()) >= _next_release:
            spark._jvm.System.gc()
            _trim_native_heap(spark)
            end_time = time.monotonic()
            _next_release = end_time + max(
                LEAST_INTERVAL, WORK_TO_GC_PAUSE_RATIO * (end_time - start_time)
            )


def _trim_native_heap(spark: SparkSession) -> None:
    """Run the equivalent of ``jcmd System.trim_native_heap``. This is a no-op on JVMs without that command."""
    jvm = spark._jvm
    logger = logging.getLogger(__name__)
    try:
        args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
        args[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        args[1] = "systemTrimNativeHeap"
        # Py4J cannot access the implementing class, so look up the method on the interface by reflection.
        methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
        invoke = next(method for method in methods if method.getName() == "invoke")
        logger.debug(
            "%s",
            invoke.invoke(
                jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
                args,
            ),
        )
    except (Py4JError, PySparkException) as error:
        logger.debug("The native heap was not trimmed: %s", error)
