"""Limit driver memory usage across a long sequence of jobs."""

from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession


def release_memory(spark: SparkSession) -> None:
    """Release driver JVM memory left over from completed query plans. This doesn't affect results.

    Spark only cleans up broadcasts after a garbage collection, and the C allocator retains memory used by the JIT
    compilers until the native heap is trimmed. This adds up to a few hundred megabytes after many small plans.
    """
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    jvm.System.gc()
    # Py4J can't access the MBean server's implementation class, so call it reflectively through its interface.
    # Not every JVM supports the trim command.
    with suppress(Py4JError):
        methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        arguments = new_array(jvm.Object, 4)
        arguments[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = "systemTrimNativeHeap"
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
