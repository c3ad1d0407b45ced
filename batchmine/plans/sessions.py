"""Isolated sessions for jobs that need their own configuration without modifying the caller's."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Mapping
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# These sessions add no artifacts, so they can share generated classes and Python workers with each other.
_SHARED_WORKER_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, object]
) -> SparkSession:
    """Create a session on the same cluster with the current configuration of ``spark`` plus ``overrides``."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {
        **spark.conf.getAll,
        **_SHARED_WORKER_SETTINGS,
        **overrides,
    }.items():
        if initial_conf.get(key) != str(value):
            session.conf.set(key, str(value))
    return session


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` so that it is planned with the configuration of ``session``. No data is computed or copied."""
    if df.sparkSession is session:
        return df
    view_name = f"moved_{uuid.uuid4().hex}"
    # Dropping a view also uncaches its plan. The no-op filter keeps that plan distinct from the caller's.
    df.where("true").createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def release_finished_work(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark frees finished jobs' broadcasts and plans before the heap fills up.

    Spark's ContextCleaner only acts after a garbage collection, and by default requests one every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()
    # Not every JVM supports this diagnostic command.
    with suppress(Py4JJavaError):
        _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> None:
    """Release memory freed by the JVM but retained by the C allocator to the OS, like ``jcmd System.trim_native_heap``."""
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Py4J cannot access the implementing class, so call the interface method through reflection.
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )
