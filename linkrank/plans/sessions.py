"""Run a plan with its own Spark configuration, without modifying the caller's session."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark import RDD
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_SINGLE_JOB_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_thread_local = threading.local()
_CREATION_LOCK = threading.Lock()


def with_fixed_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Bind a DataFrame to a thread-local session with a fixed number of shuffle partitions.

    In that session a plan runs as a single job, without AQE replanning after each stage, and
    cleans up its shuffle files on completion. Once checkpointed, its partitioning remains known
    to downstream plans. The partition count applies until the next call on the same thread.
    """
    session = _get_thread_session(df.sparkSession)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return bind_to_session(df, session)


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind a DataFrame to another session of the same application.

    A union uses the session of its first input, and the optimizer prunes empty inputs.
    """
    if df.sparkSession is session:
        return df
    empty_df = session.sql(
        "SELECT * EXCEPT (unused) FROM VALUES (0) AS one(unused) WHERE false"
    )
    return empty_df.unionByName(df, allowMissingColumns=True)


@contextmanager
def keeping_rdd_session() -> Iterator[None]:
    """Restore ``RDD.toDF`` on exit, since PySpark rebinds it for each new session or function."""
    with _CREATION_LOCK:
        original_to_df = RDD.toDF
        try:
            yield
        finally:
            RDD.toDF = original_to_df


def _get_thread_session(spark: SparkSession) -> SparkSession:
    """Return a thread-local session with the caller's config, reused until that config changes."""
    conf = spark.conf.getAll
    if getattr(_thread_local, "origin", None) != (spark.sparkContext, conf):
        with keeping_rdd_session():
            session = spark.newSession()
        for key, value in (
            conf | _SINGLE_JOB_CONF
        ).items() - session.conf.getAll.items():
            # A session builder may have left application-level configs here, which have no effect.
            with suppress(AnalysisException):
                session.conf.set(key, value)
        _thread_local.origin, _thread_local.session = (
            spark.sparkContext,
            conf,
        ), session
    return _thread_local.session
