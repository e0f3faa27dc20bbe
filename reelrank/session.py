"""Spark session helpers."""

import contextvars
import pickle
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

MAX_CONCURRENT_JOBS = 6

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single job compiles more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording call sites costs several round trips to the JVM per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "reelrank", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session for unattended runs; master and sizing are left to ``spark-submit``."""
    settings = SESSION_DEFAULTS | dict(config or {})
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors need not have it installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the wrapped value. Plain broadcasts pickle classes by reference only."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    This overlaps one job's low-parallelism final stages with another's highly parallel ones.
    Actions inherit the caller's scratch scope, job group and tags, so cancelling the caller
    cancels them all.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
        return [future.result() for future in futures]
