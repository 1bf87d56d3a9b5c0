"""Spark session setup and library configuration."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Threshold:
    """A configurable size at which an operator switches execution strategy. Thresholds never affect results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_ROWS = Threshold("spark.tripflow.broadcastRows", 500_000)
BROADCAST_BYTES = Threshold("spark.tripflow.broadcastBytes", 64 * 1024 * 1024)
ROWS_PER_TASK = Threshold("spark.tripflow.rowsPerTask", 2_000_000)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    name: str = "tripflow", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and cluster sizing come from `spark-submit` or `settings`."""
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Let Spark clean up this session's unreferenced checkpoints. Streaming jobs rely on this.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
        "spark.ui.enabled": "false",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a session setting for jobs started within the context."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def run_concurrently[T](spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently to make use of idle cores.

    Waits for all jobs to finish before raising the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
