"""Where the stateful streams keep their state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# RocksDB keeps the state on the executors' disks, within a set amount of memory for each
# executor, and saves only the changes of a micro-batch.  Counting its rows, which only a
# stream's progress report would show, costs a further lookup for every row written.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk.

    The state has an entry for every distinct loan, which Spark's default store would hold in
    the executors' heap.  A query copies the settings as it starts, so the session gets its own
    back afterwards; what the session sets itself is kept, and so is the store of a stream that
    resumes from a checkpoint."""
    added = {key: value for key, value in STATE_ON_DISK.items() if spark.conf.get(key, None) is None}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)
