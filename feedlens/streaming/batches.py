"""Tables that streams write: one partition per micro-batch, overwritten if the batch is replayed.

A partition counts once its write has completed (its ``_SUCCESS`` marker exists), so a
batch that failed half-way is invisible. What a stream remembers between batches is
in Spark's state store, not here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def written_batches(spark: SparkSession, path: str) -> list[int]:
    """Batch ids with a completed partition under ``path``, in ascending order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name[len("batch="):]))
    return sorted(ids)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows as the table's partition for that batch id; a replay overwrites it."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All completed partitions under ``path`` with their ``batch`` id; empty when there are none."""
    ids = written_batches(spark, path)
    if not ids:
        # The limit tells the optimizer that there are no rows, so a join with them moves nothing.
        return spark.createDataFrame([], f"{schema}, batch long").limit(0)
    return spark.read.schema(f"{schema}, batch long").option("basePath", path).parquet(*[f"{path}/batch={i}" for i in ids])


def use_state_store(spark: SparkSession) -> None:
    """Keyed state needs the RocksDB store, which keeps it on local disk and its changes in the checkpoint."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
