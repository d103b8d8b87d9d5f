"""Streaming silver: first arrival per key across all micro-batches, then validation.

The stream groups rows by key and keeps the smallest of (batch time, arrival
order, fields) per key.  Spark holds that state in RocksDB and commits it with
the batch, so a batch looks up only the keys it brings, and a batch that is run
again after a failure finds the state from before it.  A key is new in a batch
if its smallest batch time is the time of that batch; batch times come from the
checkpoint and stay the same when a batch is run again.

Tables are partitioned by ``batch_id`` and each partition is written once, so
downstream file streams never see rewritten files.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from payrisk.operators.cleaning import finish_lineage, prepare_for_dedup
from payrisk.operators.silver import accepted, deduplicated, silver_columns
from payrisk.sources.feeds import ARRIVAL_ORDER, KEYS, feed_schema
from payrisk.storage import path_exists, write_batch_once

BATCH_COLUMN = "batch_id"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit what a batch has changed, not a copy of the whole state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting all keys, which nothing here reads, would look up each key once more when it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Every partition of the state has a write buffer of its own outside the heap, and large feeds have many partitions.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}
PARTITIONS_KEY = "spark.sql.shuffle.partitions"
#: Most rows of a batch that one task sorts and keeps in its part of the state, each taking up to 2 KB.
ROWS_PER_PARTITION = 400_000
#: Called with a batch's new first arrivals, valid or not, and its id.
OnBatch = Callable[[DataFrame, int], None]


def new_first_arrivals(stream: DataFrame, source_name: str, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Per micro-batch, the first row of every key that no earlier batch has brought.  Use update mode.

    Within a batch the first row in ``order`` wins; NULL is one key.  Machines
    that restart the stream must not have clocks behind the last batch.
    """
    key = KEYS[source_name]
    rows = prepare_for_dedup(stream, source_name).withColumn("_batch_time", F.current_timestamp())
    rest = [c for c in rows.columns if c not in (key, "_batch_time", *order)]
    firsts = rows.groupBy(key).agg(F.min(F.struct("_batch_time", *order, *rest)).alias("_first"),
                                   F.max("_batch_time").alias("_latest"))
    new = firsts.where(F.col("_first._batch_time") == F.col("_latest"))
    return finish_lineage(new.select(key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)]), source_name)


class SilverSink:
    """``foreachBatch`` sink that appends new first arrivals, and the valid ones among them, under ``root``."""

    def __init__(self, source_name: str, root: str, on_batch: OnBatch | None = None):
        self.source_name, self.root, self.on_batch = source_name, root, on_batch

    def __call__(self, new: DataFrame, batch_id: int) -> None:
        spark, table = new.sparkSession, f"{self.root}/first_arrivals"
        if not write_batch_once(new, table, batch_id, BATCH_COLUMN):
            # The rows are there from a run that failed later; Spark's state must still take them in.
            new.write.format("noop").mode("overwrite").save()
        part = f"{table}/{BATCH_COLUMN}={batch_id}"
        # A batch without new keys leaves no partition.
        firsts = spark.read.schema(new.schema).parquet(part) if path_exists(spark, part) else spark.createDataFrame([], new.schema)
        valid = accepted(firsts, self.source_name).select(*silver_columns(self.source_name))
        write_batch_once(valid, f"{self.root}/silver", batch_id, BATCH_COLUMN)
        if self.on_batch is not None:
            self.on_batch(firsts, batch_id)


def start_silver_stream(stream: DataFrame, source_name: str, root: str, checkpoint: str,
                        order: Sequence[str] = ARRIVAL_ORDER, available_now: bool = True, on_batch: OnBatch | None = None,
                        query_name: str | None = None, largest_batch: int = 0) -> StreamingQuery:
    """Start the first-arrival silver stream of one feed; with ``available_now`` it stops when caught up.

    ``largest_batch`` is about how many rows the largest batch will bring.  If
    that is too much for the session's number of shuffle partitions, the state
    gets more.  Spark fixes their number when a stream first runs.
    """
    conf = stream.sparkSession.conf
    for key, value in STATE_STORE.items():
        conf.set(key, value)
    writer = (new_first_arrivals(stream, source_name, order).writeStream.outputMode("update")
              .foreachBatch(SilverSink(source_name, root, on_batch)).option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    usual = conf.get(PARTITIONS_KEY)
    conf.set(PARTITIONS_KEY, str(max(int(usual), math.ceil(largest_batch / ROWS_PER_PARTITION))))
    try:
        return writer.start()  # the stream keeps the settings that it starts with
    finally:
        conf.set(PARTITIONS_KEY, usual)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` with its batches, or no rows while nothing has been written."""
    schema = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.IntegerType())])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _first_arrival_schema(spark: SparkSession, source_name: str) -> T.StructType:
    return deduplicated(spark.createDataFrame([], feed_schema(source_name)), source_name).schema


def read_silver_batches(spark: SparkSession, root: str, source_name: str) -> DataFrame:
    """The silver rows a stream has appended so far, with the batch that brought them."""
    schema = _first_arrival_schema(spark, source_name)
    return _read(spark, f"{root}/silver", T.StructType([schema[c] for c in silver_columns(source_name)]))


def read_silver(spark: SparkSession, root: str, source_name: str) -> DataFrame:
    """The silver rows a stream has appended so far."""
    return read_silver_batches(spark, root, source_name).drop(BATCH_COLUMN)


def read_first_arrivals(spark: SparkSession, root: str, source_name: str) -> DataFrame:
    """The first row of every key so far, valid or not, with its landing position."""
    return _read(spark, f"{root}/first_arrivals", _first_arrival_schema(spark, source_name))
