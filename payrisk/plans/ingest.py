"""Manifest-driven incremental ingest of landed files into bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from payrisk.sources.manifest import active_feeds
from payrisk.storage import path_exists
from payrisk.streaming.ingest import BronzeFileSink, ledger_totals, start_file_ingest

RESULT_SCHEMA = T.StructType([
    T.StructField("source_name", T.StringType()), T.StructField("target_table", T.StringType()),
    T.StructField("files_read", T.LongType()), T.StructField("rows_written", T.LongType()),
])


def ingest_manifest(spark: SparkSession, manifests: DataFrame, manifest_id: int, landing_root: str,
                    out_root: str) -> DataFrame:
    """Ingest every feed a manifest activates into ``out_root/bronze/<target_table>``.

    The manifest is validated first and an invalid one raises before anything
    is written.  Each feed has its own checkpoint (the entry's
    ``checkpoint_path`` under ``out_root``), so running again on the same files
    appends nothing and reports zeros.  Returns (source_name, target_table,
    files_read, rows_written) for this run.
    """
    results = []
    for feed in active_feeds(manifests, manifest_id):
        target = f"{out_root}/bronze/{feed.target_table}"
        checkpoint = f"{out_root}/{feed.checkpoint_path or 'checkpoints/' + feed.source_name}"
        sink = BronzeFileSink(feed.source_name, feed.file_format, target, f"{out_root}/ledgers/{feed.target_table}",
                              feed.delimiter, feed.header)
        landing = f"{landing_root.rstrip('/')}/{feed.source_path.strip('/')}"
        if path_exists(spark, landing):
            start_file_ingest(spark, landing, sink, checkpoint, relative_to=landing_root).awaitTermination()
        totals = ledger_totals(spark, sink.ledger_path, sink.batches).first()
        results.append((feed.source_name, feed.target_table, int(totals["files_read"]), int(totals["rows_written"])))
    return spark.createDataFrame(results, RESULT_SCHEMA)
