"""Shards that all carry the corpus's own mixture of sources.

Rows of each source are shuffled by a seeded hash and ranked.  The middle of a
row's rank, as a fraction of its source's rows, is its place in the whole
corpus: ordering by it interleaves the sources in proportion, and any
contiguous cut holds each source's share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.tables import positioned, ranked, written

#: Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 16


def assign_shards(docs: DataFrame, shards: int = 40, seed: int = 17, id_column: str = "doc_id",
                  text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Put every row into one of ``shards`` shards whose row counts differ by one at most.

    Returns the id, ``size`` (UTF-8 bytes of the text plus ``ROW_OVERHEAD``),
    ``text_crc32``, ``source``, ``shard`` and ``slot``, the row's place in its
    shard, from 0 without gaps.

    A null text has no bytes and the checksum of an empty one.  A null source
    is a source of its own.  Repeated rows are dealt out like any others.  With
    fewer rows than shards some shards stay empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = written(docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.col(source_column).alias("source"),
        F.xxhash64(F.lit(seed), F.col(id_column), F.crc32(text.cast("binary"))).alias("shuffled"),
    ), "sharding_rows")
    placed = ranked(rows, "source", "shuffled", ["id", "text_crc32", "size"])
    placed = written(placed.withColumn("place", (2 * F.col("rank") - 1) / (2 * F.col("group_rows"))),
                     "sharding_places")
    placed = positioned(placed, "place", ["shuffled", "id", "text_crc32", "size"])
    shard = F.expr(f"position * {shards}L div total_rows").cast("int")
    start = F.expr(f"(shard * total_rows + {shards - 1}L) div {shards}L")
    return (placed.withColumn("shard", shard).withColumn("slot", (F.col("position") - start).cast("long"))
            .select(F.col("id").alias(id_column), "size", "text_crc32", "source", "shard", "slot"))
