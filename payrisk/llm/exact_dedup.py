"""Exact duplicates by merging sorted runs of text digests up a tree.

Every task of the scan turns its rows into runs: digests in order, each once,
with the row that stays and the number of copies.  Each round merges ``fan_in``
neighbouring runs into one, so ``n`` runs take ``log(n) / log(fan_in)`` rounds.
Runs are cut by digest range first, so the last merge of a range holds a bounded
number of digests, and copies are folded together before each exchange, so a
text that fills a third of the corpus is one entry per run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.tables import text_key, written

DIGEST_BYTES = 32
#: A run: sorted digests, and for each the id and row that stay and the number of copies, as packed arrays.
RUN_SCHEMA = "part int, run long, digests binary, ids binary, rows binary, copies binary"
LOWEST = -(2**63)
HIGHEST = 2**63 - 1


def _fold(digests: bytes, ids: np.ndarray, rows: np.ndarray, copies: np.ndarray, largest: bool):
    """Sort entries by digest, then id and row, and make one of equal digests; all 256 bits are compared."""
    words = np.frombuffer(digests, ">u8").astype(np.uint64).reshape(-1, DIGEST_BYTES // 8)
    order = np.lexsort((rows, ids, *words.T[::-1]))
    words, ids, rows, copies = words[order], ids[order], rows[order], copies[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]).any(axis=1)
    starts = np.flatnonzero(new)
    best = np.append(starts[1:], len(words)) - 1 if largest else starts
    return words[starts], ids[best], rows[best], np.add.reduceat(copies, starts)


def _table(runs: list[tuple]) -> pa.Table:
    """Packed runs from (part, run, digest words, ids, rows, copies)."""
    columns = list(zip(*[(p, r, w.astype(">u8").tobytes(), i.tobytes(), n.tobytes(), c.tobytes())
                         for p, r, w, i, n, c in runs]))
    kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
    return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                names=["part", "run", "digests", "ids", "rows", "copies"])


def _sorted_runs(parts: int, largest: bool):
    """Turn each batch of (run, digest, id, row) into one run per digest range."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            words, *values = _fold(b"".join(batch.column("digest").to_pylist()), batch.column("id").to_numpy(),
                                   batch.column("row").to_numpy(), np.ones(batch.num_rows, np.int64), largest)
            part = (words[:, 0] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            run = batch.column("run")[0].as_py()
            yield from _table([(p, run, words[a:b], *[v[a:b] for v in values])
                               for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]).to_batches()
    return make


def _merge(fan_in: int, largest: bool):
    """Merge the runs of one digest range that share a parent."""
    def merge(table: pa.Table) -> pa.Table:
        digests, *values = [b"".join(table.column(c).to_pylist()) for c in ("digests", "ids", "rows", "copies")]
        folded = _fold(digests, *[np.frombuffer(v, np.int64) for v in values], largest)
        return _table([(table.column("part")[0].as_py(), table.column("run")[0].as_py() // fan_in, *folded)])
    return merge


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack runs into one row per digest."""
    for batch in batches:
        for run in batch.to_pylist():
            digests = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(DIGEST_BYTES), len(run["digests"]) // DIGEST_BYTES, [None, pa.py_buffer(run["digests"])])
            values = [pa.array(np.frombuffer(run[c], np.int64)) for c in ("ids", "rows", "copies")]
            yield pa.RecordBatch.from_arrays([digests.cast(pa.binary()), *values],
                                             names=["digest", "keep_id", "keep_row", "group_size"])


def exact_duplicates(docs: DataFrame, keep: str = "largest", fan_in: int = 16, digests_per_range: int = 500_000,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group rows with identical texts and choose the one that stays.

    Returns one row per input row: the id, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept``, ``text_sha256`` and ``text_key``.

    ``keep`` is ``largest`` or ``smallest``, by id.  A null text equals an empty
    one.  A null id loses to any other.  Where equal texts share the winning id,
    one of those rows stays and the others do not.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    spark, largest = docs.sparkSession, keep == "largest"
    text = F.col(text_column)
    # One pass over the texts; all that follows reads digests only.
    digests = written(docs.select(F.col(id_column).cast("long").alias("doc"), text_key(text).alias("text_key"),
                                  F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"),
                                  F.monotonically_increasing_id().alias("row")), "text_digests")
    last = F.lit(LOWEST if largest else HIGHEST)
    entries = digests.select(F.spark_partition_id().cast("long").alias("run"), "digest",
                             F.coalesce("doc", last).alias("id"), "row")
    parts = max(spark.sparkContext.defaultParallelism, -(-digests.count() // digests_per_range))
    runs, left = entries.mapInArrow(_sorted_runs(parts, largest), RUN_SCHEMA), digests.rdd.getNumPartitions()
    while True:
        runs = (runs.groupBy("part", F.expr(f"run div {fan_in}").alias("parent"))
                .applyInArrow(_merge(fan_in, largest), RUN_SCHEMA))
        left = -(-left // fan_in)
        if left <= 1:
            break
    # Written, so that the join reads two plain tables, whose hot keys Spark can split.
    groups = written(runs.mapInArrow(_entries, "digest binary, keep_id long, keep_row long, group_size long"),
                     "text_groups")
    return (digests.join(groups, "digest")
            .select(F.col("doc").alias(id_column), F.nullif("keep_id", last).alias("keep_id"), "group_size",
                    (F.col("row") == F.col("keep_row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256"), "text_key"))
