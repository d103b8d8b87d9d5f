"""Mixing sources to target weights by proportionate-fair scheduling.

The output is a row of slots, each filled by one block of rows.  In the ideal
stream every source advances evenly by its weight, and when one runs out the
others share its slots by theirs.  A block may not come before the slot in
which the ideal stream begins it, and is due by the end of the slot in which
the ideal stream completes it; filling every slot with the released block that
is due first keeps each source within one block of the ideal at any point.
Slots are computed in whole numbers, so nothing drifts in a long stream.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.tables import ranked, text_key, written

#: Weights are whole parts of this, finer than a float's own precision.
WHOLE = 2**60


def block_slots(blocks: Mapping[str | None, int], weights: Mapping[str | None, float]) -> Iterator[tuple[str | None, int, int]]:
    """Give every block its slot: (source, block from 0 within the source, slot), by slot.

    Holds one block per source at a time, however long the stream is.  A source
    without weight comes when the others have run out.
    """
    names = sorted((s for s, n in blocks.items() if n > 0), key=lambda s: (s is None, s or ""))
    total = sum(max(weights[s], 0.0) for s in names)
    parts = [max(1, round(max(weights[s], 0.0) / total * WHOLE)) if total else 1 for s in names]
    # At time t the ideal stream has given t * part blocks of each source that still has any: up to the next end of a
    # source it is at slot done + rate * t.
    ending = sorted((Fraction(blocks[s], w), blocks[s], w) for s, w in zip(names, parts))
    ends, eras, done, rate = [e for e, *_ in ending], [], 0, sum(parts)
    for _, n, w in ending:
        eras.append((done, rate))
        done, rate = done + n, rate - w

    def upcoming(i: int, block: int, era: int, release: int) -> tuple[int, ...]:
        n, w, end = block + 1, parts[i], ends[era]
        if n * end.denominator > end.numerator * w:
            era = bisect_left(ends, Fraction(n, w), era)
        done, rate = eras[era]
        full, rest = divmod(done * w + rate * n, w)
        return release, full + (rest > 0), i, block, era, full  # the next block is released in slot ``full``

    waiting = [upcoming(i, 0, 0, 0) for i in range(len(names))]
    heapq.heapify(waiting)
    due: list = []
    for slot in range(done):
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(due, heapq.heappop(waiting)[1:])
        _, i, block, era, release = heapq.heappop(due)
        yield names[i], block, slot
        if block + 1 < blocks[names[i]]:
            heapq.heappush(waiting, upcoming(i, block + 1, era, release))


def _schedule(weights: Mapping[str | None, float] | None, temperature: float, block_rows: int, batch_rows: int = 50_000):
    """From the row count of every source to the slot of every block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        for batch in batches:
            counts.update(zip(batch.column("source").to_pylist(), batch.column("n").to_pylist()))
        if weights:
            least = min(weights.values())
            shares = {s: float(weights.get(s, least)) for s in counts}
        else:
            shares = {s: n**temperature for s, n in counts.items()}
        total = sum(shares.values()) or 1.0
        slots = block_slots({s: -(-n // block_rows) for s, n in counts.items()}, shares)
        while some := list(islice(slots, batch_rows)):
            source, block, slot = zip(*some)
            yield pa.RecordBatch.from_arrays(
                [pa.array(source, pa.string()), pa.array(block, pa.int64()), pa.array(slot, pa.int64()),
                 pa.array([shares[s] / total for s in source], pa.float64())],
                names=["source", "block", "slot", "target_weight"])
    return run


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_rows: int = 64,
                temperature: float = 0.7, seed: int = 29, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """Give every row its place in a stream that follows the target weights.

    Returns the id, ``text_key``, ``source``, ``target_weight``, ``block`` (from
    0 within the source), ``slot`` (of the block in the stream) and
    ``in_block``.  Reading by (``slot``, ``in_block``) gives the mixture.  Each
    row is placed exactly once: when a source runs out, the others share its
    slots by their weights.

    ``weights`` maps sources to shares of the stream; a source it leaves out
    gets the smallest share given.  Without it, shares follow the sources' row
    counts to the power ``temperature``, which lifts small sources.  Rows are
    shuffled within their source by a seeded hash.  A null source is a source
    of its own; an empty table gives an empty result.
    """
    rows = written(docs.select(F.col(id_column).alias("id"), text_key(F.col(text_column)).alias("text_key"),
                               F.col(source_column).cast("string").alias("source"),
                               F.xxhash64(F.lit(seed), F.col(id_column), text_key(F.col(text_column))).alias("shuffled")),
                   "mixing_rows")
    # One task reads a row per source and sends a row per block; rows themselves never meet in it.
    slots = (rows.groupBy("source").agg(F.count(F.lit(1)).alias("n")).repartition(1)
             .mapInArrow(_schedule(weights, temperature, block_rows),
                         "source string, block long, slot long, target_weight double"))
    blocks = (ranked(rows, "source", "shuffled", ["id", "text_key"])
              .withColumns({"block": F.expr(f"(rank - 1) div {block_rows}"),
                            "in_block": ((F.col("rank") - 1) % block_rows).cast("int")}))
    key = F.struct("source", "block").alias("nth")
    return (blocks.select("*", key).join(slots.select(key, "slot", "target_weight"), "nth")
            .select(F.col("id").alias(id_column), "text_key", "source", "target_weight", "block", "slot", "in_block"))
