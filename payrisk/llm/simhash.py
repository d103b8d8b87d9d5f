"""Near duplicates by SimHash fingerprints, compared exactly tile by tile.

Fingerprints are cut into segments, and those whose segments hold the same
numbers of ones form a tile.  Flipping ``d`` bits changes these numbers by ``d``
in all at most, so tiles that differ by more than the radius hold no link and
never meet.  Tiles that may hold one are compared in full with exclusive-or and
bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.components import components
from payrisk.llm.tables import text_key, written
from payrisk.llm.words import NOT_SPACE, joined_words

BITS = 64
HASH_SEED = 42
#: Shingles whose bits are counted at once.
PORTION = 100_000


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, lower-cased in ASCII; 0 without words."""
    words, starts, ends = joined_words(text.encode().lower(), NOT_SPACE)
    if not len(starts):
        return 0
    size = min(shingle, len(starts))
    first, last = starts[:len(starts) - size + 1].tolist(), ends[size - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(first), PORTION):
        hashes = np.array([xxhash.xxh64_intdigest(words[a:b], HASH_SEED)
                           for a, b in zip(first[at:at + PORTION], last[at:at + PORTION])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``text_key`` and ``fingerprint`` (as a signed long) of every row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py() or "", shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), pa.array(marks.view(np.int64))],
                                             names=["id", "text_key", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_key(F.col(text_column)).alias("text_key"),
                       F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id long, text_key long, fingerprint long")


#: What a row does in a part of a tile: its own fingerprints are held, and ask for links in one part; visitors only ask.
HELD, ASKING, VISITOR = range(3)


def _steps(segments: int, radius: int) -> np.ndarray:
    """All changes of the segments' counts that add up to ``radius`` at most, one of each opposite pair."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=segments) if sum(map(abs, s)) <= radius]
    return np.array([s for s in steps if s > (0,) * segments])


def _to_tiles(segments: int, radius: int):
    """Send each fingerprint to its own tile, and as a visitor to the tiles that may hold links to it."""
    width = BITS // segments
    base = (width + 1) ** np.arange(segments)[::-1]
    steps = _steps(segments, radius)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("fingerprint").to_numpy()
            parts = marks.view(np.uint64)[:, None] >> np.arange(0, BITS, width).astype(np.uint64)
            counts = np.bitwise_count(parts & np.uint64((1 << width) - 1)).astype(np.int64)
            yield _tile_rows(counts @ base, marks, False)
            for step in steps:
                there = counts + step
                real = ((there >= 0) & (there <= width)).all(axis=1)
                yield _tile_rows(there[real] @ base, marks[real], True)
    return run


def _tile_rows(tiles: np.ndarray, marks: np.ndarray, visitor: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(tiles), pa.array(np.full(len(tiles), visitor)), pa.array(marks)],
                                      names=["tile", "visitor", "fingerprint"])


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep what ``a`` and ``b`` connect connected: each node to the smallest of its group."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _compare(radius: int, block: int = 1024):
    """Find links in rows ordered by tile and role; only a tile's own fingerprints are held."""
    def pairs(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i in range(0, len(left), block):
            for j in range(0, len(right), block):
                x, y = left[i:i + block], right[j:j + block]
                at, to = np.nonzero(np.bitwise_count(x[:, None] ^ y) <= radius)
                yield x[at], y[to]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            tiles, roles, marks = (batch.column(c).to_numpy() for c in ("tile", "role", "fingerprint"))
            marks = marks.view(np.uint64)  # of a negative number, bit counts take the absolute value
            found = []
            cuts = np.flatnonzero(np.diff(tiles)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(tiles)]):
                if a == b:
                    continue
                if tiles[a] != tile:
                    tile, own = tiles[a], np.zeros(0, np.uint64)
                asking, guests = a + np.searchsorted(roles[a:b], [ASKING, VISITOR])
                own = np.concatenate([own, marks[a:guests]]) if len(own) else marks[a:guests]
                if asking < b and len(own):
                    found += pairs(marks[asking:b], own)
            if found:
                left, right = (np.concatenate(x).view(np.int64) for x in zip(*found))
                left, right = _stars(left, right)
                yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], names=["a", "b"])
    return run


def _divided(arrivals: DataFrame, rows_per_part: int) -> DataFrame:
    """Cut tiles with many rows into parts: each holds all of the tile's own fingerprints, but asks for a share of the rows.

    Returns ``tile`` (one number per part), ``role`` and ``fingerprint``.
    """
    # One row per tile that is cut, of at most 17 ** 4 tiles with four segments.
    large = arrivals.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / rows_per_part).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    mine = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    place = lambda part, role: F.struct(part.alias("part"), role.cast("int").alias("role"))
    held = F.transform(F.sequence(F.lit(0), parts - 1), lambda p: place(p, F.when(p == mine, ASKING).otherwise(HELD)))
    places = F.when(F.col("visitor"), F.array(place(mine, F.lit(VISITOR)))).otherwise(held)
    return (arrivals.join(F.broadcast(large), "tile", "left").select("tile", "fingerprint", F.explode(places).alias("at"))
            .select((F.col("tile") * (1 << 20) + F.col("at.part")).alias("tile"), "at.role", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, segments: int = 4, id_column: str = "doc_id",
                    text_column: str = "text", rows_per_part: int = 1_000_000) -> DataFrame:
    """Group texts whose fingerprints differ in ``radius`` bits or fewer, directly or through others.

    Returns per row the id, ``text_key``, ``fingerprint`` (16 hexadecimal
    digits), ``component_id``, the smallest id of its group, and ``group_key``,
    which tells groups apart even where ids are null or repeated.

    Texts without words have fingerprint zero and are linked like any others.  A
    null text counts as empty.  Null ids are passed over when a group's smallest
    id is chosen.  More ``segments`` (a power of two) make smaller tiles at the
    cost of more visitors: 4 suit up to about a billion distinct fingerprints.  A
    tile with more than ``rows_per_part`` rows is compared by several tasks.
    """
    rows = written(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    marks = written(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct_fingerprints")
    arrivals = marks.select("fingerprint").mapInArrow(_to_tiles(segments, radius), "tile long, visitor boolean, fingerprint long")
    tiles = _divided(arrivals, rows_per_part).repartition("tile").sortWithinPartitions("tile", "role")
    roots = components(tiles.mapInArrow(_compare(radius), "a long, b long"))
    rooted = marks.join(roots, marks.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    # Written, so that the last join reads two plain tables, whose hot keys Spark can split.
    groups = written(rooted.join(smallest, "root").select("fingerprint", "component_id", F.col("root").alias("group_key")), "fingerprint_groups")
    return rows.join(groups, "fingerprint").select(
        F.col("id").alias(id_column), "text_key",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "group_key")
