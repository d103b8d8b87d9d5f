"""Near duplicates among vectors, by counting collisions on many one-dimensional projections.

Every vector is projected on many random directions, and each direction keeps a
list of the vectors for which it is one of the strongest.  Two vectors collide
on a direction if one lies in the window around the other's place in that list.
Similar vectors collide on several directions, others hardly ever, so only pairs
with enough collisions are compared exactly.  How many are enough is found by
drawing pairs that are just similar enough and counting theirs.

A list row carries all of its vector's directions.  A pair is therefore counted
and compared in one place only, the first list in which it collides, and no
pair ever leaves its task: what leaves is a number of links per vector and the
group it belongs to there.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.tables import written
from payrisk.operators.graph import connected_groups, join_counted

#: Strongest directions per vector that are tried in turn.
STRONGEST = (8, 12, 16, 24, 32)
#: Half a window, in standard deviations of the distance between just similar vectors on a direction.
WINDOW = 2.5
#: Places (vectors times directions) held at once; more vectors mean more directions, and a batch of all would outgrow memory.
PLACES = 1 << 20
#: Steps per standard deviation in which places are compared.
STEPS = 1 << 22


@lru_cache(maxsize=8)
def directions(size: int, number: int) -> np.ndarray:
    """``number`` random directions for vectors of ``size`` values, the same in every task."""
    return np.random.default_rng(size).standard_normal((size, number))


def window(cosine: float) -> float:
    """Half the width of the window around a vector's place on a direction."""
    return WINDOW * np.sqrt(2 - 2 * cosine)


def strongest(projected: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` directions with the largest values per row, in order of their number."""
    return np.sort(np.argpartition(-projected, k - 1, axis=1)[:, :k], axis=1)


def calibrate(number: int, cosine: float, recall: float, pairs: int = 4000) -> tuple[int, int]:
    """How many directions per vector to use, and the collisions that a share ``recall`` of pairs with ``cosine`` reach.

    On a random direction such a pair's places are normal and correlate by ``cosine``, whatever the vectors' length.
    """
    random, counts = np.random.default_rng(1), {k: [] for k in STRONGEST if k <= number}
    step = min(100, max(1, 2 * PLACES // number))
    for _ in range(0, pairs, step):
        a = random.standard_normal((step, number))
        b = cosine * a + np.sqrt(1 - cosine ** 2) * random.standard_normal((step, number))
        close = np.abs(a - b) <= window(cosine)
        for k in counts:
            both = np.zeros((2, step, number), bool)
            for side, places in zip(both, (a, b)):
                np.put_along_axis(side, strongest(places, k), True, axis=1)
            counts[k].append((both.all(axis=0) & close).sum(axis=1))
    for k, found in counts.items():
        enough = int(np.quantile(np.concatenate(found), 1 - recall, method="lower"))
        if enough >= 2 or k == max(counts):
            return k, max(enough, 1)
    raise ValueError("at least eight directions are needed")


def _project(number: int, k: int):
    """Add the strongest directions of each vector and its places on them."""
    def run(batches):
        for batch in batches:
            vectors = batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            lists, places = np.zeros((len(batch), k), np.int32), np.zeros((len(batch), k))
            for size in np.unique(sizes):
                same_size = np.flatnonzero(sizes == size)
                step = max(1, PLACES // number)
                for start in range(0, len(same_size), step):
                    rows = same_size[start:start + step]
                    projected = _unit(vectors.take(pa.array(rows)), int(size)) @ directions(int(size), number)
                    lists[rows] = strongest(projected, k)
                    places[rows] = np.take_along_axis(projected, lists[rows].astype(np.int64), 1)
            of = lambda values, kind: pa.FixedSizeListArray.from_arrays(pa.array(values.ravel(), kind), k).cast(pa.list_(kind))
            yield pa.RecordBatch.from_arrays([*batch.columns, of(lists, pa.int32()), of(places, pa.float32())],
                                             names=[*batch.schema.names, "lists", "places"])
    return run


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of length one, in double precision; scaled down first, so that squares neither overflow nor vanish."""
    vectors = _matrix(column).astype(np.float64).reshape(-1, size)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def collisions(here: int, lists: np.ndarray, places: np.ndarray, near: float, left: np.ndarray,
               right: np.ndarray) -> np.ndarray:
    """On how many directions each of the rows ``left`` collides with each of ``right``.

    Zero for pairs that do not collide on direction ``here``, or do so on an earlier one, where they are counted.
    """
    # Whole numbers, so that a pair is judged alike whichever side its vectors are on.
    steps, reach = np.rint(places.astype(np.float64) * STEPS).astype(np.int64), int(near * STEPS)
    here_of = lambda rows: steps[rows][lists[rows] == here]
    counts = (np.abs(here_of(left)[:, None] - here_of(right)[None, :]) <= reach).astype(np.uint8)
    # The right side's places in one line, direction after direction: a search finds each window, at any number of directions.
    width = 2 * int(np.abs(steps).max(initial=0)) + reach + 1
    steps += lists.astype(np.int64) * width
    line = steps[right].ravel()
    order = np.argsort(line)
    line, row_of = line[order], order // lists.shape[1]
    low, high = np.searchsorted(line, steps[left] - reach), np.searchsorted(line, steps[left] + reach, side="right")
    found = np.where(lists[left] == here, 0, high - low)
    ends = np.cumsum(found.sum(axis=1))

    def cells(rows: slice, wanted: np.ndarray) -> np.ndarray:
        """Places in ``counts[rows]`` of the pairs that collide on the ``wanted`` directions, once for each."""
        many = np.where(wanted, found[rows], 0)
        row = np.arange(len(many)) * len(right)
        many, first = many.ravel(), low[rows].ravel()
        other = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
        return np.repeat(np.repeat(row, lists.shape[1]), many) + row_of[other]

    start = 0
    while start < len(left):  # as many rows at once as have a bounded number of collisions
        before = ends[start - 1] if start else 0
        rows = slice(start, max(start + 1, int(np.searchsorted(ends, before + PLACES, side="right"))))
        part, earlier = counts[rows].reshape(-1), lists[left[rows]] < here
        part += part * np.bincount(cells(rows, ~earlier), minlength=len(part)).astype(np.uint8)
        part[cells(rows, earlier)] = 0
        start = rows.stop
    return counts


def _link(enough: int, cosine: float, block: int):
    """Compare the pairs of one list, or of two blocks of a long one, that collide often enough."""
    near = window(cosine)

    def run(table: pa.Table) -> pa.Table:
        lists, places, part = _matrix(table.column("lists")), _matrix(table.column("places")), table.column("part").to_numpy()
        here, copies = table.column("list")[0].as_py(), table.column("copies").to_numpy()
        unit = _unit(table.column("vector"), table.column("size")[0].as_py())
        first, second = table.column("first")[0].as_py(), table.column("second")[0].as_py()
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
        links, group = np.zeros(len(part), np.int64), np.arange(len(part))
        found = []
        for start in range(0, len(left), 512):
            rows = left[start:start + 512]
            counts = collisions(here, lists, places, near, rows, right)
            a, b = np.nonzero(counts >= enough)
            a, b = rows[a], right[b]
            if first == second:
                a, b = a[a < b], b[a < b]
            for at in range(0, len(a), 100_000):
                x, y = a[at:at + 100_000], b[at:at + 100_000]
                similar = np.einsum("ij,ij->i", unit[x], unit[y]) >= cosine
                found.append((x[similar], y[similar]))
        a, b = (np.concatenate([f[side] for f in found]) if found else np.zeros(0, np.int64) for side in (0, 1))
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        while True:  # every row takes the smallest group among its links
            before = group.copy()
            np.minimum.at(group, a, group[b])
            np.minimum.at(group, b, group[a])
            group = group[group]
            if (group == before).all():
                break
        linked = np.flatnonzero(links)
        return pa.table({"node": table.column("node").take(pa.array(linked)), "root": table.column("node").take(pa.array(group[linked])),
                         "links": links[linked]})
    return run


def linked_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.995, rows_per_list: int = 500,
                   block: int = 2048, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``, and group them through their links.

    Returns for every row the id, ``n_links`` (other rows linked to it
    directly), ``component_id`` (the smallest id it reaches) and ``kept`` (it has
    that id itself).  No link is below ``cosine``; about a share ``recall`` of
    those just at it is found, and more of closer ones.  Equal vectors are
    compared once for all of them.

    Vectors that are null, empty or zero, or hold nulls or values that are not
    finite, link with nothing, and none links with one of another length.  Rows
    with a null or repeated id are rows of their own; null is the largest id.
    """
    vector = F.col("vector")
    usable = (F.size(vector) > 0) & F.exists(vector, lambda x: x != 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").alias("vector"))
    rows = written(rows.withColumn("usable", F.coalesce(usable, F.lit(False))), "vectors")
    total = rows.where("usable").count()

    # Equal vectors count as one, named after the smallest of their ids; the hash tells vectors with one id apart.
    node = F.struct(F.col("id").isNull().alias("unnamed"), "id", F.xxhash64("vector").alias("hash"))
    distinct = written(rows.where("usable").groupBy("vector").agg(F.min(node).alias("node"), F.count(F.lit(1)).alias("n")), "distinct_vectors")
    number = 1 << max(6, (STRONGEST[0] * total // rows_per_list).bit_length())
    k, enough = calibrate(number, cosine, recall)
    kind = rows.schema["vector"].dataType.simpleString()
    name = "struct<unnamed:boolean,id:bigint,hash:bigint>"
    placed = written(distinct.select("node", "vector", F.col("n").alias("copies")).repartition("node").mapInArrow(
        _project(number, k), f"node {name}, vector {kind}, copies long, lists array<int>, places array<float>"), "projected_vectors")

    # Long lists are cut into blocks, and each pair of blocks is a task's work.
    listed = placed.withColumn("size", F.size("vector")).withColumn("list", F.explode("lists"))
    parts = listed.groupBy("size", "list").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    # One row per direction and length of vectors.
    blocks = (listed.join(F.broadcast(parts), ["size", "list"]).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")}).drop("parts", "other"))
    found = written(blocks.groupBy("size", "list", "first", "second").applyInArrow(
        _link(enough, cosine, block), f"node {name}, root {name}, links long"), "vector_links")

    groups = connected_groups(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(groups, "node", "left")
             .select("vector", "n", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("root", "node")["id"].alias("component_id")))
    linked = join_counted(rows.where("usable").select("id", "vector"), named, "vector", total).select("id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_column), "n_links", "component_id",
                                            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
