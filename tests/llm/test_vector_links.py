"""Linked vectors, against comparing all pairs."""

import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from payrisk.llm import vector_links
from payrisk.llm.vector_links import calibrate, linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label string"


def rows_of(df):
    return sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in df.collect())


def by_hand(vectors):
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    for _ in range(len(vectors)):
        least = np.minimum(group, np.where(linked, group, len(vectors)).min(axis=1))
        if (least == group).all():
            break
        group = least
    return [(i, int(n), int(g), i == int(g)) for i, (n, g) in enumerate(zip(linked.sum(axis=1), group))]


def test_calibration_reaches_its_recall():
    for number in (64, 1024, 8192):
        k, enough = calibrate(number, 0.9, 0.99)
        random = np.random.default_rng(9)
        x, noise = random.standard_normal((2, 500, 48))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        noise -= (noise * x).sum(axis=1, keepdims=True) * x
        y = 0.9 * x + np.sqrt(1 - 0.81) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
        a, b = x @ vector_links.directions(48, number), y @ vector_links.directions(48, number)
        hits = [len(set(p) & set(q)) for p, q in zip(vector_links.strongest(a, k), vector_links.strongest(b, k))]
        assert np.mean(np.array(hits) >= enough) > 0.97


def test_projecting_a_batch_holds_few_places_at_once():
    vectors, number = np.random.default_rng(4).standard_normal((2000, 16)), 8192
    batch = pa.RecordBatch.from_arrays([pa.array(list(vectors), pa.list_(pa.float64()))], names=["vector"])
    vector_links.directions(16, number)
    tracemalloc.start()
    projected, = vector_links._project(number, 8)([batch])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2000 * number * 8 / 2  # half of one table of all places
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert projected.column("lists").to_pylist() == vector_links.strongest(unit @ vector_links.directions(16, number), 8).tolist()


def test_counting_collisions_takes_no_more_steps_with_more_directions():
    random, near, steps = np.random.default_rng(5), vector_links.window(0.9), []
    for number in (64, 4096):
        lists = np.stack([np.sort(np.append(random.permutation(np.delete(np.arange(number), 20))[:11], 20)) for _ in range(300)])
        lists[:40], places = lists[0], random.normal(3, 0.5, lists.shape).astype(np.float32)
        calls = []
        sys.setprofile(lambda frame, event, function: calls.append(event))
        counts = vector_links.collisions(20, lists, places, near, np.arange(100), np.arange(300))
        sys.setprofile(None)
        steps.append(len(calls))
        for a in range(0, 100, 7):
            for b in range(300):
                met = [d for d, x in zip(lists[a], places[a]) for e, y in zip(lists[b], places[b]) if d == e and abs(x - y) <= near]
                assert counts[a, b] == (len(met) if met and met[0] == 20 else 0)
    assert steps[1] <= 2 * steps[0]


@pytest.mark.parametrize("block", [2048, 40], ids=["whole lists", "lists in blocks"])
def test_links_match_all_pairs(spark, block):
    random = np.random.default_rng(2)
    background = random.standard_normal((500, 32))
    group = background[:1] + random.standard_normal((150, 32)) * 0.1
    chain = np.stack([np.cos(np.arange(20) * 0.3)[:, None] * background[1] / np.linalg.norm(background[1])
                      + np.sin(np.arange(20) * 0.3)[:, None] * np.eye(32)[0]])[0]
    copies = np.repeat(background[2:3], 60, axis=0)
    vectors = random.permutation(np.concatenate([background, group, chain, copies])).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)
    got, expected = rows_of(linked_vectors(df, block=block)), by_hand(vectors)
    assert [r[0] for r in got] == [r[0] for r in expected]
    assert sum(r[1] for r in got) >= 0.995 * sum(r[1] for r in expected)
    assert all(g[1] <= e[1] for g, e in zip(got, expected))
    assert np.mean([g[2:] == e[2:] for g, e in zip(got, expected)]) > 0.99


def test_odd_vectors(spark):
    same, nan = [1.0, 2.0, 3.0], float("nan")
    odd = [same, same, [2.0, 4.0, 6.0], None, [], [0.0, 0.0, 0.0], [1.0, None, 1.0], [nan, 1.0, 1.0], [float("inf"), 1.0, 0.0],
           [1.0, 2.0], [1e-30, 2e-30, 3e-30], [-1.0, -2.0, -3.0]]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(odd)], SCHEMA)
    alone = [(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8, 9, 11)]
    assert rows_of(linked_vectors(df)) == sorted([(i, 3, 0, i == 0) for i in (0, 1, 2, 10)] + alone)
    assert linked_vectors(df.limit(0)).count() == 0
    repeated = spark.createDataFrame([(7, same, "x"), (7, [-1.0, 0.0, 0.0], "x"), (None, same, "x")], SCHEMA)
    assert sorted(map(tuple, linked_vectors(repeated).collect()), key=str) == [(7, 0, 7, True), (7, 1, 7, True), (None, 1, 7, False)]
