"""Operators over whole tables, against brute force on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from payrisk.llm.exact_dedup import exact_duplicates
from payrisk.llm.mixing import block_slots, mix_sources
from payrisk.llm.passages import REPEATS, _repeats, in_bins, remove_repeated_passages
from payrisk.llm.sharding import assign_shards
from payrisk.llm.simhash import near_duplicates
from payrisk.llm.vector_search import nearest_neighbours

SCHEMA = "doc_id long, text string, source string, shard string, fingerprint int"


def corpus(n=400, seed=3):
    """Texts with exact and near copies, shared passages, a hot text, and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(r.randint(1, 6)))
    passage = " ".join(word() for _ in range(70))
    texts = []
    for i in range(n):
        kind = r.random()
        if kind < 0.2 and texts:
            texts.append(r.choice(texts))
        elif kind < 0.4 and texts and (words := (r.choice(texts) or "x").split(" ")):
            words[r.randrange(len(words))] = word()
            texts.append(" ".join(words))
        elif kind < 0.5:
            texts.append(f"{word()} {passage}\n{word()}")
        elif kind < 0.6:
            texts.append("the hot text")
        else:
            texts.append(r.choice([" ", "\n", "  "]).join(word() for _ in range(r.randint(1, 200))))
    texts += [None, "", " ", "Abé " * 300, "one", "ONE"]
    return [(i, t, None if i % 11 == 0 else f"s{min(i % 7, 3)}", "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    for keep, choose in (("largest", max), ("smallest", min)):
        got = {r.doc_id: r for r in exact_duplicates(docs, keep=keep, fan_in=2).collect()}
        assert len(got) == len(rows)
        for i, t, *_ in rows:
            group = groups[t or ""]
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (choose(group), len(group), i == choose(group))
            assert got[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()


def test_exact_duplicates_with_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = exact_duplicates(docs).collect()
    assert sorted((r.text_sha256, r.kept) for r in got if r.kept) == sorted(
        (hashlib.sha256(t).hexdigest(), True) for t in (b"a", b"b"))
    assert {r.keep_id for r in got} == {5, None}
    assert exact_duplicates(docs.limit(0)).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("radius, segments, rows_per_part", [(2, 4, 1_000_000), (2, 4, 10), (6, 2, 1_000_000), (6, 2, 50)])
def test_near_duplicates(docs, rows, radius, segments, rows_per_part):
    marks = {i: plain_fingerprint(t) for i, t, *_ in rows}
    group = {i: i for i in marks}
    find = lambda i: i if group[i] == i else find(group[i])
    for i in marks:
        for j in marks:
            if j < i and (marks[i] ^ marks[j]).bit_count() <= radius and (a := find(i)) != (b := find(j)):
                group[max(a, b)] = min(a, b)
    got = {r.doc_id: r for r in near_duplicates(docs, 3, radius, segments, rows_per_part=rows_per_part).collect()}
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{marks[i]:016x}", find(i)) for i in marks}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages(docs, rows):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in rows}
    first = {}
    for i, w in words.items():
        for at in range(len(w) - 49):
            first.setdefault(tuple(w[at:at + 50]), i)
    got = {r.doc_id: r for r in remove_repeated_passages(docs, rows_per_bin=50).collect()}
    assert len(got) == len(rows)
    for i, w in words.items():
        gone = {k for at in range(len(w) - 49) if first[tuple(w[at:at + 50])] < i for k in range(at, at + 50)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_windows_that_agree_in_one_hash_alone_are_no_repeat():
    """Three bins send the same hash; only the second and third also agree in the check."""
    pack = lambda kind, *values: np.array(values, kind).tobytes()
    sent = pa.Table.from_pylist([
        dict(part=0, bin=b, hashes=pack(np.uint64, 5, 9 + b), checks=pack(np.uint32, check, 0), least=pack(np.int64, least, 1),
             again=pack(bool, False, False)) for b, check, least in ((0, 1, 3), (1, 2, 8), (2, 2, 6))])
    got = _repeats(sent)
    assert got.column_names == [c.split()[0] for c in REPEATS.split(", ")]
    assert [(r["bin"], np.frombuffer(r["hashes"], np.uint64).tolist(), np.frombuffer(r["least"], np.int64).tolist())
            for r in got.to_pylist()] == [(1, [5], [6]), (2, [5], [6])]


def test_repeated_passages_without_rows_and_with_null_or_repeated_ids(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(None, passage), (None, f"more {passage}"), (4, passage), (4, f"{passage} end"), (5, None), (6, ""), (7, passage[:100])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()), key=str)
    short = passage[:100].split()
    assert got == sorted([(None, 60, 60, ""), (None, 61, 60, "more"), (4, 60, 0, passage), (4, 61, 0, f"{passage} end"), (5, 0, 0, ""),
                          (6, 0, 0, ""), (7, len(short), 0, " ".join(short))], key=str)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_rows_without_an_id_share_no_single_bin(spark):
    rows = spark.range(1000).selectExpr("CAST(null AS long) AS id", "concat('text ', id) AS text")
    assert max(r["count"] for r in in_bins(rows, 10).groupBy("bin").count().collect()) < 200


def test_shards(docs, rows):
    got = assign_shards(docs, shards=7).collect()
    assert sorted(r.doc_id for r in got) == [i for i, *_ in rows]
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in range(7):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sizes[shard]))
    whole = Counter(r.source for r in got)
    for source, n in whole.items():
        for shard in range(7):
            assert abs(sum(r.source == source for r in got if r.shard == shard) - n / 7) < 3
    assert assign_shards(docs.limit(0)).count() == 0
    assert assign_shards(docs.limit(3)).count() == 3


@pytest.mark.parametrize("weights", [{"a": 1.0}, {"a": 0.5, "b": 0.3, "c": 0.2}, {"a": 0.97, None: 0.0201, "c": 0.0099},
                                     {str(i): i + 1 for i in range(40)}, {"a": 0.30004, "b": 0.30004, "c": 0.39992},
                                     {"large": 2.16, **{str(i): 1 for i in range(19)}}])
def test_every_source_stays_within_one_block_of_its_weight(weights):
    total, given = sum(map(Fraction, weights.values())), dict.fromkeys(weights, 0)
    shares = {s: Fraction(w) / total for s, w in weights.items()}
    # No source runs out within the 30000 slots that are looked at.
    for source, block, slot in islice(block_slots(dict.fromkeys(weights, 30_000), weights), 30_000):
        assert block == given[source]
        given[source] += 1
        assert all(abs(given[s] - (slot + 1) * shares[s]) < 1 + 1e-9 for s in (shares if slot < 1000 or slot % 100 == 0 else [source]))


def test_every_block_has_one_slot_and_the_others_share_those_of_a_source_that_ran_out():
    blocks = {"a": 700, "b": 900, None: 3, "c": 0, "last": 5}
    slots = list(block_slots(blocks, {"a": 1, "b": 5, None: 2, "c": 1, "last": 0}))
    assert [slot for *_, slot in slots] == list(range(1608))
    assert sorted(((s or "", n) for s, n, _ in slots)) == sorted((s or "", n) for s, k in blocks.items() for n in range(k))
    assert [s for s, *_ in slots[-5:]] == ["last"] * 5
    # After the three blocks without a source, "b" gets five slots of six until it runs out.
    assert all(abs(sum(s == "b" for s, *_ in slots[100:n]) - (n - 100) * 5 / 6) < 2 for n in range(101, 1080))


def test_mixed_stream(docs, rows):
    got = mix_sources(docs, {"s0": 0.6, "s1": 0.2, "s2": 0.1, "s3": 0.1}, block_rows=2).collect()
    assert sorted(r.doc_id for r in got) == [i for i, *_ in rows]
    assert len({(r.slot, r.in_block) for r in got}) == len(rows)
    assert {r.slot for r in got} == set(range(max(r.slot for r in got) + 1))
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixed_stream_of_many_sources(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'x' AS text", "concat('site ', id % 1200) AS source")
    got = mix_sources(docs, block_rows=1).collect()
    assert sorted(r.doc_id for r in got) == list(range(3000))
    assert sorted(r.slot for r in got) == list(range(3000))


def test_nearest_neighbours(spark):
    r = np.random.default_rng(1)
    vectors = r.normal(size=(900, 12)).astype("float32")
    vectors[100:130] = vectors[7]  # ties
    odd = [(900, None), (901, [0.0] * 12), (902, [None] + [1.0] * 11), (903, [float("nan")] * 12), (904, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    exact = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    asked = table.where("vec_id % 20 = 0 or vec_id = 7")
    expected = {}
    for q in [7, *range(0, 900, 20)]:
        scores = np.round(exact @ exact[q], 12)
        scores[q] = -9
        expected[q] = np.lexsort((np.arange(900), -scores))[:5].tolist()
    found = lambda **how: {(x.query_id, x["rank"]): x.vec_id for x in
                           nearest_neighbours(table, asked, rows_per_shard=300, **how).collect()}
    got = found(factor=1.0, queries_per_block=20)
    assert got == {(q, n): v for q, ids in expected.items() for n, v in enumerate(ids, 1)}
    relaxed = found()
    assert sum(relaxed[key] in expected[key[0]] for key in relaxed) >= 0.9 * len(got)
    few = table.where("vec_id < 3")
    assert nearest_neighbours(few, few).count() == 6
    assert nearest_neighbours(table.limit(0), asked).count() == 0
