"""The hash tree of a dataset, against one built in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from payrisk.llm import merkle

SCHEMA = "doc_id long, text string, lang string, leaf string, tree string, hash string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def encoded(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(hashes):
    """The root of a list of hashes, and per hash its siblings (before, after) level by level."""
    paths, at, nodes = [[] for _ in hashes], list(range(len(hashes))), hashes
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            first = at[i] // 8 * 8
            path.append(("".join(nodes[first:at[i]]), "".join(nodes[at[i] + 1:first + 8])))
            at[i] //= 8
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def manifest_by_hand(rows, change):
    groups = defaultdict(list)
    for doc_id, text, lang in rows:
        groups[lang].append((doc_id, text))
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees, result = {}, {}
    for lang in langs:
        groups[lang].sort()
        trees[lang] = climb([digest(encoded(i), encoded(t), encoded(lang)) for i, t in groups[lang]])
    root, tops = climb([trees[lang][0] for lang in langs])
    for lang, top in zip(langs, tops):
        for (doc_id, text), path in zip(groups[lang], trees[lang][1]):
            folded = digest(encoded(doc_id), encoded(change(text)), encoded(lang))
            for before, after in path + top:
                folded = digest(before, folded, after)
            proof = digest(*(part for pair in path + top for part in pair))
            result[doc_id] = (digest(encoded(doc_id), encoded(text), encoded(lang)), trees[lang][0], root, proof, folded, folded == root)
    return result


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 700, "": 65, None: 9, "é": 1},
                                   {f"l{i}": 1 + i % 3 for i in range(70)}], ids=["one", "one run", "uneven", "many groups"])
@pytest.mark.parametrize("shared_by", [512, 8])
def test_proofs_match_a_plain_tree(spark, monkeypatch, sizes, shared_by):
    monkeypatch.setattr(merkle, "SHARED_BY", shared_by)
    monkeypatch.setattr(merkle, "CLIMB", merkle.CLIMB.replace("least(512", f"least({shared_by}"))
    texts = ["Ab é", None, "", "plain", "X" * 9000]
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            rows.append((n * 7919 % 100_003, texts[n % 5], lang))
            n += 1
    # Columns that share names with the operator's own must do no harm.
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    lower = F.lower("text")
    got = merkle.merkle_manifest(docs, ["doc_id", "text", "lang"], {"text": lower})
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == manifest_by_hand(rows, lambda t: t and t.lower())


def test_null_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a", None), (None, "a", None), (3, "b", None), (3, "b", None)], "doc_id long, text string, lang string")
    rows = merkle.merkle_manifest(docs, ["doc_id", "text"]).collect()
    assert len(rows) == 4 and all(r.verified for r in rows)
    assert merkle.merkle_manifest(docs.limit(0), ["doc_id", "text"]).count() == 0
