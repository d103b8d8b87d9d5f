"""Stages of the corpus pipeline on odd rows made up for the tests."""

import json

import pytest

import corpus_pipeline as pipeline
from payrisk.llm.bpe import byte_symbols

# Extra columns carry names that the stages use themselves.
SCHEMA = ("doc_id long, text string, source string, score int, slot int, row int, text_key int, component_id int, "
          "`a.b` int")
LONG = " ".join(f"word{i}" for i in range(300))


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, 2, 3, 4, 5, 6) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, [(None, "the first text without an id", "a"), (None, "quite another one, also without", None),
                         (7, "an id that stands", "a"), (7, "in two rows of different texts", "b"),
                         (8, LONG, "b"), (9, LONG + " word300", "a"), (10, None, "a"), (11, "", None)])


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(8, 0), (None, 1), (7, None)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def texts(df):
    return sorted((r.text or "" for r in df.collect()))


@pytest.mark.parametrize("stage", [s for name, s in pipeline.STAGES if name != "encoding"])
def test_stages_keep_columns_and_take_empty_tables(spark, odd, base_dir, stage):
    out = stage(spark, odd, base_dir)
    assert out.columns == odd.columns
    assert {r[3:] for r in map(tuple, out.collect())} == {(1, 2, 3, 4, 5, 6)}
    assert stage(spark, odd.limit(0), base_dir).count() == 0


def test_clean_documents_stay(spark, odd, base_dir):
    assert texts(pipeline.drop_toxic(spark, odd, base_dir)) == texts(odd)
    assert texts(pipeline.order_by_mixture(spark, odd, base_dir)) == texts(odd)


def test_one_document_of_each_group_stays(spark, odd, base_dir):
    exact = pipeline.drop_exact_copies(spark, odd.union(odd), base_dir)
    assert texts(exact) == sorted({r.text or "" for r in odd.collect()})
    # Null and repeated ids do not make different texts one group.
    near = texts(pipeline.drop_near_copies(spark, odd.where("doc_id is null or doc_id = 7"), base_dir))
    assert near == texts(odd.where("doc_id is null or doc_id = 7"))
    copies = table(spark, [(5, LONG, "a"), (3, LONG, "b"), (None, LONG, "b"), (3, LONG, "b")])
    assert [r.doc_id for r in pipeline.drop_near_copies(spark, copies, base_dir).collect()] == [3]


def test_encoded_documents_keep_the_order_of_the_mixture(spark, base_dir, tmp_path, monkeypatch):
    spec = {"model": {"type": "BPE", "vocab": byte_symbols() | {"12": 256}, "merges": ["1 2"]}, "added_tokens": [],
            "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}}
    (tmp_path / "byte_bpe_50k.json").write_text(json.dumps(spec))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    # Later rows are longer, so later files are larger, and Spark reads those first.
    docs = table(spark, [(i, f"{i} " * (1 + i // 100 * 50), "ab"[i % 3 == 0]) for i in range(400)])
    mixed = pipeline.order_by_mixture(spark, docs, base_dir)
    order = [r.doc_id for r in mixed.collect()]
    by_length = docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id")
    for name, stored, expected in (("mixed", mixed, order), ("uneven", by_length, list(range(400)))):
        stored.write.option("maxRecordsPerFile", 70).parquet(f"{tmp_path}/{name}")
        encoded = pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/{name}"), base_dir)
        assert [r.doc_id for r in encoded.orderBy("place").collect()] == expected
    assert [r.doc_id for r in encoded.collect()] != expected
