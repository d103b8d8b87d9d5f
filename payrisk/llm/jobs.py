"""Language-model data jobs over the ``documents``, ``labels`` and ``embeddings`` tables of a base folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.bpe import encode_documents
from payrisk.llm.exact_dedup import exact_duplicates
from payrisk.llm.licenses import scan_licenses
from payrisk.llm.mixing import mix_sources
from payrisk.llm.passages import remove_repeated_passages
from payrisk.llm.secrets import find_secrets
from payrisk.llm.sharding import assign_shards
from payrisk.llm.simhash import near_duplicates
from payrisk.llm.toxicity import learn_toxicity, score_toxicity
from payrisk.llm.vector_links import linked_vectors
from payrisk.llm.vector_search import nearest_neighbours
from payrisk.sources.feeds import read_table

SHARDS = 40


def tokenizer_path() -> str:
    """The byte-level tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids whose labels are kept back to test with."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def mixed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place every document in a stream that lifts small sources and holds its weights at any point."""
    return mix_sources(read_table(spark, base_dir, "documents")).drop("text_key")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity; labels of held-out documents are not learned from."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    scores = score_toxicity(docs, learn_toxicity(docs, labels))
    return scores.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "clause_sum", "clause_max")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into shards of equal row counts that share the corpus's mixture of sources."""
    shards = assign_shards(read_table(spark, base_dir, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the five nearest vectors to every fiftieth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find secrets in every document."""
    return find_secrets(read_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash."""
    return near_duplicates(read_table(spark, base_dir, "documents")).drop("text_key", "group_key")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that a document with a smaller id holds, and return a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents with identical texts; the one with the largest id stays."""
    return exact_duplicates(read_table(spark, base_dir, "documents")).drop("text_key")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan every document for licenses."""
    return scan_licenses(read_table(spark, base_dir, "documents"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document to tokens and back, and return digests of both."""
    return encode_documents(read_table(spark, base_dir, "documents"), tokenizer_path(), digests=True)


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link all vectors with a cosine of 0.9 or more and group them through their links."""
    return linked_vectors(read_table(spark, base_dir, "embeddings"))
