"""A document corpus made ready for training, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written before the next one reads it.  All but the last keep the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.bpe import encode_documents
from payrisk.llm.exact_dedup import exact_duplicates
from payrisk.llm.jobs import held_out, tokenizer_path
from payrisk.llm.mixing import mix_sources
from payrisk.llm.simhash import near_duplicates
from payrisk.llm.tables import keep_rows, text_key, written
from payrisk.llm.toxicity import learn_toxicity, score_toxicity
from payrisk.sources.feeds import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below one half."""
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_toxicity(docs, learn_toxicity(docs, labels), keep_rows=True).where("score < 0.5").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group with identical texts."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("id"), "text_key")
    return keep_rows(docs, kept)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; a null id is the last choice."""
    choice = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), "text_key")).alias("first")
    return keep_rows(docs, near_duplicates(docs).groupBy("group_key").agg(choice).select("first.id", "first.text_key"))


def order_by_mixture(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put the documents in the order of a stream that holds the sources' target weights at any point."""
    key = F.struct("doc_id", text_key(F.col("text")).alias("text_key")).alias("key")
    places = (mix_sources(docs).groupBy(F.struct("doc_id", "text_key").alias("key"))
              .agg(F.min(F.struct("slot", "in_block")).alias("place")))
    return docs.select(F.struct("*").alias("row"), key).join(places, "key").orderBy("place").select("row.*")


def stored_place(docs: DataFrame) -> Column:
    """Where a row stands in a table that Spark has written in order: the numbers of the task and its file, and the row.

    Reading does not keep that order, since larger files come first.
    """
    stored = docs.metadataColumn("_metadata")
    number = lambda pattern: F.regexp_extract(stored["file_name"], pattern, 1).cast("int")
    return F.struct(number(r"^part-(\d+)").alias("part"), number(r"[.-]c(\d+)\.").alias("file"),
                    stored["row_index"].alias("row"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the texts of a stored table to token ids; sorting by ``place`` gives the order it was written in."""
    return encode_documents(docs, tokenizer_path(), place=stored_place(docs)).select("doc_id", "place", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", order_by_mixture),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
