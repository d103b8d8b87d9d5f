"""Intermediate tables, exact distributed ranks and row selection shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.session import run_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared storage root and read it back.

    Later steps then restart from files that every executor can reach, however
    many executors are lost.
    """
    path = f"{run_folder(df.sparkSession, purpose)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A 64-bit key of a text; with the id it tells rows apart where ids repeat.  Null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_rows(docs: DataFrame, kept: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` named in ``kept`` (columns ``id``, ``text_key``), one of each repeated row."""
    key = ["__id", "__text_key"]
    rows = docs.withColumns({key[0]: F.struct(F.col(id_column).alias("v")), key[1]: text_key(F.col(text_column))})
    names = kept.select(F.struct(F.col("id").alias("v")).alias(key[0]), F.col("text_key").alias(key[1]))
    first = F.row_number().over(Window.partitionBy(*key).orderBy(key[1]))
    return (rows.join(names, key, "left_semi").withColumn("__copy", first).where("__copy = 1")
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def ranked(df: DataFrame, group: str, order: str, ties: list[str], buckets: int = 1024) -> DataFrame:
    """Add ``rank`` (from 1, by ``order`` then ``ties``) and ``group_rows`` within each value of ``group``.

    ``order`` holds uniformly spread 64-bit hashes.  A group is cut into
    ``buckets`` ranges of hashes that are sorted apart; counting the ranges
    tells where each one starts, so a group that holds most of the table is
    never sorted by one task.  Null is a group of its own.
    """
    part = F.shiftright(F.col(order), 64 - (buckets.bit_length() - 1))
    keyed = df.withColumns({"__group": F.struct(F.col(group).alias("v")), "__part": part})
    every = Window.partitionBy("__group")
    before = every.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (keyed.groupBy("__group", "__part").agg(F.count(F.lit(1)).alias("__rows"))
              .select("__group", "__part", (F.sum("__rows").over(before) - F.col("__rows")).alias("__start"),
                      F.sum("__rows").over(every).alias("group_rows")))
    within = F.row_number().over(Window.partitionBy("__group", "__part").orderBy(order, *ties))
    return (keyed.join(starts, ["__group", "__part"])
            .withColumn("rank", within + F.col("__start")).drop("__group", "__part", "__start"))


def positioned(df: DataFrame, fraction: str, ties: list[str], buckets: int = 4096) -> DataFrame:
    """Add ``position`` (from 0) and ``total_rows`` in the order of ``fraction``, a value from 0 up to 1, then ``ties``.

    Works as ``ranked`` does: ranges of ``fraction`` are sorted apart and their counts give the starts.
    """
    keyed = df.withColumn("__part", F.floor(F.col(fraction) * buckets).cast("int"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_parts = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = (keyed.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
              .select("__part", (F.sum("__rows").over(before) - F.col("__rows")).alias("__start"),
                      F.sum("__rows").over(all_parts).alias("total_rows")))
    within = F.row_number().over(Window.partitionBy("__part").orderBy(fraction, *ties))
    return (keyed.join(starts, "__part").withColumn("position", within - 1 + F.col("__start"))
            .drop("__part", "__start"))
