"""Links between keys that no single machine has to hold: groups of connected keys, and ends of chains.

Both work in rounds over stored tables.  A key may carry a large share of all
links (one phone number given by a third of all users, one payment reversed
again and again), so joins on such keys go through :func:`join_counted`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.storage import snapshot

#: A key with at least this share of a table's rows is frequent; there are at most as many such keys.
FREQUENT_SHARE = 1000
#: Keys with fewer rows than this are never worth treating apart.
FREQUENT_ROWS = 10_000


def join_counted(rows: DataFrame, lookup: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to the one ``lookup`` row per ``key``; ``lookup.n`` is how many rows have that key.

    ``total`` is the number of ``rows``.  Frequent keys, at most
    ``FREQUENT_SHARE`` of them, are broadcast, so their rows stay where they
    are; only the others are shuffled by key.
    """
    if total < FREQUENT_ROWS:  # no key can be frequent
        return rows.join(lookup, key).drop("n")
    frequent = F.col("n") >= max(total // FREQUENT_SHARE + 1, FREQUENT_ROWS)
    few = F.broadcast(lookup.where(frequent))
    rest = rows.join(few.select(key), key, "left_anti").join(lookup.where(~frequent), key)
    return rows.join(few, key).unionByName(rest).drop("n")


def _large_star(links: DataFrame, total: int) -> DataFrame:
    """Link each key's larger neighbours to its smallest neighbour, or to itself if that is smaller."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), F.count_if(F.col("b") > F.col("a")).alias("n"))
    return join_counted(both.where("b > a"), least, "a", total).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame, total: int) -> DataFrame:
    """Link each key and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
    moved = join_counted(down, least, "a", total).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", "m")).where("a <> b")


def connected_groups(links: DataFrame) -> DataFrame:
    """Label keys with the smallest key that they reach over ``links`` (columns ``a`` and ``b`` of one type).

    Returns ``node`` and ``root`` for every key but the roots themselves.  Each
    round turns neighbourhoods into stars, so long chains need few rounds.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % F.lit(1 << 40))).first())

    links = snapshot(links.select("a", "b").where("a <> b").distinct(), "links")
    before, now = None, state(links)
    while now[0] and now != before:
        stars = _large_star(links, now[0]).distinct()
        links = snapshot(_small_star(stars, now[0]).distinct(), "links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def chain_ends(links: DataFrame) -> DataFrame:
    """Follow ``links`` to the end of each chain: ``id``, its ``end`` and the number of ``steps`` there.

    ``links`` has one row per ``id`` with the id ``to`` that it points to and
    whether that one is an end (``ended``).  Pointers double in each round, so
    a chain of a thousand links takes ten.  Chains that break off or run in a
    circle have no end and are left out.
    """
    chains = snapshot(links.select("id", "to", "ended", F.lit(1).cast("long").alias("steps")), "chains")
    before, unfinished = None, chains.where("NOT ended").count()
    # As long as a chain is unfinished, some link of it is finished by the next round; only circles change no more.
    while unfinished and unfinished != before:
        going = chains.where("NOT ended")
        asked = going.groupBy("to").agg(F.count(F.lit(1)).alias("n"))
        ahead = chains.select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("ended").alias("next_ended"),
                              F.col("steps").alias("more")).join(asked, "to")
        moved = join_counted(going, ahead, "to", unfinished).select(
            "id", F.col("next").alias("to"), F.col("next_ended").alias("ended"), (F.col("steps") + F.col("more")).alias("steps"))
        chains = snapshot(chains.where("ended").unionByName(moved), "chains")
        before, unfinished = unfinished, chains.where("NOT ended").count()
    return chains.where("ended").select("id", F.col("to").alias("end"), "steps")
