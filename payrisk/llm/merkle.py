"""A manifest of a dataset as a hash tree, with a proof per document that a recursive query checks.

Every document is a leaf.  The leaves of each group (a language) form a tree of
their own, and the roots of these trees form one more.  Nodes are built level
by level and stored with a link to their parent.  A recursive query then climbs
from the leaves to the root: at each node it appends the siblings to the proof
and folds them into the hash of the document as it is now, changed or not.

The eight leaves below one node share their way up, so they climb in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.tables import written

#: Children of a node.
FAN_OUT = 8
#: A node is stored once for every so many rows that climb through it, so that no join key gathers a whole tree.
SHARED_BY = FAN_OUT ** 3


def _sha256(text: Column) -> Column:
    """The 32 bytes of a hash: half of its text, and most of what is moved here is hashes."""
    return F.unhex(F.sha2(text, 256))


def _text(value: Column) -> Column:
    """Bytes as lower-case hex text, the form in which hashes are hashed again."""
    return F.lower(F.hex(value))


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it, or ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return _sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def _joined(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, _text), "")


def _others(hashes: Column, place: Column) -> tuple[Column, Column]:
    """The hashes before and after ``place`` (from 0), each joined to one text."""
    return _joined(F.slice(hashes, F.lit(1), place)), _joined(F.slice(hashes, place + 2, F.lit(FAN_OUT)))


def _folded(hashes: Column, place: Column, value: Column) -> Column:
    """The hash of a run in which ``value`` stands at ``place``."""
    before, after = _others(hashes, place)
    return _sha256(F.concat(before, _text(value), after))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``number`` (from 0, by ``id``) and ``size`` within each ``tree``.

    Ranges of the sorted table are numbered apart; counting them tells where each one starts.
    """
    placed = written(leaves.repartitionByRange("tree", "id", "leaf").withColumn("part", F.spark_partition_id()), "merkle_leaves")
    parts = Window.partitionBy("tree")
    before = parts.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = placed.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "tree", "part", (F.sum("n").over(before) - F.col("n")).alias("start"), F.sum("n").over(parts).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy("id", "leaf"))
    return (placed.withColumn("within", within).join(starts, ["tree", "part"])
            .withColumn("number", F.col("start") + F.col("within") - 1).drop("part", "within", "start"))


def _parents(nodes: DataFrame, *more: str) -> DataFrame:
    """Gather the nodes of each tree into runs: a row per parent with its ``children`` in order and its ``hash``.

    A tree's only node has no parent; it stays as it is.
    """
    gathered = nodes.groupBy("tree", F.floor(F.col("number") / FAN_OUT).alias("number")).agg(
        F.array_sort(F.collect_list(F.struct("number", "hash", *more))).alias("children"), F.max("size").alias("size"))
    only = F.col("children")[0]["hash"]
    return (gathered.withColumn("hash", F.when(F.col("size") == 1, only).otherwise(_sha256(_joined(F.col("children.hash")))))
            .withColumn("size", F.ceil(F.col("size") / FAN_OUT)))


def _links(parents: DataFrame, level: int) -> DataFrame:
    """The children of ``parents`` as rows that know their siblings: ``tree``, ``level``, ``number``, ``before``, ``after``."""
    before, after = _others(F.col("children.hash"), F.col("place"))
    return parents.select("tree", "children", F.posexplode("children").alias("place", "child")).select(
        "tree", F.lit(level).alias("level"), "child.number", F.unhex(before).alias("before"), F.unhex(after).alias("after"))


def _build(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame]:
    """Build trees up to their roots: the links of every level from ``level`` on, and the roots with their ``height``."""
    links, roots = [], []
    while True:
        roots.append(nodes.where("size = 1").select("tree", "hash", F.lit(level).alias("height")))
        growing = nodes.where("size > 1")
        if growing.isEmpty():
            break
        parents = written(_parents(growing), "merkle_nodes")
        links.append(_links(parents, level))
        nodes, level = parents, level + 1
    every = roots[0]
    for found in roots[1:]:
        every = every.union(found)
    return links, written(every, "merkle_roots")


def _spread(links: list[DataFrame], runs: DataFrame) -> DataFrame:
    """Store the links of all levels, each once for every ``SHARED_BY`` runs that climb through it (``share``)."""
    nodes = runs.select("tree", F.lit(0).alias("level"), F.lit(0).cast("long").alias("number"), F.lit(b"").alias("before"),
                        F.lit(b"").alias("after")).where("false")
    for level in links:
        nodes = nodes.unionByName(level)
    last = runs.groupBy("tree").agg(F.floor(F.max("number") / SHARED_BY).alias("last"))
    each = F.pow(F.lit(FAN_OUT), F.col("level") - 1) / SHARED_BY
    shares = F.sequence((F.col("number") * each).cast("long"), F.least((F.col("number") + 1) * each - 1, "last").cast("long"))
    return written(nodes.join(last, "tree").select(
        "tree", "level", "before", "after", F.explode(F.when(each >= 1, shares).otherwise(F.array("number"))).alias("share")),
        "merkle_links")


#: Climbs from the runs of leaves to the root; it ends where a node has no link upwards.
CLIMB = f"""
WITH RECURSIVE climb(tree, run, level, folded, proof) AS (
    SELECT tree, number, 1, folded, X'' FROM {{runs}}
    UNION ALL
    SELECT c.tree, c.run, c.level + 1, transform(c.folded, h -> unhex(sha2(lower(hex(concat(n.before, h, n.after))), 256))),
           concat(c.proof, n.before, n.after)
    FROM climb c JOIN {{nodes}} n
      ON n.tree = c.tree AND n.level = c.level
     AND n.share = c.run DIV least({SHARED_BY}, CAST(pow({FAN_OUT}, c.level - 1) AS BIGINT))
)
SELECT c.tree, c.run AS number, c.folded, c.proof, t.subroot, t.root FROM climb c JOIN {{tops}} t ON t.tree = c.tree AND t.top = c.level
LIMIT ALL
"""


def merkle_manifest(docs: DataFrame, fields: list[str], changed: dict[str, Column] | None = None, id_column: str = "doc_id",
                    group_column: str = "lang") -> DataFrame:
    """Hash every document into a tree and check each one's proof against the root.

    ``fields`` are the hashed columns.  ``changed`` gives some of them the value
    that is found when the proof is checked; by default they are as they were.

    Returns the id, its ``leaf`` hash, the ``subroot`` of its group, the
    ``root``, ``proof_sha256`` (of all siblings on the way up),
    ``folded_root`` (from the values found now) and ``verified``.  Rows with a
    null or repeated id are leaves too, ordered by their hash.  Null groups come
    first.  Other columns play no part, whatever their names, and an empty table
    gives no rows.
    """
    now = [(changed or {}).get(f, F.col(f"`{f}`")) for f in fields]
    group = F.col(f"`{group_column}`")
    # '-' sorts before '=', so the tree of null comes first.
    leaves = written(docs.select(F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("tree"),
                                 F.col(f"`{id_column}`").alias("id"), leaf_hash(*[F.col(f"`{f}`") for f in fields]).alias("leaf"),
                                 leaf_hash(*now).alias("found")), "merkle_documents")
    runs = written(_parents(_numbered(leaves).withColumn("hash", F.col("leaf")), "id", "found"), "merkle_runs")
    links, subroots = _build(runs.select("tree", "number", "size", "hash"), 1)

    # One row per group from here on: the tree of the subroots, in the order of the groups.
    trees = written(subroots.withColumns({"number": F.row_number().over(Window.orderBy("tree")) - 1,
                                          "size": F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))}), "merkle_groups")
    upper, root = _build(trees.select(F.lit("").alias("tree"), "number", "size", "hash"), 0)
    for step, level in enumerate(upper):
        ancestor = F.floor(F.col("number") / FAN_OUT ** step).alias("number")
        links.append(trees.select("tree", (F.col("height") + step).alias("level"), ancestor)
                     .join(level.select("number", "before", "after"), "number")
                     .select("tree", "level", F.lit(0).cast("long").alias("number"), "before", "after"))
    top = root.first()
    tops = trees.select("tree", F.col("hash").alias("subroot"), (F.col("height") + len(upper)).alias("top"),
                        F.lit(bytes(top["hash"]) if top else None).cast("binary").alias("root"))

    child = F.col("children")
    lone = (F.size(child) == 1) & (F.col("hash") == child[0]["hash"])
    found = F.transform(child, lambda c, i: F.when(lone, c["found"]).otherwise(_folded(child["hash"], i, c["found"])))
    starts = runs.select("tree", "number", found.alias("folded"))
    climbed = written(docs.sparkSession.sql(CLIMB, runs=starts, nodes=_spread(links, runs), tops=tops), "merkle_proofs")

    before, after = _others(F.col("children.hash"), F.col("place"))
    return (runs.select("tree", "number", "children", F.posexplode("children").alias("place", "child"))
            .join(climbed, ["tree", "number"])
            .select(F.col("child.id").alias(id_column), _text(F.col("child.hash")).alias("leaf"),
                    _text(F.col("subroot")).alias("subroot"), _text(F.col("root")).alias("root"),
                    F.sha2(F.concat(before, after, _text(F.col("proof"))), 256).alias("proof_sha256"),
                    _text(F.col("folded")[F.col("place")]).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
