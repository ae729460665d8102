"""A Merkle manifest of a dataset, which proves that a row belongs to it unchanged.

Every row is a leaf: the digest of its values.  The leaves of a source form a
tree of 16 children a node, and the sources' roots form one more tree, whose root
stands for the whole dataset.  Inner nodes are stored under their own digest with
the digests of their children, so equal subtrees are stored once.

To prove rows, requests for leaves descend from the root.  A leaf's place in its
tree, written to base 16, names the child to take at each node; the children not
taken are the proof.  Requests that share a node descend as one, so no node is
looked up more often than it has a place in the tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.ranks import ranked
from eddy.llm.shared import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of a node; the last one of a level may have fewer.
WIDTH = 16


def row_digest(*values: Column) -> Column:
    """Lowercase hex SHA-256 of a row: each value as ``<UTF-8 bytes>:<value>``, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf's to those below the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def heights(leaves: DataFrame) -> int:
    """Levels above the leaves in the highest tree."""
    most, levels = leaves.agg(F.max("group_rows")).first()[0] or 0, 0
    while most > 1:
        most, levels = -(-most // WIDTH), levels + 1
    return levels


def parents(nodes: DataFrame) -> DataFrame:
    """The next level of all trees that have more than one node at this one."""
    up = nodes.where("group_rows > 1").groupBy("tree", F.floor(F.col("rank") / WIDTH).alias("rank")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "node"))), lambda c: c["node"]).alias("children"),
        F.ceil(F.first("group_rows") / WIDTH).alias("group_rows"))
    return up.withColumn("node", F.sha2(F.array_join("children", ""), 256))


def grow(leaves: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ``leaves`` (``tree``, ``rank``, ``node``, ``group_rows``).

    Returns their roots (``tree``, ``node``) and the records of inner nodes
    (``node``, ``children``).
    """
    columns = ["tree", "rank", "node", "group_rows"]
    level, roots = leaves.select(*columns), leaves.where("group_rows = 1").select("tree", "node")
    records = leaves.select("node", F.array("node").alias("children")).limit(0)
    for number in range(heights(leaves)):
        built = stored(parents(level), f"{folder}/{number}")
        level = built.select(*columns)
        roots = roots.union(level.where("group_rows = 1").select("tree", "node"))
        records = records.union(built.select("node", "children"))
    return stored(roots, f"{folder}/roots"), stored(records.dropDuplicates(["node"]), f"{folder}/records")


def taken(children: Column, digit: Column) -> Column:
    """A proof's level: what stands before and after the child that is taken."""
    return F.struct(F.array_join(F.slice(children, F.lit(1), digit), "").alias("before"),
                    F.array_join(F.slice(children, digit + 2, F.lit(WIDTH)), "").alias("after"))


def descend(requests: DataFrame, roots: DataFrame, records: DataFrame, levels: int, folder: str) -> DataFrame:
    """Add each requested leaf's ``proof``, leaf level first, to what ``roots`` has as ``path``.

    ``requests`` are leaves with ``tree``, ``rank`` and ``group_rows``; ``roots`` has
    ``tree``, ``node`` and the ``path`` of siblings from the top down.  ``folder`` takes the
    nodes that each step reaches.
    """
    height = F.when(F.col("group_rows") > 1, 1).otherwise(0)
    for n in range(1, levels):
        height = height + F.when(F.col("group_rows") > WIDTH**n, 1).otherwise(0)
    trees = requests.groupBy("tree").agg(F.first("group_rows").alias("group_rows")).select("tree", height.alias("left"))
    at = stored(roots.join(trees, "tree").select("tree", "node", "path", "left", F.lit(0).cast("long").alias("place")), f"{folder}/0")
    lowest = at.where("left <= 1")
    for step in range(1, levels):
        inner = at.where("left > 1").join(records, "node")
        at = stored(inner.select("tree", "path", "left", "place", "children", F.posexplode("children").alias("digit", "node")).select(
            "tree", "node", F.concat("path", F.array(taken(F.col("children"), F.col("digit")))).alias("path"),
            (F.col("left") - 1).alias("left"), (F.col("place") * WIDTH + F.col("digit")).alias("place")), f"{folder}/{step}")
        lowest = lowest.union(at.where("left = 1"))
    # A tree of one leaf has no inner node.
    above = lowest.join(records, "node", "left").select(
        "tree", "place", "path", F.when(F.col("left") > 0, F.col("children")).alias("children"))
    digit = (F.col("rank") % WIDTH).cast("int")
    own = F.when(F.col("children").isNull(), F.array().cast("array<struct<before:string,after:string>>")).otherwise(
        F.array(taken(F.col("children"), digit)))
    found = requests.withColumn("place", F.floor(F.col("rank") / WIDTH)).join(above, ["tree", "place"])
    return found.select(*requests.columns, F.reverse(F.concat("path", own)).alias("proof"))


def prove(docs: DataFrame, folder: str, fields: Sequence[str] = FIELDS, carried: Sequence[str] = ()) -> DataFrame:
    """Build the manifest of ``docs`` and prove every row of it.

    Returns ``doc_id`` and the columns named in ``carried`` with ``leaf`` (the
    digest of ``fields``), ``subroot`` (root of the row's source), ``root`` and
    ``proof``: per level, leaf first, the joined digests ``before`` and ``after`` the
    own one.  ``fold`` leads from leaf and proof to the root.  Sources are in the order of
    their UTF-8 bytes, the null source first; rows of a source are in the order of
    ``doc_id``, null first, and rows that share it in that of their digests.  Repeated
    rows each have a place.  An empty table gives no rows.  ``folder`` takes the records.
    """
    # The null source is told from the empty one and stays first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select("doc_id", *carried, tree.alias("tree"), row_digest(*(F.col(f"`{f}`") for f in fields)).alias("node"))
    leaves = stored(ranked(rows, "tree", ["doc_id", "node"], f"{folder}/sorted"), f"{folder}/leaves")
    subroots, records = grow(leaves, f"{folder}/sources")
    named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
    branches = stored(ranked(named, "tree", ["source"], f"{folder}/sorted_sources"), f"{folder}/branches")
    top, top_records = grow(branches, f"{folder}/top")
    root = top.first()
    start = top.select("tree", "node", F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    paths = descend(branches, start, top_records, heights(branches), f"{folder}/to_sources").select(
        F.col("source").alias("tree"), "node", F.reverse("proof").alias("path"))
    proven = descend(leaves, paths, records, heights(leaves), f"{folder}/to_rows")
    return proven.join(named.select(F.col("source").alias("tree"), F.col("node").alias("subroot")), "tree").select(
        "doc_id", *carried, F.col("node").alias("leaf"), "subroot", F.lit(root["node"] if root else None).cast("string").alias("root"), "proof")
