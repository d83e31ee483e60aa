"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves, sorted within their group.  Level by level, every 16 neighbours
become the digest of their joined digests, until one is left for each group; the
groups' digests are joined in the same way to the root.  Siblings come from lag and
lead columns over a run of 16, and the first row of each run makes its parent, so a
level costs one shuffle of a sixteenth of the rows of the level below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.ranking import rank_rows
from storepulse.session import cut_lineage

RUN = 16

_SIBLINGS = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the columns' values, each with its length in bytes, so that no two rows read the same; null: ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the joined digests before and after each node in its run; ``alone`` marks a group that one node is left of."""
    slot, size = F.col("place") % RUN, F.col("run_size")
    run = Window.partitionBy("tree", "run")
    nodes = nodes.withColumn("run", F.floor(F.col("place") / RUN)).withColumn("run_size", F.count("*").over(run))
    line = run.orderBy("place")
    before = [F.when(slot >= k, F.lag("digest", k).over(line)) for k in range(RUN - 1, 0, -1)]
    after = [F.when(slot + k < size, F.lead("digest", k).over(line)) for k in range(1, RUN)]
    return nodes.select("*", F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"), ((F.col("run") == 0) & (size == 1)).alias("alone"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of each tree, from its leaves to the one node that is left; a tree that has ended goes on unchanged."""
    levels = [leaves]
    while levels[-1].agg(F.max("place")).first()[0]:
        nodes = _with_siblings(levels[-1].select("tree", "place", "digest"))
        parent = F.when(F.col("alone"), F.col("digest")).otherwise(F.sha2(F.concat("digest", "after"), 256))
        levels.append(cut_lineage(nodes.where(F.col("place") % RUN == 0).select("tree", F.col("run").alias("place"), parent.alias("digest"))))
    return levels


def _proven(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand every leaf the siblings on its way up, from the top level down; ``above`` has each tree's own way."""
    carried = [c for c in above.columns if c not in ("tree", "siblings")]
    above = above.withColumn("run", F.lit(0).cast("long"))
    for level, nodes in reversed(list(enumerate(levels))):
        # The top level is one node for each tree: what is above it is above the tree.
        found = _with_siblings(nodes).join(above, ["tree", "run"])
        own = F.when(F.col("alone"), F.array().cast(_SIBLINGS)).otherwise(F.array(F.struct("before", "after")))
        found = found.withColumn("siblings", F.concat(own, "siblings"))
        above = found.select("tree", F.col("place").alias("run"), "siblings", *carried) if level else found
    return above.drop("run", "run_size", "before", "after", "alone")


def prove_rows(rows: DataFrame, group_column: str = "source", key_column: str = "doc_id", digest_column: str = "leaf") -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` (of all rows) and ``siblings`` to rows with a digest each.

    ``siblings`` has for each level, from the leaf up, the joined digests before and
    after the node on the way; ``fold`` makes the root from them.  Groups are
    ordered by their value, the null one first, and rows by key, null first;
    rows that repeat a key are ordered by their digest.  Other columns stay, save
    earlier ones so named; no rows give no rows.
    """
    given = [c for c in rows.columns if c not in ("subroot", "root", "siblings")]
    # A letter in front tells an empty group from the null one and keeps both in order.
    tree = F.coalesce(F.concat(F.lit("g"), F.col(f"`{group_column}`").cast("string")), F.lit(""))
    key = F.col(f"`{key_column}`")
    leaves = rows.select(tree.alias("tree"), key.isNotNull().alias("named"), key.alias("key"), F.col(f"`{digest_column}`").alias("digest"), F.struct(*[F.col(f"`{c}`") for c in given]).alias("row"))
    ranked = rank_rows(cut_lineage(leaves), ["named", "key", "digest"], ["tree"], "place", "long")
    levels = _levels(cut_lineage(ranked.select("tree", F.col("place") - 1, "digest", "row").toDF("tree", "place", "digest", "row")))

    tops = levels[-1].select(F.lit("").alias("whole"), F.col("tree").alias("member"), "digest")
    groups = rank_rows(tops, ["member"], ["whole"], "place", "long").select(F.col("whole").alias("tree"), (F.col("place") - 1).alias("place"), "digest", "member")
    upper = _levels(cut_lineage(groups))
    start = upper[-1].select("tree", F.array().cast(_SIBLINGS).alias("siblings"), F.col("digest").alias("root"))
    above = _proven(upper, start).select(F.col("member").alias("tree"), "siblings", "root", F.col("digest").alias("subroot"))
    found = _proven(levels, above)
    return found.select(*[F.col("row").getField(c).alias(c) for c in given], "subroot", "root", "siblings")


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a row's digest and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings in order, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)
