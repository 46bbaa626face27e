"""Merkle manifest of a table: one digest for the whole table and a short proof for every row.

The rows of each group form a tree and the groups' roots form one more above
them.  A level is built by a slot pivot: children are grouped by parent, and a
conditional aggregate for each slot spreads their digests into ``fanout``
columns.  All columns together hash to the parent; all but a child's own slot
are its siblings.  The way down again hands every row the siblings of its
ancestors, so it can be checked against the root without any other row.

Positions come from a range sort, so no group is ever gathered in one task, and
every grouping and join uses keys of at most ``fanout`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltide.session import materialize

FANOUT = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SIBLINGS = "array<struct<left: binary, right: binary>>"
# Rows of one partition in monotonically_increasing_id() share the bits above these.
_ROW_BITS = 33


def _given(digest: str) -> Column:
    """A slot's digest, or no bytes where the last run has no such child."""
    return F.coalesce(F.col(digest), F.expr("X''"))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return _hash(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                            for t in texts]))


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each row's place ``at`` within its ``tree`` and the tree's size ``n``; the rows are stored."""
    placed = materialize(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("row", F.monotonically_increasing_id()), "merkle-leaves")
    placed = placed.withColumn("part", F.shiftright("row", _ROW_BITS))
    # A tree has one row here for each partition it reaches into.
    pieces = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("held"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("tree", "part", "first", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
                           F.sum("held").over(Window.partitionBy("tree")).alias("n"))
    return (placed.join(pieces, ["tree", "part"]).withColumn("at", F.col("before") + F.col("row") - F.col("first"))
            .drop("row", "part", "first", "before"))


def _slots(fanout: int) -> list[str]:
    return [f"slot{s}" for s in range(fanout)]


def _levels(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The inner levels from below, each with its slot columns, and the top digest and height of every tree."""
    levels, tops = [], [nodes.where("n = 1").select("tree", "digest", F.lit(0).alias("height"))]
    nodes = nodes.select("tree", "at", "n", "digest")
    size = nodes.agg(F.max("n")).first()[0] or 1
    while size > 1:
        size = -(-size // fanout)
        slot = F.col("at") % fanout
        pivot = (nodes.where("n > 1").groupBy("tree", F.floor(F.col("at") / fanout).alias("at"), F.ceil(F.col("n") / fanout).alias("n"))
                 .agg(*[F.max(F.when(slot == s, F.col("digest"))).alias(c) for s, c in enumerate(_slots(fanout))]))
        nodes = materialize(pivot.withColumn("digest", _hash(F.concat(*[_hex(_given(c)) for c in _slots(fanout)]))),
                            "merkle-level")
        levels.append(nodes)
        tops.append(nodes.where("n = 1").select("tree", "digest", F.lit(len(levels)).alias("height")))
    return levels, reduce(DataFrame.unionByName, tops)


def _siblings(slot: int, fanout: int) -> Column:
    """The digests before and after a slot, each side joined."""
    side = lambda columns: F.concat(F.expr("X''"), *[_given(c) for c in columns])
    return F.struct(side(_slots(fanout)[:slot]).alias("left"), side(_slots(fanout)[slot + 1:]).alias("right"))


def _descend(levels: list[DataFrame], tops: DataFrame, nodes: DataFrame, fanout: int) -> DataFrame:
    """Give every node of the lowest level ``siblings`` up to the root and its tree's ``subroot``.

    ``tops`` holds, for every tree, what its top node starts with.
    """
    start = lambda height: tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("at"), "siblings", "subroot")
    each = F.array(*[_siblings(s, fanout) for s in range(fanout)])
    above = start(len(levels))
    for height in range(len(levels), 0, -1):
        parents = levels[height - 1].join(above, ["tree", "at"])
        if height == 1:
            break
        held = F.filter(F.array(*[F.when(F.col(c).isNotNull(), F.lit(s)) for s, c in enumerate(_slots(fanout))]), lambda s: s.isNotNull())
        children = parents.withColumn("slot", F.explode(held))
        above = children.select("tree", (F.col("at") * fanout + F.col("slot")).alias("at"),
                                F.concat(F.array(F.get(each, F.col("slot"))), "siblings").alias("siblings"), "subroot"
                                ).unionByName(start(height - 1))
    alone = nodes.where("n = 1").join(start(0).drop("at"), "tree")
    if not levels:
        return alone
    # The lowest level holds most rows; there the parents travel to their children.
    parents = parents.select("tree", F.col("at").alias("parent"), *_slots(fanout), "siblings", "subroot")
    below = nodes.where("n > 1").withColumn("parent", F.floor(F.col("at") / fanout)).join(parents, ["tree", "parent"])
    below = below.withColumn("siblings", F.concat(F.array(F.get(each, (F.col("at") % fanout).cast("int"))), "siblings"))
    return below.select(*alone.columns).unionByName(alone)


def dataset_manifest(docs: DataFrame, id_col: str = "doc_id", group_col: str = "source", fields: Sequence[str] = FIELDS,
                     keep: dict[str, Column] | None = None, fanout: int = FANOUT) -> DataFrame:
    """Digest of every row, of its group and of the whole table, with the proof that ties them together.

    Returns one row per input row: the id, the columns of ``keep`` (computed
    from the input row), ``leaf``, ``subroot`` and ``root`` as lowercase hex and
    ``siblings``, for each level from the row to the root the joined digests
    before and after its own.

    Rows of a group ascend by id, a null id first; rows that repeat an id
    ascend by digest.  Groups ascend by name in UTF-8, a null name first and
    the empty one next.  A group of one row has that row's digest, and a null
    field differs from an empty one.  Columns not in ``fields`` are ignored,
    and an empty table has an empty manifest.
    """
    keep = keep or {}
    group = F.col(group_col).cast("string")
    leaves = docs.select(F.when(group.isNull(), "").otherwise(F.concat(F.lit("="), group)).alias("tree"), F.col(id_col).alias("id"),
                         record_digest(*[F.col(f) for f in fields]).alias("digest"), F.struct(F.lit(0), *[c.alias(k) for k, c in keep.items()]).alias("kept"))
    leaves = _numbered(leaves, "id", "digest")
    levels, tops = _levels(leaves, fanout)

    groups = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("digest"), "height"), "name")
    upper, top = _levels(groups, fanout)
    top = top.select("tree", "height", F.array().cast(SIBLINGS).alias("siblings"), F.col("digest").alias("subroot"))
    starts = materialize(_descend(upper, top, groups.withColumnRenamed("height", "own_height"), fanout)
                         .select(F.col("name").alias("tree"), F.col("own_height").alias("height"), "siblings",
                                 F.col("digest").alias("subroot"), F.col("subroot").alias("root")), "merkle-groups")
    root = starts.agg(F.max("root")).first()[0]
    found = _descend(levels, starts, leaves, fanout)
    return found.select(F.col("id").alias(id_col), *[F.col("kept")[k].alias(k) for k in keep], _hex(F.col("digest")).alias("leaf"),
                        _hex(F.col("subroot")).alias("subroot"), _hex(F.lit(bytes(root or b""))).alias("root"), "siblings")


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a row's digest (hex) leads to with these siblings; any other row or change leads elsewhere."""
    return F.aggregate(siblings, leaf, lambda own, s: F.sha2(F.concat(_hex(s["left"]), own, _hex(s["right"])), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 (hex) of all siblings from the row to the root, from left to right in each level."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(_hex(s["left"]), _hex(s["right"]))), ""), 256)
