"""Dataset manifests: a hash tree over a table, by which any row can be checked against one root digest.

Every row is a leaf.  The leaves of a language form a tree in the order of
their ids, and the trees' roots form the tree above them.  ``arity``
consecutive nodes make a parent; the last run of a level may be shorter.

A tree is built in blocks of neighbouring leaves.  Within a block every
level is one window: lag and lead at a fixed offset supply a node's siblings,
and the row of a run's first child hashes the parent.  Blocks are small and
independent, so a language that holds most rows is as spread out as any; only
their roots go on to the next pass, a thousandth of the rows each time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.llm.storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK = 1024
PATH = "array<struct<left:string,right:string>>"


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    def told(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(told, fields)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def manifest(docs: DataFrame, arity: int = 2, keep: Sequence[str] = ()) -> DataFrame:
    """Per document ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root`` and ``path``.

    ``path`` holds, per level, the digests of the siblings to the left and to
    the right, joined; ``folded(leaf, path)`` equals ``root`` as long as the
    row is unchanged.  ``keep`` names further columns to carry along.

    Null fields count as such and differ from empty texts.  Rows without a
    language come first, as do rows without an id in their language; rows with
    the same id follow by digest, and exact copies are leaves of their own.
    An empty table gives no rows.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree"), F.col("doc_id").alias("rank"),
        row_digest(*map(F.col, FIELDS)).alias("node"), F.struct("doc_id", *keep).alias("row"))

    def above(roots: DataFrame) -> DataFrame:
        over = numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "node", F.struct("*").alias("row")))
        top = proofs(over, arity, lambda last: last.select("*", last["node"].alias("root"), F.array().cast(PATH).alias("path")))
        return top.select("row.*", F.col("node").alias("subroot"), "root", "path")

    found = proofs(numbered(leaves), arity, above)
    return found.select("row.doc_id", F.col("node").alias("leaf"), "subroot", "root", "path", *[f"row.{name}" for name in keep])


def numbered(nodes: DataFrame) -> DataFrame:
    """Add ``place`` (from 0, by ``rank`` and ``node``) and ``size`` of each ``tree``."""
    order = ["tree", "rank", "node", "copy"]
    rows = (nodes.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
            .drop("copy").withColumn("at", F.monotonically_increasing_id()))
    rows = stored(rows, "leaves").withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", F.sum("n").over(tree).alias("size"),
                         (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return (rows.join(parts, ["tree", "part"])
            .select(*nodes.columns, (F.col("at") + F.col("shift")).alias("place"), "size"))


def proofs(nodes: DataFrame, arity: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Nodes with the path to the top of their tree and what ``above`` adds to its root."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return above(nodes)
    levels = 1
    while arity ** (levels + 1) <= BLOCK:
        levels += 1
    span = arity ** levels
    grown = grow(nodes.withColumn("block", F.expr(f"place div {span}")), arity, levels)
    parents = stored(grown.where(f"place % {span} = 0").select(
        "tree", F.col("block").alias("place"), F.expr(f"(size + {span - 1}) div {span}").alias("size"),
        F.col("grown").alias("node")), "parents")
    upper = proofs(parents, arity, above)
    gained = [name for name in upper.columns if name not in {*parents.columns, "path"}]
    upper = upper.withColumnsRenamed({"place": "block", "path": "rest"})
    return (grown.join(upper.select("tree", "block", "rest", *gained), ["tree", "block"])
            .select(*nodes.columns, *gained, F.concat("path", "rest").alias("path")))


def grow(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """Add each node's ``path`` through ``levels`` levels and, on a block's first row, the block's root ``grown``."""
    block = Window.partitionBy("tree", "block").orderBy("place")
    rows, steps = nodes.withColumn("grown", F.col("node")), []
    for level in range(levels):
        step = arity ** level
        slot, several = F.expr(f"place div {step} % {arity}"), F.col("size") > step
        left = [F.when(slot >= i, F.lag("grown", i * step).over(block)) for i in range(arity - 1, 0, -1)]
        right = [F.when(slot < arity - i, F.lead("grown", i * step).over(block)) for i in range(1, arity)]
        steps.append(f"level_{level}")
        rows = rows.withColumn(steps[-1], F.when(several & (F.col("place") % step == 0), F.struct(
            F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))))
        parent = F.when(F.col("place") % (step * arity) == 0, F.sha2(F.concat("grown", f"{steps[-1]}.right"), 256))
        rows = rows.withColumn("grown", F.when(several, parent).otherwise(F.col("grown")))
    # A node's first leaf tells its siblings to the other leaves below it.
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    path = F.array_compact(F.array(*[F.last(name, ignorenulls=True).over(so_far) for name in steps]))
    return rows.select(*nodes.columns, "grown", path.cast(PATH).alias("path"))
