"""Mixing sources to target weights through a tree of domains, languages and sources.

Every node shares its token budget among its children in proportion to their
weights, but no child gets more than its documents can supply.  What a short
child leaves goes to its siblings; only when all of them are exhausted does
the parent itself run short, and its own siblings take over.  Each leaf then
draws documents in a seeded order, epoch by epoch, until its budget is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.llm.storage import stored

DEFAULT_WEIGHT = 1.0


def estimated_tokens(text: str = "text") -> Column:
    """A token count that needs no tokenizer: four bytes each, one at least."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def mix_sources(docs: DataFrame, weights: dict[str, dict[str, float]], levels: list[str], share: float,
                epochs: int = 1, seed: int = 0, tokens: Column | None = None, at_least: int = 0) -> DataFrame:
    """Documents drawn so that tokens follow the target weights.

    ``levels`` names the columns of the tree, the coarsest first; a null value
    is a node of its own.  ``weights[level][value]`` is a node's weight among
    its siblings, 1 where not given; nodes of weight 0 are left out.  The total
    budget is ``share`` times the tokens there are.  A document can be drawn
    once per epoch; with ``at_least``, every document is drawn in that many
    epochs even where its source has more than its budget, and the total grows
    by as much.  A null text counts as empty.  Returns ``doc_id``, the levels, ``tokens`` and ``epoch``,
    one row per draw.  The last document of a leaf may exceed its budget.
    """
    tokens = estimated_tokens() if tokens is None else tokens
    docs = stored(docs.select("doc_id", *(F.col(c).cast("string").alias(c) for c in levels), tokens.alias("tokens")), "tokens")
    leaves = docs.groupBy(*levels).agg(F.sum("tokens").alias("held"))
    for level in levels:
        leaves = leaves.withColumn(f"weight_{level}", _weight(level, weights.get(level, {}))).where(f"weight_{level} > 0")
    leaves = leaves.withColumn("supply", F.col("held") * F.lit(float(epochs)))
    leaves = stored(leaf_budgets(stored(leaves, "leaves"), levels, share), "budgets")

    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"b.{c}")) for c in levels]
    drawn = (docs.alias("d").join(leaves.alias("b"), same)
             .select("d.*", "held", F.floor(F.col("budget") / F.col("held")).cast("int").alias("whole"), "budget"))
    order = F.xxhash64(F.lit(seed), "whole", "doc_id")
    drawn = drawn.withColumn("order", order).withColumn("part", F.shiftrightunsigned("order", 54))
    parts = drawn.groupBy(*levels, "part").agg(F.sum("tokens").alias("inside"))
    before = parts.withColumn("before", F.sum("inside").over(Window.partitionBy(*levels).orderBy("part")) - F.col("inside"))
    running = Window.partitionBy(*levels, "part").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"p.{c}")) for c in [*levels, "part"]]
    placed = (drawn.withColumn("ahead", F.coalesce(F.sum("tokens").over(running), F.lit(0))).alias("d")
              .join(before.alias("p"), same).select("d.*", "before"))
    in_prefix = F.col("before") + F.col("ahead") < F.col("budget") - F.col("whole") * F.col("held") - 1e-6
    times = F.greatest(F.lit(at_least), F.least(F.col("whole") + in_prefix.cast("int"), F.lit(epochs)))
    return (placed.withColumn("times", times).where("times > 0")
            .select("doc_id", *levels, "tokens", F.explode(F.expr("sequence(0, times - 1)")).alias("epoch")))


def _weight(level: str, weights: dict[str, float]) -> Column:
    given = F.lit(None).cast("double")
    for value, weight in weights.items():
        given = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(given)
    return F.coalesce(given, F.lit(DEFAULT_WEIGHT))


def leaf_budgets(leaves: DataFrame, levels: list[str], share: float) -> DataFrame:
    """Add ``budget`` to leaves with ``held``, ``supply`` and a ``weight_<level>`` for each level.

    At each node a common rate serves the children: those whose supply ends
    below it give all they have, the others their weight times the rate.
    """
    held, supply = leaves.agg(F.sum("held"), F.sum("supply")).first()
    leaves = leaves.withColumn("budget", F.lit(float(min((held or 0) * share, supply or 0))))
    for depth, level in enumerate(levels):
        parent = levels[:depth]
        nodes = (leaves.groupBy(*parent, level)
                 .agg(F.sum("supply").alias("s"), F.first(f"weight_{level}").alias("w"), F.first("budget").alias("b")))
        siblings = Window.partitionBy(*(parent or [F.lit(0)]))
        so_far = siblings.orderBy(F.col("s") / F.col("w"), level).rowsBetween(Window.unboundedPreceding, 0)
        full_at = F.sum("s").over(so_far) + F.col("s") / F.col("w") * (F.sum("w").over(siblings) - F.sum("w").over(so_far))
        nodes = nodes.withColumn("spent", full_at <= F.col("b") * (1 + 1e-12))
        rest = F.col("b") - F.sum(F.when(F.col("spent"), F.col("s")).otherwise(0)).over(siblings)
        rate = rest / F.sum(F.when(F.col("spent"), 0).otherwise(F.col("w"))).over(siblings)
        nodes = nodes.withColumn("given", F.when(F.col("spent"), F.col("s")).otherwise(F.least("s", F.col("w") * rate)))
        same = [F.col(f"l.{c}").eqNullSafe(F.col(f"n.{c}")) for c in [*parent, level]]
        leaves = leaves.drop("budget").alias("l").join(nodes.alias("n"), same).select("l.*", F.col("given").alias("budget"))
    return leaves
