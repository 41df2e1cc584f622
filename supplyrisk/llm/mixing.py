"""Mixing sources to target weights: token budgets down a tree of domain, language and source.

The budget of a node is shared among its children by weight. A child that has
too few tokens, even when repeated for ``max_epochs``, gets all it has; what it
leaves goes to its siblings by weight, and only what a whole family cannot use
goes back to the level above. With capacities summed up the tree first, one
pass from the root settles this: every family is shared out exactly, by ordering
its children by capacity per weight.

Each source then supplies whole passes over its documents and, from the next
pass, a prefix of a seeded order that fills the rest of its budget. The prefix
ends at a cut value of the order's hash, found from sums over hash ranges, so no
source is ever sorted in one task and no text moves.

Documents are whole, so a prefix ends just before or just after the document that
crosses the budget. Siblings settle this together: those nearest to the later end
take it, as long as that brings the sum of the family nearer to its budget.

Null languages and sources are values of their own; null and empty texts hold no
tokens and are left out; a value without a stated weight weighs 1 and one of
weight 0 or less gets nothing; repeated rows count each and are taken together; a
column that bears the name of an added one stays in its place; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyrisk.llm.corpus import WORD, checkpointed

LEVELS = ("domain", "lang", "source")
#: Ranges of the seeded order whose token sums locate the cut.
RANGES = 4096
#: The share of the corpus's tokens that the mixture holds.
SHARE = 0.8
MAX_EPOCHS = 2
WEIGHTS = {
    "domain": {"crawl": 0.3, "curated": 0.7},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}


def domain_of_source(crawl: tuple[str, ...] = ("src0",)) -> Column:
    """Bulk crawls are one domain, all other sources are curated."""
    return F.when(F.col("source").isin(*crawl), "crawl").otherwise("curated")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    stated = weights.get(level, {})
    if not stated:
        return F.lit(1.0)
    pairs = F.create_map(*[F.lit(x) for pair in stated.items() for x in pair])
    return F.greatest(F.coalesce(F.when(F.col(level).isNotNull(), pairs[F.col(level)]), F.lit(1.0)), F.lit(0.0))


def share_out(children: DataFrame, family: list[str]) -> DataFrame:
    """Add ``given``: the family's ``budget`` shared by ``weight``, none above its ``capacity``."""
    by_need = Window.partitionBy(*family).orderBy(F.col("capacity") / F.col("weight"), *[c for c in LEVELS if c in children.columns])
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*family)
    open_ = children.where("weight > 0")
    ranked = open_.select(
        "*",
        F.coalesce(F.sum("capacity").over(before), F.lit(0.0)).alias("used"),
        F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("open_weight"),
    )
    full = ranked.withColumn("full", F.expr("capacity <= weight * (budget - used) / open_weight"))
    rest = full.select(
        "*",
        F.sum(F.expr("IF(full, capacity, 0D)")).over(whole).alias("taken"),
        F.sum(F.expr("IF(full, 0D, weight)")).over(whole).alias("sharing"),
    )
    return rest.withColumn("given", F.expr("IF(full, capacity, weight * greatest(budget - taken, 0D) / sharing)")).drop(
        "used", "open_weight", "full", "taken", "sharing"
    )


def leaf_budgets(supply: DataFrame, share: float, max_epochs: int, weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Token budget ``given`` of every leaf; ``supply`` has the levels and their ``tokens``."""
    leaves = supply.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    budgets = None
    for depth, level in enumerate(LEVELS, 1):
        path, family = list(LEVELS[:depth]), list(LEVELS[: depth - 1])
        # A node whose weight is not positive offers its parent no capacity.
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.sum("tokens").alias("tokens"))
        nodes = nodes.withColumn("weight", _weight(level, weights))
        if budgets is None:
            total = leaves.agg((F.sum("tokens") * F.lit(float(share))).alias("budget"))
            nodes = nodes.crossJoin(F.broadcast(total))  # one row
        else:
            above = budgets.select(*[F.col(c).alias(f"up_{c}") for c in family], F.col("given").alias("budget"))
            same = [F.col(c).eqNullSafe(F.col(f"up_{c}")) for c in family]
            nodes = nodes.join(above, same).drop(*[f"up_{c}" for c in family])
        budgets = checkpointed(share_out(nodes, family or [F.lit(0)]))
    return budgets


def settled_cuts(ends: DataFrame, family: list[str]) -> DataFrame:
    """Add ``later``: whether a leaf's prefix ends after the document that crosses its budget.

    ``ends`` has each leaf's ``rest`` to fill and the tokens of its prefix at both ends, ``low`` and ``high``.
    """
    together = Window.partitionBy(*family)
    nearest = together.orderBy(F.expr("(low - rest) / (high - low)"), "high", *[c for c in ends.columns if c not in family])
    added = F.sum(F.expr("high - low")).over(nearest.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ends.withColumn("later", added - F.expr("(high - low) / 2") <= F.sum(F.expr("rest - low")).over(together))


def mix_documents(
    docs: DataFrame,
    domain: Column | None = None,
    share: float = SHARE,
    max_epochs: int = MAX_EPOCHS,
    weights: Mapping[str, Mapping[str, float]] | None = None,
    seed: int = 17,
) -> DataFrame:
    """The rows of the mixture: the columns of ``docs`` plus ``mix_domain``, ``mix_tokens`` and ``mix_epoch``."""
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        (domain_of_source() if domain is None else domain).alias("domain"),
        "lang",
        "source",
        F.expr(f"CAST(regexp_count(text, r'{WORD}') AS BIGINT)").alias("tokens"),
        F.expr("xxhash64(doc_id, text)").alias("id"),
    ).where("tokens > 0")
    narrow = checkpointed(sized.drop("row"))
    budgets = leaf_budgets(narrow.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), share, max_epochs, weights or WEIGHTS)
    key = [f"leaf_{c}" for c in LEVELS]
    leaves = budgets.where("given > 0").select(
        *[F.col(c).alias(k) for c, k in zip(LEVELS, key, strict=True)],
        F.expr("CAST(floor(given / tokens + 1e-9) AS INT)").alias("passes"),
        F.expr("given - tokens * floor(given / tokens + 1e-9)").alias("rest"),
    )
    place = F.expr(f"xxhash64({seed}, passes, id) & 9223372036854775807L")

    def in_leaf(frame: DataFrame, leaf: DataFrame) -> DataFrame:
        return frame.join(leaf, [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(LEVELS, key, strict=True)])

    placed = in_leaf(narrow, leaves).select(*key, "rest", "tokens", place.alias("place"))
    placed = placed.withColumn("range", F.expr(f"place div {2**63 // RANGES}"))
    sums = placed.groupBy(*key, "range").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    before = Window.partitionBy(*key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    reached = (
        sums.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .where("before < rest AND before + tokens >= rest")
        .select(*[F.col(k).alias(f"at_{k}") for k in key], F.col("range").alias("at_range"), "before")
    )
    same_leaf = [F.col(k).eqNullSafe(F.col(f"at_{k}")) for k in key]
    last = placed.join(reached, [*same_leaf, F.col("range") == F.col("at_range")])
    row = Window.partitionBy(*key).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        last.withColumn("total", F.col("before") + F.sum("tokens").over(row))
        .groupBy(*key, "rest")
        .agg(
            F.expr("min(place) FILTER (WHERE total >= rest)").alias("crossing"),
            F.expr("coalesce(max(total) FILTER (WHERE total < rest), min(before))").alias("low"),
            F.expr("min(total) FILTER (WHERE total >= rest)").alias("high"),
        )
    )
    cuts = settled_cuts(ends, key[:-1]).select(
        *[F.col(k).alias(f"at_{k}") for k in key], F.expr("IF(later, crossing, crossing - 1)").alias("cut")
    )
    plan = checkpointed(leaves.join(cuts, same_leaf, "left").select(*key, "passes", F.expr("coalesce(cut, -1L)").alias("cut")))
    copies = F.col("passes") + F.when(place <= F.col("cut"), 1).otherwise(0)
    chosen = in_leaf(sized, plan).withColumn("copies", copies).where("copies > 0")
    added = {"mix_domain": F.col("domain"), "mix_tokens": F.col("tokens"), "mix_epoch": F.explode(F.expr("sequence(1, copies)"))}
    mixed = chosen.select("row", *[value.alias(name) for name, value in added.items()])
    return mixed.select("row.*", *[name for name in added if name not in docs.columns])
