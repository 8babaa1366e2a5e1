"""Mixing sources to target weights by hierarchical token budgets.

Weights form a tree, here domain, language, source: each node shares its
budget among its children by weight.  A leaf can give its tokens at most
``max_epochs`` times.  What a leaf cannot give goes to its siblings first,
by their weights, and only what a whole branch lacks goes to the branch's
own siblings.  Each leaf then takes whole epochs and, of one more, the
documents up to its budget in an order that the seed and the epoch fix.

A NULL in a level is a branch of its own, labelled ``(none)``; a text
without words has no tokens and comes with the prefix around it.  Equal
rows are separate documents.  Branches without a weight get the default; an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import documents, words

LEVELS = ("domain", "lang", "source")
#: Shares between siblings by path; a path that isn't named weighs 1.
WEIGHTS = {("reference",): 3.0, ("web",): 2.0, ("reference", "en"): 3.0, ("web", "en"): 3.0}
REFERENCE_SOURCES = ("src1", "src2", "src3", "src4", "src5")
MAX_EPOCHS = 2
SEED = 17
#: Budgets of so many leaves go to every task; more meet their documents in shuffle joins.
BROADCAST_LEAVES = 50_000
#: The order within a leaf is cut into this many ranges; only the range in
#: which the budget ends is sorted.
RANGES = 4096

Path = tuple[str, ...]


def share_budget(total: float, supply: Mapping[Path, float], weights: Mapping[Path, float]) -> dict[Path, float]:
    """Tokens for each leaf.  ``supply`` is what each leaf can give."""
    if len(supply) == 1 and () in supply:
        return {(): min(total, supply[()])}
    branches: dict[str, dict[Path, float]] = {}
    for path, most in supply.items():
        branches.setdefault(path[0], {})[path[1:]] = most
    limit = {name: sum(leaves.values()) for name, leaves in branches.items()}
    weight = {name: weights.get((name,), 1.0) for name in branches}
    budget, left = dict.fromkeys(branches, 0.0), min(total, sum(limit.values()))
    active = {name for name in branches if weight[name] > 0}
    while active:
        unit = left / sum(weight[name] for name in active)
        full = {name for name in active if limit[name] <= unit * weight[name]}
        for name in full or active:
            budget[name] = limit[name] if full else unit * weight[name]
            left -= budget[name]
        active = active - full if full else set()
    return {(name, *path): tokens for name, leaves in branches.items()
            for path, tokens in share_budget(
                budget[name], leaves, {p[1:]: w for p, w in weights.items() if p[:1] == (name,)}).items()}


def _place(epoch: Column, seed: int, columns: Sequence[str]) -> Column:
    """A document's place in its leaf's order for an epoch, uniform over 0 to 2**62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, *columns), 2)


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[Path, float] = WEIGHTS,
        total_tokens: int | None = None, max_epochs: int = MAX_EPOCHS, seed: int = SEED, epoch: str = "epoch") -> DataFrame:
    """The chosen documents with all their columns and ``epoch``, from 0; one
    row for each time that a document is taken.  A column that has the
    epoch's name is replaced.

    ``levels`` names the tree's levels and how a row gives them.
    ``total_tokens`` is by default what ``docs`` hold.  Budgets come from
    one row per leaf.  Where a leaf's budget ends is found by summing
    tokens over ranges of its order and then sorting one range of it."""
    key = ["doc_id"]
    names = [f"__level_{name}" for name in levels]
    rows = docs.withColumns({f"__level_{n}": F.coalesce(c.cast("string"), F.lit("(none)")) for n, c in levels.items()})
    counted = rows.select(*names, *key, F.size(words(F.col("text"))).cast("bigint").alias("__tokens"))
    supply = {tuple(r[n] for n in names): r["t"] for r in counted.groupBy(*names).agg(F.sum("__tokens").alias("t")).collect()}
    total = sum(supply.values()) if total_tokens is None else total_tokens
    budgets = share_budget(total, {leaf: t * max_epochs for leaf, t in supply.items()}, weights) if supply else {}
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(*leaf, int(tokens // max(supply[leaf], 1)), float(tokens % max(supply[leaf], 1))) for leaf, tokens in budgets.items()],
        ", ".join(f"{n} string" for n in names) + ", __epochs int, __rest double")

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if len(budgets) <= BROADCAST_LEAVES else df

    width = 2**62 // RANGES
    placed = (counted.join(small(plan), names).where("__rest > 0")
              .withColumn("__place", _place(F.col("__epochs"), seed, key))
              .withColumn("__range", (F.col("__place") / width).cast("int")))
    upto = Window.partitionBy(*names).orderBy("__range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (placed.groupBy(*names, "__range", "__rest").agg(F.sum("__tokens").alias("t"))
              .withColumn("__before", F.sum("t").over(upto) - F.col("t"))
              .where("__before <= __rest and __before + t > __rest").select(*names, "__range", "__before"))
    in_range = Window.partitionBy(*names).orderBy("__place").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (placed.join(small(ranges), [*names, "__range"])
            .withColumn("__sum", F.col("__before") + F.sum("__tokens").over(in_range))
            .where("__sum > __rest").groupBy(*names).agg(F.min("__place").alias("__cut")))
    plan = plan.join(cuts, names, "left")

    taken = F.col("__epochs") + F.when(
        (F.col("__rest") > 0) & (_place(F.col("__epochs"), seed, key) < F.coalesce("__cut", F.lit(2**62))), 1).otherwise(0)
    return (rows.join(small(plan), names).withColumn("__taken", taken).where("__taken > 0")
            .withColumn(epoch, F.explode(F.sequence(F.lit(0), F.col("__taken") - 1)))
            .drop(*names, "__epochs", "__rest", "__cut", "__taken"))


def document_levels() -> dict[str, Column]:
    """Domain, language and source of a document."""
    domain = F.when(F.col("source").isin(*REFERENCE_SOURCES), "reference").otherwise("web")
    return dict(zip(LEVELS, (domain, F.col("lang"), F.col("source")), strict=True))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix: which documents are taken, in which epoch, and
    their tokens (words)."""
    chosen = mix(documents(spark, data_dir), document_levels())
    return chosen.select("doc_id", document_levels()["domain"].alias("domain"), "lang", "source", "epoch",
                         F.size(words(F.col("text"))).cast("bigint").alias("tokens"))
