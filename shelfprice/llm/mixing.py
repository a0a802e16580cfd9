"""A training mixture with target weights over a tree of sources.

The tree's levels are columns, for instance domain, language and source.  A
budget of tokens is divided among the children of each node by weight, from the
root down.  No child gets more than its documents can give in the allowed number
of epochs; what it can't use goes to its siblings, again by weight, and leaves
the node only when all of them are full.  Each leaf then reads its documents in
a random order that depends on the seed and the epoch: whole epochs first, then
the beginning of one more until its budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sequence import sequence_within
from ..session import materialize
from .storage import Scratch, unused_name

ROWS_PER_SLICE = 20_000


def word_count(text: Column) -> Column:
    """Words between blanks; zero for NULL and blank text."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"\S++")), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float],
                 budget: int, max_epochs: int) -> DataFrame:
    """Add ``budget``, in tokens, to each leaf; ``tokens`` is what its documents hold.

    ``weights`` maps a path such as ``("prose", "en")`` to its weight among its
    siblings; paths that it doesn't name weigh 1.  A path of weight 0 is dropped
    with all below it, and counts neither as a sibling nor towards what its
    ancestors can give.
    """
    named = F.create_map(*[F.lit(x) for path, weight in weights.items() for x in ("\x1f".join(path), float(weight))]
                         ) if weights else None

    def weight(path: Sequence[str]) -> Column:
        return F.coalesce(named[F.concat_ws("\x1f", *path)], F.lit(1.0)) if weights else F.lit(1.0)

    for depth in range(1, len(levels) + 1):
        leaves = leaves.filter(weight(levels[:depth]) > 0)
    parent = leaves.select(F.lit(budget).cast("double").alias("budget")).limit(1)
    for depth in range(1, len(levels) + 1):
        path, above = list(levels[:depth]), list(levels[:depth - 1])
        nodes = (leaves.groupBy(*path).agg((F.sum("tokens") * max_epochs).cast("double").alias("most"))
                 .withColumn("weight", weight(path)).filter("most > 0"))
        nodes = nodes.join(parent, above) if above else nodes.crossJoin(parent)
        # Children fill up in the order of most / weight.  One is full if what the fuller ones left suffices.
        order = Window.partitionBy(*above).orderBy(F.col("most") / F.col("weight"), path[-1])
        before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        level = ((F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        nodes = nodes.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
        shared = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "level"))).over(
            Window.partitionBy(*above))["level"]
        parent = nodes.withColumn("budget", F.when(F.col("full"), F.col("most")).otherwise(shared * F.col("weight")))
        parent = parent.select(*path, "budget")
    return leaves.join(parent, list(levels)).withColumn("budget", F.round("budget").cast("long"))


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple[str, ...], float],
                budget: float, max_epochs: int = 1, seed: int = 0, text: str = "text",
                key: str = "doc_id") -> DataFrame:
    """The chosen rows of ``docs`` with ``mix``, a struct of what was decided.

    ``levels`` names the tree's levels, root first, and gives the column of each;
    NULL reads as ``unknown``.  ``budget`` is a share of all tokens.  ``mix``
    holds the levels, ``epoch`` from 0, ``tokens`` of the document, ``taken`` of
    them that the budget covers (less than all only for the last document of a
    leaf) and ``place``, by which a leaf's epoch is ordered.  A document read in
    several epochs has a row for each.  Repeated rows are separate documents that
    stand side by side, and the budget may end between them.  Documents without words are never chosen, and an empty
    table gives no rows.  If ``docs`` has a column ``mix``, the new one's name
    gets an underscore in front.
    """
    mix, last = unused_name(docs, "mix"), unused_name(docs, "leaf_plan")
    names = list(levels)
    node = [F.coalesce(column.cast("string"), F.lit("unknown")).alias(name) for name, column in levels.items()]
    words = word_count(F.col(text))

    def place(epoch: Column, *identity: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch.cast("long"), *identity)

    # Copies of a document are one row here, however many there are.
    slim = materialize(docs.select(*node, words.alias("tokens"), F.xxhash64(key, text).alias("identity"))
                       .filter("tokens > 0").groupBy(*names, "tokens", "identity")
                       .agg(F.count(F.lit(1)).alias("copies")))
    held = F.sum(F.col("tokens") * F.col("copies"))
    leaves = materialize(slim.groupBy(*names).agg(held.alias("tokens"), F.count(F.lit(1)).alias("rows")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(leaves, names, weights, round(budget * total), max_epochs)
    # Plans are written as tables, so that Spark knows their size when it chooses how to join them.
    scratch = Scratch(docs.sparkSession, "mixture")
    plan = scratch.save(plan.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens")))
                        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
                        .withColumn("slices", F.ceil(F.col("rows") / ROWS_PER_SLICE)).drop("tokens", "rows", "budget"))

    # Where the last epoch of each leaf ends: sums of slices of its order, then a running sum in one slice.
    placed = (slim.join(plan.filter("rest > 0"), names)
              .withColumn("place", place(F.col("epochs"), F.col("identity")))
              .withColumn("slice", F.floor((F.col("place") / 2.0**64 + 0.5) * F.col("slices"))))
    earlier = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (placed.groupBy(*names, "slice").agg(held.alias("inside"), F.first("rest").alias("rest"))
              .withColumn("before", F.coalesce(F.sum("inside").over(earlier), F.lit(0)))
              .filter("before < rest and before + inside >= rest").select(*names, "slice", "before"))
    running = (Window.partitionBy(*names).orderBy("place", "tokens")
               .rowsBetween(Window.unboundedPreceding, -1))
    room, tokens = F.col("rest") - F.col("before"), F.col("tokens")
    last_copy = F.least("copies", F.ceil(room / tokens))
    ends = (placed.join(slices.withColumnRenamed("before", "earlier"), [*names, "slice"])
            .withColumn("before", F.col("earlier") + F.coalesce(held.over(running), F.lit(0)))
            .filter("before < rest").groupBy(*names)
            .agg(F.max(F.struct("place", last_copy.alias("copy"), (room - (last_copy - 1) * tokens).alias("taken"),
                                (F.col("copies") > 1).alias("repeated"))).alias("end")))
    plan = scratch.save(plan.join(ends, names, "left").select(F.struct(*names, "epochs", "end").alias(last)))

    copy = unused_name(docs, "copy_no")
    epochs, end = F.col(last)["epochs"], F.col(last)["end"]
    here = place(epochs, F.col(mix)["identity"])

    def placed_rows(leaf_plans: DataFrame) -> DataFrame:
        rows = docs.withColumn(mix, F.struct(*node, words.alias("tokens"), F.xxhash64(key, text).alias("identity")))
        return rows.join(leaf_plans, [rows[mix][name] == leaf_plans[last][name] for name in names]).filter(
            F.col(mix)["tokens"] > 0)

    # Only where a leaf's budget ends within copies of one document do these need numbers.
    split = plan.filter(end["repeated"])
    chosen = placed_rows(plan).filter(~F.coalesce(end["repeated"] & (here == end["place"]), F.lit(False))).withColumn(
        copy, F.lit(1).cast("long"))
    if not split.isEmpty():
        leaf, row = unused_name(docs, "leaf"), unused_name(docs, "row_no")
        copies = placed_rows(split).filter(here == end["place"]).withColumns({
            leaf: F.xxhash64(*[F.col(mix)[name] for name in names]), row: F.monotonically_increasing_id()})
        chosen = chosen.unionByName(sequence_within(copies, [leaf], [F.col(row)], position_col=copy).drop(leaf, row))
    in_last = end.isNotNull() & ((here < end["place"]) | ((here == end["place"]) & (F.col(copy) <= end["copy"])))
    count = epochs + F.when(in_last, 1).otherwise(0)
    epoch = unused_name(docs, "epoch")
    chosen = chosen.filter(count > 0).withColumn(epoch, F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
    now = place(F.col(epoch), F.col(mix)["identity"])
    tokens = F.col(mix)["tokens"]
    at_end = (F.col(epoch) == epochs) & (now == end["place"]) & (F.col(copy) == end["copy"])
    taken = F.when(at_end, F.least(end["taken"], tokens)).otherwise(tokens)
    return chosen.withColumn(mix, F.struct(
        *[F.col(mix)[name].alias(name) for name in names], F.col(epoch).cast("int").alias("epoch"),
        tokens.alias("tokens"), taken.alias("taken"), now.alias("place"))).select(*docs.columns, mix)
