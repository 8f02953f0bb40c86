"""Mixing sources to target weights under a token budget, with DataFrame functions only.

Sources are leaves of a tree such as domain - language - source. The budget is handed down the tree by
weight. A node can't take more than its documents hold over the allowed epochs; what it leaves goes to its
siblings first, and only what all of them leave goes back to the level above. Each leaf then gives whole
epochs and a prefix of the next one, in an order that the seed and the epoch decide.

Only one row a leaf, and one for each of 4096 slices of a leaf's order, is ever gathered; documents are
read twice and meet a table of leaves. So a source may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loansentry.llm.tables import documents, row_digest, stored

SLICE_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def token_count(text: str) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    given = weights.get(level)
    if not given:
        return F.lit(1.0)
    pairs = [F.lit(x) for name, weight in given.items() for x in (name, float(weight))]
    return F.coalesce(F.element_at(F.create_map(*pairs), F.coalesce(F.col(level), F.lit(""))), F.lit(1.0))


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], share: float, max_epochs: int) -> DataFrame:
    """`leaves` (levels, tokens) with the budget of each leaf in tokens; those of weight 0 are left out.

    Among siblings the budget is b = sum(min(capacity, rate * weight)). In ascending order of capacity by
    weight, nodes are full up to some point, and the first that isn't tells the rate.
    """
    out = leaves.where("tokens > 0").withColumn("_room", F.col("tokens") * F.lit(float(max_epochs)))
    everything = Window.partitionBy(F.lit(0))
    out = out.withColumn("budget", F.sum("tokens").over(everything) * F.lit(float(share)))
    for k, level in enumerate(levels):
        parent, node = levels[:k], levels[: k + 1]
        children = out.withColumn("_weight", _weight(level, weights)).where("_weight > 0").groupBy(*node).agg(
            F.sum("_room").alias("_capacity"), F.first("_weight").alias("_weight"), F.first("budget").alias("_given")
        )
        siblings = Window.partitionBy(*parent) if parent else everything
        fill = siblings.orderBy(F.col("_capacity") / F.col("_weight"), level)
        before = fill.rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("_given") - F.coalesce(F.sum("_capacity").over(before), F.lit(0.0))
        rate = left / F.sum("_weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        children = children.withColumn("_rate", rate).withColumn(
            "_level", F.max(F.when(F.col("_capacity") > F.col("_rate") * F.col("_weight"), F.col("_rate"))).over(siblings)
        )
        amount = F.least(F.col("_capacity"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_capacity")))
        children = children.select(F.struct(*node).alias("_node"), amount.alias("_amount"))
        out = out.join(children, F.struct(*node).eqNullSafe(F.col("_node"))).withColumn("budget", F.col("_amount")).drop("_node", "_amount")
    return out.drop("_room")


def mixed_to_weights(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str, float]],
    share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """The chosen rows of `docs` (doc_id, text, ...), with `epoch` from 1 on and n_tokens added.

    levels: the tree's levels from the top, as name and column; a null makes a branch of its own.
    weights: for each level the weights of its nodes by name ("" for null), 1 if not given, 0 to leave one out.
    share: the budget as a share of all tokens. A document is taken `max_epochs` times at most. In its last
    epoch a leaf gives the documents whose running total stays within the budget, so it falls short of it by less
    than one document; repeated rows come and go together. Documents without words have no tokens: they are
    left out. Columns of `docs` named epoch or n_tokens are replaced.
    """
    names = [f"_level_{k}" for k in range(len(levels))]
    by_name = dict(zip(names, [weights.get(level, {}) for level in levels], strict=True))
    leaf = [column.cast("string").alias(name) for name, column in zip(names, levels.values(), strict=True)]
    rows = docs.drop("epoch", "n_tokens").select("*", *leaf, row_digest("doc_id", "text").alias("_digest"), token_count("text").alias("n_tokens"))
    narrow = stored(rows.select(*names, "_digest", "n_tokens").where("n_tokens > 0"), "tokens")

    plan = budgets(narrow.groupBy(*names).agg(F.sum("n_tokens").alias("tokens")), names, by_name, share, max_epochs)
    plan = plan.withColumn("_whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9)).select(
        F.struct(*names).alias("_leaf"), "_whole", (F.col("budget") - F.col("_whole") * F.col("tokens")).alias("_rest")
    )
    plan = stored(plan, "mix")
    place = F.xxhash64(F.lit(seed), F.col("_whole") + 1, F.col("_digest"))
    part = F.shiftright(F.col("_place"), 64 - SLICE_BITS)
    last = narrow.join(plan.where("_rest > 0"), F.struct(*names).eqNullSafe(F.col("_leaf"))).select("_leaf", "_rest", place.alias("_place"), "n_tokens")
    last = last.withColumn("_slice", part)
    slices = last.groupBy("_leaf", "_slice").agg(F.sum("n_tokens").alias("_tokens"), F.first("_rest").alias("_rest"))
    upto = Window.partitionBy("_leaf").orderBy("_slice")
    slices = slices.withColumn("_total", F.sum("_tokens").over(upto)).where("_total > _rest")
    edge = slices.groupBy("_leaf").agg(F.min("_slice").alias("_edge"), F.min(F.col("_total")).alias("_total"), F.min_by("_tokens", "_slice").alias("_tokens"))
    edge = edge.select(F.col("_leaf").alias("_edge_leaf"), "_edge", (F.col("_total") - F.col("_tokens")).alias("_before"))
    inside = last.join(edge, F.col("_leaf").eqNullSafe(F.col("_edge_leaf")) & (F.col("_slice") == F.col("_edge")))
    running = F.sum("n_tokens").over(Window.partitionBy("_leaf").orderBy("_place").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    inside = inside.withColumn("_total", F.col("_before") + running)
    # A document before the edge slice is in; within it, those up to the cut are.
    cuts = inside.groupBy("_leaf").agg(F.first("_edge").alias("_edge"), F.max(F.when(F.col("_total") <= F.col("_rest"), F.col("_place"))).alias("_cut"))
    cuts = cuts.withColumnRenamed("_leaf", "_cut_leaf")
    plan = stored(plan.join(cuts, F.col("_leaf").eqNullSafe(F.col("_cut_leaf")), "left").drop("_cut_leaf"), "mix")

    chosen = rows.where("n_tokens > 0").join(plan, F.struct(*names).eqNullSafe(F.col("_leaf"))).withColumn("_place", place)
    again = (F.col("_rest") > 0) & ((part < F.col("_edge")) | F.coalesce(F.col("_place") <= F.col("_cut"), F.lit(False)))
    chosen = chosen.withColumn("_epochs", F.col("_whole") + again.cast("long")).where("_epochs > 0")
    return chosen.withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_epochs")))).drop(
        *names, "_digest", "_leaf", "_whole", "_rest", "_edge", "_cut", "_place", "_epochs"
    )


# The main crawl and all other collections get half of the tokens each, English four tenths of either.
DOMAINS = {"src0": "crawl"}
WEIGHTS = {"lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def weighted_documents(docs: DataFrame) -> DataFrame:
    """`docs` mixed by domain, language and source to nine tenths of its tokens, no document more than twice."""
    source = F.coalesce(F.col("source"), F.lit(""))
    domain = F.coalesce(*[F.when(source == name, F.lit(kind)) for name, kind in DOMAINS.items()], F.lit("collections"))
    return mixed_to_weights(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, WEIGHTS, share=0.9)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the documents table: doc_id, lang, source, epoch, n_tokens."""
    return weighted_documents(documents(spark, tables_dir)).select("doc_id", "lang", "source", "epoch", "n_tokens")
