"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt in blocks of equally many words. Each source gets a whole number of blocks by
highest quotients of its target, and so does each shard of a source by the shard's size. Within
a shard, documents stand in seeded random order and the blocks to take are spread evenly from a
seeded start, so a document's share follows from its place alone and no block becomes a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataudit.llm.columns import numbered
from strataudit.session import materialize

#: A shard holds one cell of a source or more, so this many tasks can share the largest source.
CELLS = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Add `target` to a table of `source` and `source_size` with one row per source.

    Sources in code-point order, null last, take the weights in turn and share the total size
    by them; a target stops at `most` times its source's size and the others share the excess.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    weighted = sizes.withColumn("weight", weight)
    # Sources fill up in the order of size per weight; beyond the last full one all share one level.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.lit(float(most)) * F.col("source_size")
    level = ((F.sum("source_size").over(everywhere) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    levels = weighted.withColumn("level", level)
    levels = levels.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= full, F.col("level"))).over(everywhere))
    share = F.coalesce(F.col("level") * F.col("weight"), full)
    return levels.withColumn("target", F.least(share, full).cast("double")).drop("weight", "level")


def highest_quotients(parties: DataFrame, votes: str, seats: str, name: str, within: list[str]) -> DataFrame:
    """Add `won`: how many of the `seats` of its group each party wins by Sainte-Laguë.

    The seats go to the highest quotients votes / 1, 3, 5, ... Seats that every divisor near the
    final one grants are counted at once; only about two quotients per party are ranked.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    total, slack = F.sum(votes).over(group), F.count(F.lit(1)).over(group) / 2
    part = F.when(total > 0, F.col(votes) / total).otherwise(0.0)
    sure = F.greatest(F.lit(0), F.floor(part * (F.col(seats) - slack) + 0.5) - 1)
    most = F.when(F.col(votes) > 0, F.floor(part * (F.col(seats) + slack) + 0.5) + 1).otherwise(0)
    known = parties.withColumn("sure", sure.cast("long")).withColumn("most", most.cast("long"))
    known = known.withColumn("open", F.col(seats) - F.sum("sure").over(group))
    rounds = F.when(F.col("most") > F.col("sure"), F.sequence("sure", F.col("most") - 1))
    ranked = known.withColumn("round", F.explode_outer(rounds)).withColumn(
        "rank", F.row_number().over(group.orderBy((F.col(votes) / (2 * F.col("round") + 1)).desc_nulls_last(), F.col(name).asc_nulls_last(), "round")))
    wins = F.sum(F.when(F.col("round").isNotNull() & (F.col("rank") <= F.col("open")), 1).otherwise(0))
    return (ranked.groupBy(*parties.columns, "sure").agg(wins.alias("extra"))
            .withColumn("won", F.col("sure") + F.col("extra")).drop("sure", "extra"))


def _taken_before(place: Column, block: int) -> Column:
    """Words that the mix takes from the first `place` words of a shard."""
    at, blocks = F.floor(place / block), F.col("blocks")
    chosen = lambda i: F.floor((i * F.col("once_more") + F.col("start")) / blocks)
    inside = (place % block) * (chosen(at + 1) - chosen(at))
    return F.col("rounds") * place + block * chosen(at) + inside


def mixed(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
          weights: tuple[int, ...] = (1, 2, 3), most: int = 3, block: int = 32,
          shard_words: int = 2_000_000, seed: int = 17) -> DataFrame:
    """Add `size`, `source_size`, `target` and `taken` to every document.

    `taken` is how many of its words the mix uses, repeats counted, at most `most` times its
    size. Null and empty texts have size 0 and are never taken; a null source is a source of its
    own; repeated rows are documents of their own. Existing columns of these names are replaced.
    The result depends on the data and `seed` only.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    names = docs.columns
    docs, (id, text, source) = numbered(docs, id, text, source)
    words = F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), F.col(f"`{id}`"))
    sized = docs.withColumn("size", words).withColumn("_draw", draw).withColumn("_cell", F.pmod("_draw", F.lit(CELLS)))
    cells = materialize(sized.groupBy(F.col(f"`{source}`").alias("source"), F.col("_cell").alias("cell"))
                        .agg(F.sum("size").alias("cell_size")), "mix-cells")

    targets = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")), weights, most)
    seats = targets.withColumn("seats", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block).cast("long"))
    quotas = highest_quotients(seats, "target", "seats", "source", []).drop("seats")
    shards = F.greatest(F.lit(1), F.least(F.lit(CELLS), F.ceil(F.col("source_size") / shard_words))).cast("long")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    quotas = materialize(quotas.withColumn("shards", shards).withColumn("number", number), "mix-sources")

    same = cells["source"].eqNullSafe(quotas["source"])
    placed = cells.join(quotas, same).drop(quotas["source"]).withColumn("shard", F.col("cell") % F.col("shards"))
    shards = placed.groupBy("source", "number", "won", "shard").agg(F.sum("cell_size").alias("shard_size"))
    shards = highest_quotients(shards.withColumnRenamed("won", "seats"), "shard_size", "seats", "shard", ["source"])
    blocks = F.greatest(F.lit(1), F.ceil(F.col("shard_size") / block))
    plan = materialize(
        shards.withColumn("blocks", blocks).withColumn("won", F.least("won", most * F.col("blocks")))
        .select(F.col("number").alias("_number"), F.col("shard").alias("_shard"), "blocks",
                F.floor(F.col("won") / F.col("blocks")).alias("rounds"), (F.col("won") % F.col("blocks")).alias("once_more"),
                F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), "blocks").alias("start")), "mix-plan")

    # Documents meet their shard's plan and its other documents by the same columns, so texts travel once.
    sources = quotas.select(F.col("source").alias("_source"), F.col("number").alias("_number"), "source_size", "target", "shards")
    known = sized.join(sources, sized[f"`{source}`"].eqNullSafe(sources["_source"])).withColumn("_shard", F.col("_cell") % F.col("shards"))
    dealt = known.join(plan, ["_number", "_shard"])
    order = Window.partitionBy("_number", "_shard").orderBy("_draw", f"`{id}`", "size")
    upto = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    taken = _taken_before(F.col("_upto"), block) - _taken_before(F.col("_upto") - F.col("size"), block)
    return dealt.withColumn("_upto", upto).withColumn("taken", taken.cast("long")).select(
        *[F.col(f"`{c}`").alias(name) for c, name in zip(docs.columns, names)], "size", "source_size", "target", "taken")
