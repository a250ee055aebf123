"""Mixing sources of text to target weights, by integer quotas of equal blocks of words.

Sources get blocks by the highest quotients of target over 1, 3, 5, ... (Sainte-Laguë), and each source's blocks are
dealt to its shards of about 4,096 documents in the same way. A shard puts its documents in a seeded order and takes its
quota from the front, after as many whole copies of the shard as the quota holds. So a rerun takes the same words, no
window grows with a source, and at most one document per shard is taken in part.

Null and empty texts have size 0 and are never taken. A null source is a source of its own. Repeated rows each count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.tables import staged, unused_name

BLOCK_WORDS = 64
SHARD_DOCUMENTS = 4096
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of runs of anything but space, tab, newline, vertical tab, form feed and carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to rows of (size, weight): the sum of all sizes shared by weight, but at most 3 times the own size.

    What a capped source leaves is shared again by weight among the others.
    """
    order = Window.orderBy(F.col("size") / F.col("weight"), "place")
    everything = Window.partitionBy()
    cap = MOST_REPEATS * F.col("size")
    left = F.sum("size").over(everything) - F.sum(cap).over(order) + cap
    weight = F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight")
    levels = sources.withColumn("level", left / weight).withColumn("free", F.col("level") * F.col("weight") <= cap)
    level = F.min_by(F.when(F.col("free"), F.col("level")), F.when(F.col("free"), F.col("size") / F.col("weight"))).over(everything)
    return levels.withColumn("target", F.least(cap.cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))).drop("level", "free")


def apportion(parties: DataFrame, group: list[str], votes: str, seats: str, name: str) -> DataFrame:
    """Add ``name``: how many of the group's ``seats`` each party gets by the highest quotients of votes over 1, 3, 5, ...

    Rounding the exact shares is right but for a few seats; only the quotients around these are compared. Ties go to
    the party with the smaller ``place``, which names it within its group.
    """
    own = Window.partitionBy(*group)
    total = F.sum(votes).over(own)
    near = parties.withColumn("_share", F.coalesce(F.try_divide(F.col(votes), total), F.lit(0.0)))
    near = near.withColumn("_near", F.floor(F.col("_share") * F.col(seats) + 0.5))
    near = near.withColumn("_missing", F.when(total > 0, F.col(seats).cast("long") - F.sum("_near").over(own)).otherwise(0))
    steps = F.when(F.col("_missing") == 0, 0).otherwise(F.ceil(F.abs("_missing") * F.col("_share")) + 1).cast("int")
    tries = near.withColumn("_step", F.explode(F.sequence(F.lit(0), steps)))
    # Seats to add have the next quotients, largest first; seats to give back the last ones, smallest first.
    add, drop = F.col("_missing") > 0, (F.col("_missing") < 0) & (F.col("_near") > F.col("_step"))
    odd = F.when(add, 2 * (F.col("_near") + F.col("_step")) + 1).otherwise(2 * (F.col("_near") - F.col("_step")) - 1)
    quotient = F.when((add & (F.col(votes) > 0)) | drop, F.col(votes) / odd * F.signum("_missing"))
    rank = F.row_number().over(own.orderBy(quotient.desc_nulls_last(), "place", "_step"))
    chosen = F.when(quotient.isNotNull() & (rank <= F.abs("_missing")), F.signum("_missing")).otherwise(0)
    rest = [F.first(c).alias(c) for c in parties.columns if c not in {*group, "place"}]
    won = F.first("_near") + F.sum("_chosen")
    return tries.withColumn("_chosen", chosen).groupBy(*group, "place").agg(*rest, won.cast("long").alias(name))


def mix_sources(docs: DataFrame, size: str, seed: int = 17, source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with ``source_size``, ``target`` and ``taken``, all in the unit of the column ``size``.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on in turn. Names that ``docs`` has already get
    underscores.
    """
    names = [unused_name(docs, x) for x in ("source_size", "target", "taken")]
    # Whole rows travel in one column, so that no name of theirs meets one used here.
    docs = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), F.col(doc_id).alias("doc_id"), F.col(size).alias("size"))
    docs = staged(docs, "sized")
    stats = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = capped_targets(stats.withColumn("place", place).withColumn("weight", (F.col("place") - 1) % 3 + 1))
    everything = Window.partitionBy()
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    # Small mixes get smaller blocks, so that every source has 50 at least.
    block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.coalesce(F.floor(smallest / 50), F.lit(1)))).cast("long")
    sources = sources.withColumn("block", block).withColumn("all", F.lit(1))
    sources = sources.withColumn("seats", F.round(F.sum("target").over(everything) / F.col("block")))
    sources = apportion(sources, ["all"], "target", "seats", "blocks")
    sources = staged(sources.withColumn("shards", F.ceil(F.col("documents") / SHARD_DOCUMENTS)), "sources")

    facts = sources.select(F.col("source").alias("_name"), F.col("place").alias("_place"), "shards", "block", "blocks", F.col("size").alias("_total"), F.col("target").alias("_target"))
    order = F.xxhash64("doc_id", F.lit(seed))
    placed = docs.join(facts, docs["source"].eqNullSafe(facts["_name"])).withColumn("_shard", F.pmod(order, F.col("shards")))
    shards = placed.groupBy("_place", F.col("_shard").alias("place")).agg(F.sum("size").alias("length"), F.first("block").alias("block"), F.first("blocks").alias("blocks"))
    shards = apportion(shards, ["_place"], "length", "blocks", "quota")
    quota = F.least(F.col("quota") * F.col("block"), MOST_REPEATS * F.col("length"))
    shards = shards.select("_place", F.col("place").alias("_shard"), F.col("length").alias("_length"), quota.alias("_quota"))

    queue = Window.partitionBy("_place", "_shard").orderBy(order, "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(queue), F.lit(0))
    whole = F.coalesce(F.expr("_quota div nullif(_length, 0)"), F.lit(0))
    part = F.least(F.greatest(F.col("_quota") - whole * F.col("_length") - before, F.lit(0)), F.col("size"))
    mixed = placed.drop("block", "blocks", "shards").join(shards, ["_place", "_shard"])
    taken = (whole * F.col("size") + part).cast("long")
    return mixed.select("doc.*", F.col("_total").alias(names[0]), F.col("_target").alias(names[1]), taken.alias(names[2]))
