"""Mixing sources to target weights.

Each source owes the mix a number of words. Its documents are dealt into blocks by
a hash of their ids; whole passes over the source come first, then blocks in a
random order until the target is met. A splitting tree deals the blocks to output
shards: at each node a random half goes left, so every shard's number of blocks by
source is a multivariate hypergeometric draw, and the quotas of all shards add up
exactly. All of it is DataFrame operations, and the same seed gives the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.keys import with_sequence_key
from ledgerloom.session import checkpointed


@dataclass(frozen=True)
class Mixture:
    """``weights`` go to the sources in code-point order, over and over; the mix has ``share`` times all words,
    and none of a source more than ``most`` times. ``blocks`` are dealt out by the sources' sizes to 2**``levels`` shards."""

    weights: tuple[float, ...] = (3, 1, 2)
    share: float = 1.5
    most: int = 2
    blocks: int = 1 << 15
    levels: int = 5
    seed: int = 7


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, how: Mixture = Mixture()) -> DataFrame:
    """``source, source_size, target`` from (source, source_size), one row per source; a null source comes last.

    What a source can't give is shared out by weight among the others until none is above its limit.
    """
    each = F.element_at(F.array(*map(F.lit, how.weights)), ((F.col("place") - 1) % len(how.weights) + 1).cast("int")).cast("double")
    rows = checkpointed(with_sequence_key(sizes, "place", ["source"]).withColumn("weight", each).drop("place"))
    limit, weight = F.col("source_size") * how.most, F.col("weight")
    total, rate, full = rows.agg(F.sum("source_size")).first()[0] or 0, 0.0, None
    while True:
        capped = weight * rate >= limit
        given, n, left = rows.agg(F.sum(F.when(capped, limit)), F.count_if(capped), F.sum(F.when(~capped, weight))).first()
        if n == full or not left:
            break
        full, rate = n, (how.share * total - (given or 0)) / left
    return rows.select("source", "source_size", F.least(limit.cast("double"), weight * rate).alias("target"))


def _random(how: Mixture, *parts: str | int) -> Column:
    return F.xxhash64(F.lit(how.seed), *[F.lit(p) if isinstance(p, int) else F.col(p) for p in parts])


def mixture(docs: DataFrame, how: Mixture = Mixture(), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id, text_key, source, size, source_size, target, taken, shards``.

    ``taken`` counts the words that the mix has of the document and ``shards`` names
    the output shard of each of its copies. The last copy may be cut, which happens
    to one document of a source, where the source meets its target. Null texts have no words; a null
    source is one of its own. Rows that are equal in id, text and source have equal
    results. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                       F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col).cast("string")).alias("size"))
    rows = checkpointed(rows.groupBy("doc_id", "text_key", "source", "size").agg(F.count("*").alias("times")))
    targets = source_targets(rows.groupBy("source").agg(F.sum(F.col("size") * F.col("times")).alias("source_size")), how)
    total = Window.partitionBy()
    targets = targets.withColumn("n_blocks", F.ceil(how.blocks * F.col("source_size") / F.greatest(F.sum("source_size").over(total), F.lit(1))) + 1)
    targets = targets.withColumn("passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int"))
    targets = checkpointed(targets.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))

    by_source = F.broadcast(targets) if targets.count() <= 100_000 else targets
    own = rows.withColumnRenamed("source", "__source").join(by_source, F.col("__source").eqNullSafe(F.col("source"))).drop("__source")
    own = own.withColumn("block", F.pmod(_random(how, "doc_id", "text_key"), F.col("n_blocks")))
    blocks = own.groupBy("source", "block", "rest", "passes").agg(F.sum(F.col("size") * F.col("times")).alias("words"))
    so_far = Window.partitionBy("source").orderBy(_random(how, "source", "block"), "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = checkpointed(blocks.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0))))
    owed = F.col("rest") - F.col("before")
    blocks = blocks.withColumn("owed", F.greatest(owed, F.lit(0.0))).withColumn("part", (owed > 0) & (owed < F.col("words")))

    units = blocks.withColumn("copies", F.col("passes") + (F.col("owed") > 0).cast("int")).where("copies > 0")
    units = units.select("source", "block", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"), F.lit(0).alias("shard"))
    for level in range(how.levels):
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(_random(how, level, "source", "block", "copy"), "source", "block", "copy"))
        units = units.withColumn("right", (place * 2 > F.count("*").over(node)).cast("int"))
        units = units.withColumn("shard", F.col("shard") * 2 + F.col("right")).drop("right")
    shards = units.groupBy("source", "block").agg(F.array_sort(F.collect_list(F.struct("copy", "shard"))).alias("units"))

    plan = blocks.select("source", "block", "words", "owed", "part").join(
        shards.withColumnsRenamed({"source": "s", "block": "b"}), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")), "left")
    plan = plan.drop("s", "b").withColumnsRenamed({"source": "s", "block": "b"})
    placed = own.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).drop("s", "b")
    # In the block in which a source meets its target, one document is cut where it does.
    words = F.col("size") * F.col("times")
    met = Window.partitionBy("source", "block").orderBy(_random(how, "text_key", "doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    parts = placed.where("part").withColumn("owed", F.col("owed") - F.sum(words).over(met) + words)
    rest = F.round(F.least(F.greatest(F.col("owed") / F.col("times"), F.lit(0.0)), F.col("size"))).cast("long")
    placed = placed.where("not part").withColumn("last", F.when(F.col("owed") > 0, F.col("size")).otherwise(F.lit(0)).cast("long"))
    placed = placed.unionByName(parts.withColumn("last", rest))
    copies = F.col("passes") + (F.col("last") > 0).cast("int")
    return placed.select(
        "doc_id", "text_key", "source", "size", "source_size", "target", (F.col("size") * F.col("passes") + F.col("last")).alias("taken"),
        F.when(copies > 0, F.slice(F.col("units.shard"), F.lit(1), copies)).otherwise(F.array().cast("array<int>")).alias("shards"),
        F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("__row")).drop("__row")


def _first_words(text: Column, n: Column) -> Column:
    """A text up to the end of its n-th word and the white space after it."""
    blank = "[\\x20\\x09-\\x0D]"
    words = F.split(text, f"(?<={blank})(?=[^\\x20\\x09-\\x0D])")
    return F.array_join(F.slice(words, F.lit(1), (n + F.rlike(text, F.lit(f"^{blank}")).cast("int")).cast("int")), "")


def mixed(docs: DataFrame, how: Mixture = Mixture(), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: a row for each copy of a document, with its ``shard`` and its ``place`` in a random order of the shard.

    Columns of ``docs`` with one of these names are left out. Documents without words
    aren't in the mix, and an empty table gives an empty one.
    """
    plan = mixture(docs, how, id_col, text_col, source_col).select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("source").alias("__source"),
        "shards", (F.col("taken") - F.col("size") * (F.size("shards") - 1)).alias("__last"), F.col("size").alias("__size")).distinct()
    same = (F.col(id_col).cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__key"))
            & F.col(source_col).cast("string").eqNullSafe(F.col("__source")))
    kept = [c for c in docs.columns if c not in ("shard", "place")]
    rows = docs.join(plan, same).select(*[docs[c] for c in kept], "__last", "__size", F.size("shards").alias("__copies"), F.posexplode("shards").alias("__copy", "__shard"))
    cut = (F.col("__copy") == F.col("__copies") - 1) & (F.col("__last") < F.col("__size"))
    text = F.when(cut, _first_words(F.col(text_col), F.col("__last"))).otherwise(F.col(text_col))
    return rows.select(*[text.alias(c) if c == text_col else F.col(c) for c in kept],
                       F.col("__shard").alias("shard"), _random(how, id_col, "__copy", "__shard").alias("place"))
