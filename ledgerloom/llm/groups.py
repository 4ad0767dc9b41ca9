"""Groups of linked items: exact links inside shared buckets, then connected components.

A candidate search gives rows (bucket, id); two items can only be linked if they
share a bucket. Comparing all pairs of a bucket grows with the square of its size, so
crowded buckets are settled first: their items are dealt into blocks of bounded size,
and each task compares two blocks in memory and returns only the links that join
something. In the other buckets, all items meet the first one, which closes most
groups of copies. The items that are still in different groups then meet each other;
that is at most half of ``CROWD`` pairs for each row.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpointed

#: Buckets of more items than this are compared in blocks.
CROWD = 100
#: Elements of the sets in a block, about.
_BLOCK_ELEMENTS = 1 << 19
#: Links that a task joins in memory at once.
_TASK_LINKS = 1 << 20


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) from each item to the smallest one that it reaches within as many links as a task holds at once."""
    held, rows = [], 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            rows += batch.num_rows
        if rows and (batch is None or rows >= _TASK_LINKS):
            ends = np.concatenate([x.column(c).to_numpy() for c in (0, 1) for x in held])
            ids, places = np.unique(ends, return_inverse=True)
            a, b = places[:rows], places[rows:]
            group = np.arange(len(ids))
            while np.any(group[a] != group[b]):
                least = np.minimum(group[a], group[b])
                np.minimum.at(group, group[a], least)
                np.minimum.at(group, group[b], least)
                while np.any(group[group] != group):
                    group = group[group]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[group])], ["a", "b"])
            held, rows = [], 0


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``group`` of every item in ``edges`` (a, b); the group is the smallest id reachable.

    Each task first reduces its own links to stars. As soon as one task can hold those
    that are left, it joins them. Until then, large-star and small-star steps alternate,
    at most until every item points straight at its group. An empty table gives an
    empty table.
    """
    now = checkpointed(edges.where("a <> b").select("a", "b").mapInArrow(_stars, "a long, b long").where("a <> b"))
    seen = _fingerprint(now)
    while seen[0] > _TASK_LINKS:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        linked = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = checkpointed(linked.union(least).distinct())
        before, seen = seen, _fingerprint(now)
        if seen == before:
            return checkpointed(now.union(now.select("b", "b")).distinct().toDF("id", "group"))
    return checkpointed(now.coalesce(1).mapInArrow(_stars, "id long, group long"))


def shared_buckets(members: DataFrame, order: str = "bucket") -> DataFrame:
    """The rows (bucket, id) of buckets with two items or more, with the buckets' sizes and smallest ids.

    Of buckets with the same items, only the one with the least ``order`` is kept. Other
    columns are kept, for the test ``possible`` of :func:`linked_groups`.
    """
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("crowd"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("items"), F.min(order).alias("order"))
    different = sizes.where("crowd > 1").groupBy("crowd", "first", "items").agg(F.min_by("bucket", F.struct("order", "bucket")).alias("bucket"))
    return checkpointed(members.join(different.drop("items"), "bucket"))


def _families(shared: DataFrame) -> DataFrame:
    """``id`` and ``family`` of the items in crowded buckets; buckets with a common item are one family."""
    crowded = shared.where(F.col("crowd") > CROWD)
    return components(crowded.select(F.col("id").alias("a"), F.col("first").alias("b"))).withColumnRenamed("group", "family")


def _block_links(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Links (a, b) that join all similar items of one block, or of two blocks with each other."""
        rows = rows.sort_values(["block", "id"])
        ids, block, sizes = rows["id"].to_numpy(), rows["block"].to_numpy(), rows["items"].map(len).to_numpy()
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        values, items = np.unique(np.concatenate(rows["items"].to_list()), return_inverse=True)
        marked, group, found = np.zeros(len(values), bool), np.arange(len(ids)), []
        within = rows["low"].iloc[0] == rows["high"].iloc[0]
        second = int(np.searchsorted(block, block[0], "right"))
        for a in range(second):
            start = a + 1 if within else second
            if start == len(ids):
                break
            own = items[bounds[a] : bounds[a + 1]]
            marked[own] = True
            both = np.add.reduceat(marked[items[bounds[start] :]], bounds[start:-1] - bounds[start], dtype=np.int64)
            marked[own] = False
            similar = start + np.flatnonzero(both * 100 >= (sizes[a] + sizes[start:] - both) * percent)
            joined, at = np.unique(group[similar], return_index=True)
            new = joined != group[a]
            found += [(ids[a], ids[b]) for b in similar[at[new]]]
            group[np.isin(group, joined[new])] = group[a]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return links


def _family_links(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all items of a family whose sets have 100 * intersection >= percent * union."""
    sizes = families.join(sets.select("id", F.size("items").alias("n")), "id")
    blocks = sizes.groupBy("family").agg(F.ceil(F.sum("n") / _BLOCK_ELEMENTS).alias("blocks"))
    dealt = families.join(blocks, "family").join(sets, "id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    meeting = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "items")
    return meeting.groupBy("family", "low", "high").applyInPandas(_block_links(percent), "a long, b long")


def _unsettled(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of buckets that still have items of several groups and families, with their present ``group``.

    ``groups`` has the families too if ``rows`` have none yet.
    """
    now = rows.drop("group").join(groups, "id", "left").withColumns({c: F.coalesce(c, "id") for c in ("group", "family")})
    several = now.groupBy("bucket").agg((F.min("group") != F.max("group")).alias("groups"), (F.min("family") != F.max("family")).alias("families"))
    several = several.where("groups and families")
    return checkpointed(now.join(several.select("bucket"), "bucket", "left_semi"))


def linked_groups(shared: DataFrame, confirm: Callable[[DataFrame], DataFrame], sets: DataFrame, percent: int,
                  possible: Column | None = None) -> DataFrame:
    """``id`` and ``group`` of every item that is linked to another one.

    ``shared`` comes from :func:`shared_buckets`, and ``sets`` has (id, items) with
    each item's distinct elements. Items are linked if their sets have 100 *
    intersection >= percent * union. ``confirm`` takes pairs (a, b) and returns
    those that are links. ``possible`` may rule out pairs of a bucket before that; it
    compares the columns of ``shared`` with the other item's, which have the prefix ``a_``.
    """
    families = _families(shared)
    groups = families.toDF("id", "group") if families.isEmpty() else components(_family_links(families, sets, percent))
    open_rows = _unsettled(shared.drop("crowd"), families.join(groups, "id", "left"))
    own = [c for c in open_rows.columns if c not in ("bucket", "first")]
    for last, meets in ((False, F.col("id") == F.col("first")), (True, F.lit(True))):
        others = open_rows.where(meets).select("bucket", *[F.col(c).alias(f"a_{c}") for c in own])
        pairs = open_rows.join(others, "bucket").where(
            (F.col("a_id") < F.col("id")) & (F.col("group") != F.col("a_group")) & (F.col("family") != F.col("a_family")))
        if possible is not None:
            pairs = pairs.where(possible)
        found = checkpointed(confirm(pairs.select(F.col("a_id").alias("a"), F.col("id").alias("b")).distinct()))
        if not found.isEmpty():
            groups = components(groups.toDF("a", "b").union(found.select("a", "b")))
            if not last:
                open_rows = _unsettled(open_rows, groups)
    return groups
