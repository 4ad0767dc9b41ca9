"""Near-duplicate documents by MinHash.

Each document's set of word shingles is reduced to the minima of many universal
hash functions. Runs of minima ("bands") that two documents share make them
candidates; the share of equal minima then sorts out the hopeless pairs, and the
full shingle sets decide. Documents with equal sets are one class throughout, so
thousands of copies cost one comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.groups import linked_groups, shared_buckets
from ledgerloom.llm.words import SHINGLE, blank_separated, words_of
from ledgerloom.session import checkpointed


@dataclass(frozen=True)
class MinHash:
    """With 32 bands of 4 minima, a pair at similarity 0.75 is missed once in 190,000 times."""

    bands: int = 32
    rows: int = 4
    percent: int = 75
    shingle: int = SHINGLE
    seed: int = 11

    @property
    def hashes(self) -> int:
        return self.bands * self.rows


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    table = blank_separated()
    for _, words in words_of(column, table):
        values, first = words.shingles(size)
        for start, end in zip(first[:-1], first[1:]):
            yield np.unique(values[start:end])


def _minima(items: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(items), 1024):
        part = factors[:, None] * items[None, at : at + 1024]
        part += offsets[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketches(docs: DataFrame, how: MinHash = MinHash(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (a digest of the whole set) and ``minima`` of each row."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(how.seed)
        factors = rng.integers(0, 1 << 63, how.hashes, np.uint64) * np.uint64(2) + np.uint64(1)
        offsets = rng.integers(0, 1 << 63, how.hashes, np.uint64)
        for batch in batches:
            n, keys, minima = [], [], []
            for items in _shingle_sets(batch.column(1), how.shingle):
                n.append(len(items))
                keys.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest() if len(items) else None)
                minima.append(_minima(items, factors, offsets))
            flat = pa.array(np.concatenate(minima) if minima else np.empty(0, np.int32))
            bounds = pa.array(np.arange(len(n) + 1, dtype=np.int32) * how.hashes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(bounds, flat)],
                ["doc_id", "n_shingles", "set_key", "minima"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, minima array<int>")


def _full_sets(docs: DataFrame, how: MinHash) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [items.view(np.int64) for items in _shingle_sets(batch.column(1), how.shingle)]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
            flat = pa.array(np.concatenate(sets) if sets else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(bounds), flat)], ["id", "items"])

    return docs.mapInArrow(collect, "id long, items array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose ``items`` have 100 * intersection >= percent * union.

    ``sets`` has (id, items) with distinct items.
    """
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("a_items"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("b_items"))
    both = F.size(F.array_intersect("a_items", "b_items"))
    union = F.size("a_items") + F.size("b_items") - both
    return pairs.join(left, "a").join(right, "b").where(both * 100 >= union * percent).select("a", "b")


def near_duplicates(docs: DataFrame, how: MinHash = MinHash(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id that links of at least ``how.percent``
    reach, and ``kept`` marks the document with that id. Null, empty and blank
    texts have no shingles and are linked with nothing. A row without an id is a
    group of its own: null ``component_id``, ``kept`` true. Repeated rows come
    back repeated; rows that share an id are linked by any of their texts.
    Other columns are ignored. An empty table gives an empty result.
    """
    rows = checkpointed(sketches(docs, how, id_col, text_col))
    classes = checkpointed(rows.where("doc_id is not null and n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("minima").alias("minima"), F.first("n_shingles").alias("n")))
    band = [F.xxhash64(F.lit(b), *[F.col("minima")[b * how.rows + r] for r in range(how.rows)]) for b in range(how.bands)]
    shared = shared_buckets(classes.select(F.explode(F.array(*band)).alias("bucket"), "id").distinct())

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = checkpointed(_full_sets(texts.join(shared.select("id").distinct(), "id", "left_semi"), how))
    signatures = classes.join(shared.select("id").distinct(), "id", "left_semi")

    # Five standard errors below the threshold: no link is lost to the estimate.
    share = how.percent / 100
    least = how.hashes * (share - 5 * (share * (1 - share) / how.hashes) ** 0.5)

    def confirm(pairs: DataFrame) -> DataFrame:
        left = signatures.select(F.col("id").alias("a"), F.col("minima").alias("a_minima"), F.col("n").alias("a_n"))
        right = signatures.select(F.col("id").alias("b"), F.col("minima").alias("b_minima"), F.col("n").alias("b_n"))
        equal = F.aggregate(F.zip_with("a_minima", "b_minima", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
        likely = pairs.join(left, "a").join(right, "b").where(
            (F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * how.percent) & (equal >= least))
        return confirmed(likely.select("a", "b").distinct(), sets, how.percent).distinct()

    groups = linked_groups(shared, confirm, sets, how.percent)
    named = classes.join(groups, "id", "left").select("set_key", F.coalesce("group", "id").alias("component_id"))
    out = rows.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", group.alias("component_id"), F.coalesce(group == F.col("doc_id"), F.lit(True)).alias("kept"))
