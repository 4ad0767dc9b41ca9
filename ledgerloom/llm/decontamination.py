"""Finding benchmark passages in documents.

An item is cut into windows of ten consecutive words. A window lies in a document
only if all its shingles do, so it is enough to look it up by its rarest one.
Documents are first reduced to their stretches of words that benchmark shingles
cover; equal stretches are looked up once, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import bit_table, may_hold
from ledgerloom.llm.words import SHINGLE, alphanumeric, words_of
from ledgerloom.session import checkpointed

WINDOW = 10


def _joined_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = alphanumeric()
    for batch in batches:
        texts = []
        for _, words in words_of(batch.column(1), table):
            letters = table[words.data]
            for start, end in zip(words.first[:-1], words.first[1:]):
                texts.append(b" ".join(letters[a:b].tobytes() for a, b in zip(words.starts[start:end], words.ends[start:end])))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()).cast(pa.string())], ["item_id", "text"])


def _hashed_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, words in words_of(batch.column(0), alphanumeric()):
            yield pa.RecordBatch.from_arrays([pa.array(words.shingles()[0].view(np.int64))], ["shingle"])


def _shingles_of(words: str) -> F.Column:
    """Strings of up to five words, at each place of an array of words."""
    size = F.least(F.size(words), F.lit(SHINGLE))
    return F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.array_join(F.slice(words, i, size), " "))


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id, words``: each item's distinct windows; an item of fewer than ten words is one, an item of none has none."""
    words = items.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _joined_words, "item_id string, text string").where("text <> ''").select("item_id", F.split("text", " ").alias("words"))
    last = F.greatest(F.size("words") - WINDOW + 1, F.lit(1))
    return words.select("item_id", F.explode(F.transform(F.sequence(F.lit(1), last), lambda i: F.slice("words", i, WINDOW))).alias("words")).distinct()


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items``.

    ``n_hit`` counts the words inside any occurrence of a window, ``items`` has
    the ids of the items with occurring windows as strings, in order. Null and
    empty texts have no words and no hits. Items without an id hit, but aren't
    listed. Repeated rows and ids come back as often as they are in ``docs``;
    other columns are ignored. An empty table on either side gives no hits.
    """
    spark = docs.sparkSession
    windows = checkpointed(benchmark_windows(items, item_id_col, item_text_col))
    sizes = sorted(r[0] for r in windows.select(F.size("words")).distinct().collect())  # ten values at most
    short, shortest = [n for n in sizes if n < SHINGLE], min(sizes, default=WINDOW)
    texts = windows.select(F.array_join("words", " ").alias("text"))
    known = spark.sparkContext.broadcast(bit_table(texts.mapInArrow(_hashed_shingles, "shingle long")))

    def covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = alphanumeric()
        for batch in batches:
            counts, stretches = [], []
            for _, words in words_of(batch.column(1), table):
                n = np.diff(words.first)
                counts.append(n)
                found: list[list[str]] = [[] for _ in n]
                steps = np.zeros(len(words.hashes) + 1, np.int64)
                for size in [*short, SHINGLE]:
                    hashes, starts = words.runs(size)
                    starts = starts[may_hold(known.value, hashes)]
                    np.add.at(steps, starts, 1)
                    np.add.at(steps, starts + size, -1)
                inside = np.cumsum(steps[:-1]) > 0
                edge = np.zeros(len(inside) + 1, bool)
                edge[words.first] = True
                before, after = np.concatenate([[False], inside[:-1]]), np.concatenate([inside[1:], [False]])
                begins = np.flatnonzero(inside & (~before | edge[:-1]))
                ends = np.flatnonzero(inside & (~after | edge[1:]))+ 1
                letters = table[words.data]
                for a, b in zip(begins, ends):
                    if b - a >= shortest:
                        text = b" ".join(letters[x:y].tobytes() for x, y in zip(words.starts[a:b], words.ends[a:b]))
                        found[np.searchsorted(words.first, a, "right") - 1].append(text.decode())
                stretches += found
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(stretches, pa.list_(pa.string()))],
                ["doc_id", "n_words", "stretches"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    scanned = checkpointed(source.mapInArrow(covered, f"doc_id {id_type}, n_words long, stretches array<string>")
                   .withColumn("row", F.monotonically_increasing_id()))
    met = scanned.select("row", F.explode("stretches").alias("stretch"))
    stretches = checkpointed(met.groupBy("stretch").agg(F.count("*").alias("times")).withColumn("words", F.split("stretch", " ")))

    places = stretches.select("stretch", "times", "words", F.posexplode(_shingles_of("words")).alias("place", "shingle"))
    # Windows of fewer than five words are their own shingle.
    for n in short:
        each = F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda i, n=n: F.array_join(F.slice("words", i, n), " "))
        places = places.union(stretches.where(F.size("words") > n).select("stretch", "times", "words", F.posexplode(each)))
    common = places.groupBy("shingle").agg(F.sum("times").alias("times"))
    numbered = windows.withColumn("window", F.monotonically_increasing_id())
    tokens = numbered.select("window", F.posexplode(_shingles_of("words")).alias("offset", "shingle"))
    rarest = tokens.join(common, "shingle").groupBy("window").agg(F.min(F.struct("times", "shingle", "offset")).alias("token"))
    probes = numbered.join(rarest, "window").select(
        "item_id", F.col("words").alias("window_words"), F.col("token.shingle").alias("shingle"), F.col("token.offset").alias("offset"))

    start, size = F.col("place") - F.col("offset"), F.size("window_words")
    fits = (start >= 0) & (start + size <= F.size("words"))
    same = F.when(fits, F.slice("words", F.greatest(start, F.lit(0)) + 1, size) == F.col("window_words"))
    hits = places.join(probes, "shingle").where(same).select("stretch", "item_id", F.sequence(start, start + size - 1).alias("hit"))
    hits = hits.groupBy("stretch").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("hit")))).cast("long").alias("n_hit"), F.collect_set("item_id").alias("items"))
    by_row = met.join(hits, "stretch").groupBy("row").agg(
        F.sum("n_hit").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return scanned.join(by_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
