"""Removing lines that repeat an earlier line, word for word or nearly so.

A line is its set of word shingles. Shingles are ordered by rarity, and two lines
whose sets have a Jaccard similarity of at least t must share one among the first
n - ceil(t * n) + 1 of each (its prefix). Most lines share none with any other line.
A first scan finds that out from eight bytes for each shingle of a prefix, and only
the other lines are stored. Those that meet are held against bounds on length and
position, and then compared in full. The earliest line of each group of similar lines
stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.groups import linked_groups, shared_buckets
from ledgerloom.llm.near_duplicates import confirmed
from ledgerloom.llm.tables import CELLS, bit_table, cell_of, count_table, may_hold
from ledgerloom.llm.words import SHINGLE, blank_separated, mixed, words_of
from ledgerloom.session import checkpointed

_HALF = np.uint64(32)
_LOW_HALF = np.uint64((1 << 32) - 1)
_OTHER = np.uint64(0x9E3779B97F4A7C15)
#: A shingle's rank takes the highest bits of its item, and its hash the others.
_RANK_SHIFT, _RANK_BITS = np.uint64(52), np.uint64(12)


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Every line of the texts, with the row and the number of the line in its text."""
    split = pc.split_pattern(texts.fill_null(""), "\n")
    counts = pc.list_value_length(split).to_numpy()
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts), split.flatten()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CELLS, np.int64)
    for batch in batches:
        for _, words in words_of(batch.column(0), blank_separated()):
            total += np.bincount(cell_of(words.hashes), minlength=CELLS)
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])


def _ranks(counts: np.ndarray) -> np.ndarray:
    """Word counts on a scale of 12 bits that keeps their order; 0 and 1 stay."""
    return np.where(counts > 1, 2 + 64 * np.log2(np.maximum(counts, 1)), counts).astype(np.uint16)


@dataclass
class _LineSets:
    """The sets of consecutive lines that have words.

    Line ``at[i]`` has the ``n[i]`` different ``items`` from ``first[i]`` on, the rarest
    first. ``tokens`` are the places in ``items`` of those in a prefix that another line
    may have, and ``owner`` is the i of each.
    """

    at: np.ndarray
    first: np.ndarray
    n: np.ndarray
    items: np.ndarray
    tokens: np.ndarray
    owner: np.ndarray
    digests: np.ndarray

    def token_hashes(self) -> np.ndarray:
        return mixed(self.items[self.tokens])


def _line_sets(lines: pa.Array, ranks: np.ndarray, percent: int) -> Iterator[_LineSets]:
    for row, words in words_of(lines, blank_separated()):
        hashes, bounds = words.shingles(SHINGLE)
        if not len(hashes):
            continue
        own = np.diff(bounds)
        line = np.repeat(np.arange(len(own), dtype=np.uint16 if len(own) < 1 << 16 else np.int64), own)
        long = np.repeat(np.diff(words.first) >= SHINGLE, own)
        starts = (np.arange(len(hashes)) + np.repeat(words.first[:-1] - bounds[:-1], own))[long]
        # A shingle is as rare as its rarest word. Only equal lines share that of fewer than SHINGLE words: its rank is 0.
        each = ranks[cell_of(words.hashes)]
        rank = np.zeros(len(hashes), np.uint64)
        rank[long] = np.min([each[starts + k] for k in range(SHINGLE)], axis=0)
        items = (rank << _RANK_SHIFT) | (hashes >> _RANK_BITS)
        order = np.argsort(items)
        order = order[np.argsort(line[order], kind="stable")]
        items, line = items[order], line[order]
        new = np.ones(len(items), bool)
        new[1:] = (items[1:] != items[:-1]) | (line[1:] != line[:-1])
        items, line = items[new], line[new]
        first = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]]))
        n = np.diff(np.append(first, len(items)))
        owner = np.repeat(np.arange(len(n)), n)
        prefix = n - (n * percent + 99) // 100 + 1
        tokens = np.flatnonzero((np.arange(len(items)) - first[owner] < prefix[owner]) & (items >> _RANK_SHIFT > 1))
        digests = np.stack([np.add.reduceat(mixed(items), first), np.add.reduceat(mixed(items ^ _OTHER), first)], 1)
        yield _LineSets(row + line[first].astype(np.int64), first, n, items, tokens, owner[tokens], digests)


def _cells(hashes: np.ndarray) -> np.ndarray:
    """The upper halves of the hashes, as :func:`bit_table` takes them."""
    return (hashes & ~_LOW_HALF) | (hashes >> _HALF)


def _places(keys: pa.Array, rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """A hash for each line's place, from its document's key and its number there."""
    return mixed(keys.to_numpy().view(np.uint64)[rows] + numbers.astype(np.uint64) * _OTHER)


def _binary(digests: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(digests), [None, pa.py_buffer(digests.tobytes())]).cast(pa.binary())


def _lists(sizes: np.ndarray, flat: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(flat))


def repeated_lines(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines to remove: ``doc_id, text_key, line, first_doc_id``.

    ``line`` counts from 0, ``text_key`` is the text's xxhash64 and
    ``first_doc_id`` has the earliest line of the group. Lines are in order of
    document id (null first) and position. A line of fewer than five words repeats
    only lines of the same words. Lines without words, null and empty texts are left
    alone. Rows that share an id and a text are one
    document, so none of them loses a line to the other. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    source = source.withColumn("text_key", F.xxhash64("text")).withColumn("key", F.xxhash64("doc_id", "text_key"))
    ranks = spark.sparkContext.broadcast(_ranks(count_table(source.select("text").mapInArrow(_word_counts, "cell long, n long"))))

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Who has each shingle of a prefix, and where each whole set stands; of many holders, two are enough."""
        for batch in batches:
            rows, numbers, lines = _lines(batch.column(1))
            places = _places(batch.column(0), rows, numbers)
            found = [np.empty(0, np.uint64)]
            for sets in _line_sets(lines, ranks.value, percent):
                found.append((sets.token_hashes() & ~_LOW_HALF) | (sets.digests[sets.owner, 0] & _LOW_HALF))
                found.append((sets.digests[:, 1] & ~_LOW_HALF) | (places[sets.at] & _LOW_HALF))
            held = np.unique(np.concatenate(found))
            cell = held >> _HALF
            edge = np.ones(len(held), bool)
            edge[1:-1] = (cell[1:-1] != cell[:-2]) | (cell[1:-1] != cell[2:])
            held = held[edge]
            yield pa.RecordBatch.from_arrays(
                [pa.array((held >> _HALF).astype(np.uint32).view(np.int32)), pa.array(held.astype(np.uint32).view(np.int32))], ["cell", "holder"])

    held = source.select("key", "text").mapInArrow(holders, "cell int, holder int")
    several = held.repartition("cell").groupBy("cell").agg((F.min("holder") != F.max("holder")).alias("several")).where("several")
    wanted = spark.sparkContext.broadcast(bit_table(several.select(
        F.shiftleft(F.col("cell").cast("long"), 32).bitwiseOR(F.col("cell").bitwiseAND(63).cast("long")))))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lines that may have others like them; the first of equal ones in a task brings its shared shingles."""
        seen = set()
        for batch in batches:
            rows, numbers, lines = _lines(batch.column(1))
            places = _places(batch.column(3), rows, numbers)
            for sets in _line_sets(lines, ranks.value, percent):
                met = may_hold(wanted.value, _cells(sets.token_hashes()))
                tokens, owner = sets.tokens[met], sets.owner[met]
                meets = np.bincount(owner, minlength=len(sets.n))
                kept = np.flatnonzero((meets > 0) | may_hold(wanted.value, _cells(sets.digests[:, 1])))
                digests = _binary(sets.digests[kept])
                for i, digest in zip(kept, digests.to_pylist()):
                    if digest in seen:
                        meets[i] = 0
                    elif meets[i]:
                        seen.add(digest)
                tokens, owner = tokens[meets[owner] > 0], owner[meets[owner] > 0]
                at = sets.at[kept]
                row = pa.array(rows[at])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(2).take(row), pa.array(numbers[at], pa.int32()), pa.array(places[at].view(np.int64)),
                     pa.array(sets.n[kept], pa.int32()), digests, _lists(meets[kept], sets.items[tokens].view(np.int64)),
                     _lists(meets[kept], (tokens - sets.first[owner]).astype(np.int32))],
                    ["doc_id", "text_key", "line", "place", "n", "digest", "tokens", "places"])

    lines = checkpointed(source.mapInArrow(
        candidates, "doc_id long, text_key long, line int, place long, n int, digest binary, tokens array<long>, places array<int>"))
    place = F.struct("doc_id", "line", "text_key", "place")
    classes = checkpointed(lines.groupBy("digest").agg(
        F.min(place).alias("first"), F.count("*").alias("times"), F.first("n").alias("n"), F.max("tokens").alias("tokens"), F.max("places").alias("places"),
    ).withColumn("id", F.monotonically_increasing_id()))
    members = classes.select("id", "n", F.explode(F.arrays_zip("tokens", "places")).alias("t")).select(
        F.col("t.tokens").alias("bucket"), "id", "n", F.col("t.places").alias("place"))
    shared = shared_buckets(members, order="place")

    met = checkpointed(classes.join(shared.select("id").distinct(), "id", "left_semi").select("id", "digest", "first.place"))
    firsts = spark.sparkContext.broadcast(bit_table(met.select("place")))

    def sets_of_firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The whole sets of the lines that stand first among equal ones."""
        for batch in batches:
            rows, numbers, lines = _lines(batch.column(1))
            chosen = may_hold(firsts.value, _places(batch.column(0), rows, numbers))
            for sets in _line_sets(lines.filter(pa.array(chosen)), ranks.value, percent):
                yield pa.RecordBatch.from_arrays([_binary(sets.digests), _lists(sets.n, sets.items.view(np.int64))], ["digest", "items"])

    full = source.select("key", "text").mapInArrow(sets_of_firsts, "digest binary, items array<long>")
    full = checkpointed(full.groupBy("digest").agg(F.first("items").alias("items")).join(met, "digest").select("id", "items"))

    # Where two lines meet at their first common shingle, what is left of the shorter one bounds their overlap.
    overlap = F.least(F.col("n") - F.col("place"), F.col("a_n") - F.col("a_place"))
    groups = linked_groups(shared, lambda pairs: confirmed(pairs, full, percent), full, percent,
                           possible=overlap * (100 + percent) >= (F.col("n") + F.col("a_n")) * percent)

    grouped = classes.select("id", "digest", "first", "times").join(groups, "id", "left").where("times > 1 or group is not null")
    grouped = grouped.withColumn("group", F.coalesce("group", "id"))
    earliest = grouped.groupBy("group").agg(F.min("first").alias("first"))
    repeated = lines.select("doc_id", "text_key", "line", "place", "digest").join(
        grouped.select("digest", "group").join(earliest, "group"), "digest")
    return repeated.where(~place.eqNullSafe(F.col("first"))).select(
        "doc_id", "text_key", "line", F.col("first.doc_id").alias("first_doc_id"))


def removals(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`repeated_lines` by document: ``doc_id, text_key, removed``, an array of (line, first_doc_id) in order."""
    found = repeated_lines(docs, percent, id_col, text_col).distinct()
    return found.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("line", "first_doc_id"))).alias("removed"))


def without_repeated_lines(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with their repeated lines taken out of the text; all columns are kept.

    A document that loses every line with words goes. Others, null and empty
    texts included, stay as they are.
    """
    gone = removals(docs, percent, id_col, text_col).select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("removed.line").alias("__gone"))
    text = F.col(text_col)
    left = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains("__gone", i))
    joined = docs.join(gone, F.col(id_col).cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__key")), "left")
    kept_rows = joined.withColumn("__left", F.when(F.col("__gone").isNotNull(), left))
    kept_rows = kept_rows.where(F.col("__left").isNull() | F.exists("__left", lambda line: line.rlike(r"[^\x20\x09-\x0d]")))
    return kept_rows.withColumn(text_col, F.when(F.col("__left").isNull(), text).otherwise(F.array_join("__left", "\n"))).select(*docs.columns)
