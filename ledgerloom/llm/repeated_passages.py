"""Passages that repeat across a corpus, removed by hashing.

Two kinds of passages are looked for. Texts are cut into sentences, and of equal
sentences the earliest in order of document and position stays; short ones are taken
together. Besides, each run of ``RUN`` words that an earlier place has goes, wherever it
begins and ends, so that all of a long passage is found inside other text.

Hashing the run at every word would give as many rows as the corpus has words. Each run
is therefore known by its smallest hash of ``MARK`` words, which many neighbouring runs
share. Equal runs have equal marks, so a mark that occurs once needs no row. Where all
places of a mark have the same runs, as inside copies, they are compared as one stretch.
Only where they differ, as at the ends of copies, is each run compared by itself.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import bit_table, may_hold
from ledgerloom.llm.words import Words, blank_separated, mixed, words_of

#: Shorter units repeat by chance.
MIN_WORDS = 8
#: So many words in a row are a passage wherever they stand.
RUN = 50
#: Longer marks are shared by fewer different runs, but change more often.
MARK = 16
_INSIDE = RUN - MARK + 1

_UNIT = re.compile(r"[^\n]+?(?:[.!?](?=\s)|(?=\n)|\Z)")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_UNITS = "doc_id long, text_key long, start int, length int, more int, high long, low long"


def _sentences(text: str) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and digest of each unit: a sentence of ``MIN_WORDS`` words, or shorter ones in a row that have as many."""
    start, held = 0, []
    for unit in _UNIT.finditer(text):
        words = unit[0].encode().translate(_LOWER).split()
        if not words:
            continue
        if not held or len(words) >= MIN_WORDS:
            start, held = unit.end() - len(unit[0].lstrip()), []
        held += words
        if len(held) >= MIN_WORDS:
            yield start, unit.end(), hashlib.blake2b(b" ".join(held), digest_size=16).digest()
            held = []


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, mark and first word of each run of ``RUN`` words."""
    hashes, at = words.runs(RUN)
    if not len(at):
        return hashes, hashes, at
    short, first = words.runs(MARK)
    least = np.zeros(len(words.hashes), np.uint64)
    least[first] = short
    size = 1
    while size < _INSIDE:  # least[i] is the smallest of the size hashes from i on
        step = min(size, _INSIDE - size)
        least[: len(least) - step] = np.minimum(least[: len(least) - step], least[step:])
        size += step
    return hashes, least[at], at


def _stretches(hashes: np.ndarray, marks: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last run of each stretch of runs that share a mark, its digest, and how many runs with the mark precede it.

    One place can mark no more than ``_INSIDE`` runs, so a stretch has no more.
    """
    new = np.ones(len(at), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (at[1:] != at[:-1] + 1)
    order = np.arange(len(at))
    since = order - np.maximum.accumulate(np.where(new, order, 0))
    head = np.flatnonzero(since % _INSIDE == 0)
    last = np.append(head[1:], len(at))[: len(head)] - 1
    # The first and last run have all words of a stretch.
    digest = np.stack([mixed(hashes[head] + (last - head).astype(np.uint64)), hashes[last]], 1)
    return head, last, digest, since[head]


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mark of each stretch, and a hash of its runs; stretches of the same repeated words count as different."""
    for batch in batches:
        for _, words in words_of(batch.column(0), blank_separated()):
            hashes, marks, at = _runs(words)
            head, _, digest, before = _stretches(hashes, marks, at)
            runs = mixed(digest[:, 0] + before.astype(np.uint64)) ^ digest[:, 1]
            yield pa.RecordBatch.from_arrays([pa.array(marks[head].view(np.int64)), pa.array(runs.view(np.int64))], ["mark", "runs"])


def _run_units(column: pa.Array, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Row, start, length of the first run, further length and digest of the stretches and single runs whose marks may be wanted."""
    for row, words in words_of(column, blank_separated()):
        hashes, marks, at = _runs(words)
        head, last, digest, _ = _stretches(hashes, marks, at)
        found, apart = may_hold(wanted, marks), may_hold(wanted, ~marks)
        whole, single = (found & ~apart)[head], np.flatnonzero(found & apart)
        first, last = np.concatenate([head[whole], single]), np.concatenate([last[whole], single])
        digest = np.concatenate([digest[whole], np.stack([hashes, marks], 1)[single]])
        characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        text = np.searchsorted(words.first, at[first], "right") - 1
        start, end, far = characters[words.starts[at[first]]], characters[words.ends[at[first] + RUN - 1]], characters[words.ends[at[last] + RUN - 1]]
        yield row + text, start - characters[words.bounds[text]], end - start, far - end, digest


def _units(wanted: Callable[[], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, start, end - start, digest) for row, text in enumerate(batch.column(2).to_pylist())
                     for start, end, digest in _sentences(text or "")]
            rows, starts, lengths, digests = zip(*found) if found else ((), (), (), ())
            sentences = rows, starts, lengths, np.zeros(len(rows)), np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
            for at, start, length, more, digest in (sentences, *_run_units(batch.column(2), wanted())):
                at, digest = pa.array(at, pa.int64()), digest.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), *[pa.array(np.asarray(n, np.int32)) for n in (start, length, more)],
                     pa.array(digest[:, 0]), pa.array(digest[:, 1])],
                    ["doc_id", "text_key", "start", "length", "more", "high", "low"])

    return units


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ordered spans without their overlaps; overlapping ones that the same document keeps become one."""
    for batch in batches:
        spans = batch.column(2)
        counts = pc.list_value_length(spans).to_numpy()
        row = np.repeat(np.arange(len(counts)), counts)
        start, length, kept_by = spans.flatten().flatten()
        start = start.to_numpy() + (row << 32)
        end = start + length.to_numpy()
        before = np.concatenate([[0], np.maximum.accumulate(end)])[:-1]
        more = np.flatnonzero(end > before)
        row, start, end, before, kept_by = row[more], start[more], end[more], before[more], kept_by.take(pa.array(more))
        source = kept_by.dictionary_encode("encode").indices.to_numpy()
        new = np.ones(len(more), bool)
        new[1:] = (start[1:] >= before[1:]) | (source[1:] != source[:-1])
        head = np.flatnonzero(new)
        start = np.maximum(start, before)[head]
        length = np.append(end[head[1:] - 1], end[-1:]) - start
        merged = pa.StructArray.from_arrays(
            [pa.array(start & 0xFFFFFFFF, pa.int32()), pa.array(length, pa.int32()), kept_by.take(pa.array(head))], ["start", "length", "first_doc_id"])
        ends = np.searchsorted(row[head], np.arange(len(counts) + 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), merged)], ["doc_id", "text_key", "removed"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that lose passages: ``doc_id, text_key, removed``.

    ``removed`` is an array of (start, length, first_doc_id) in order of the original
    text, counted in characters from 0, without overlaps; ``first_doc_id`` has the
    passage first. Passages are compared without regard to A-Z case and white space. Null
    and empty texts are left alone. Documents are in order of id, null first; rows that
    share an id and a text are one document. Other columns are ignored. An empty table
    gives an empty result.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("string").alias("text"))
    marks = source.select("text").mapInArrow(_marks, "mark long, runs long").groupBy("mark").agg(
        F.count("*").alias("times"), (F.min("runs") != F.max("runs")).alias("differ")).where("times > 1")
    # A mark whose places have different runs is in the table twice, the second time with all bits turned.
    wanted = docs.sparkSession.sparkContext.broadcast(bit_table(marks.select(F.explode(F.expr("if(differ, array(mark, ~mark), array(mark))")))))
    equal = Window.partitionBy("high", "low").orderBy("doc_id", "start", "text_key", "length")
    units = source.mapInArrow(_units(lambda: wanted.value), _UNITS).withColumn("first", F.first(F.struct("doc_id", "text_key", "start", "length")).over(equal))
    # A run that overlaps its own first place is part of that.
    own = F.struct("doc_id", "text_key").eqNullSafe(F.struct("first.doc_id", "first.text_key"))
    later = units.where(~own | (F.col("start") >= F.col("first.start") + F.col("first.length")))
    span = F.struct("start", (F.col("length") + F.col("more")).alias("length"), F.col("first.doc_id").alias("first_doc_id"))
    spans = later.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(span)).alias("removed"))
    return spans.mapInArrow(_joined, "doc_id long, text_key long, removed array<struct<start: int, length: int, first_doc_id: long>>")


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with their repeated passages cut out of the text; all rows and columns are kept."""
    gone = repeated_passages(docs, id_col, text_col).select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("removed").alias("__removed"))
    rows = docs.join(gone, F.col(id_col).cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__key")), "left")
    text, start = F.col(text_col), F.struct(F.lit("").alias("left"), F.lit(0).alias("at"))
    cut = F.aggregate("__removed", start, lambda done, gap: F.struct(
        F.concat(done["left"], F.substring(text, done["at"] + 1, gap["start"] - done["at"])).alias("left"), (gap["start"] + gap["length"]).alias("at")),
        lambda done: F.concat(done["left"], F.substring(text, done["at"] + 1, F.length(text))))
    return rows.withColumn(text_col, F.when(F.col("__removed").isNull(), text).otherwise(cut)).select(*docs.columns)
