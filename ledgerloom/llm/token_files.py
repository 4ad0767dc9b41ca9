"""Token ids in compact files, in document order.

Ids are packed into 64-bit words. The top four bits of a word, its selector, say how
many ids it holds; these have equal widths, so small ids pack more closely. A value too
wide for any selector stands in full behind the packed words. Every so many words the
number of values before them is noted, so that a document can be read out of a long
block. Numpy decodes all words of a block at once.

A stored corpus is a Parquet table of blocks: consecutive documents with their ids in
one packed stream.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.words import as_written, words_of

#: Values in a word, by selector; each has 60 // n bits. The last selector is for a value that stands elsewhere.
_COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], np.int64)
_ELSEWHERE = 14
_SELECTOR = {int(n): s for s, n in enumerate(_COUNTS[:_ELSEWHERE])}
_PAYLOAD = np.uint64((1 << 60) - 1)
#: Words between two notes of how many values came before.
_STRIDE = 256
#: A block has the ids of up to so many documents, and no more than so many ids but for its last document.
_BLOCK_TEXTS = 1000
_BLOCK_IDS = 1 << 16
_BLOCK_COLUMNS = "part int, start long, n_ids long, doc_ids array<long>, lengths array<long>, ids binary"
_BLOCK = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())])
#: Words whose ids a worker remembers at once.
_REMEMBERED = 1_000_000
_STOPS = ".,;:!?"
#: Lower-case Latin letters, which normalising leaves alone.
_LETTERS = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+").fullmatch
#: Texts that tell whether words can be encoded on their own.
_PROBES = ["Two words", " a\t\n1 B \r\n", "it 's It's 12 3rd e \u0301 E\u0301. \u00c9t\u00e9", "\u4e00 \u4e8c  !? x!? x?!.. 'll", "UPPER, lower. (x), a-b; c_d", "na\u00efve \u00e0\u00ad\u00ff\u00df gar\u00e7on, o\u00f9"]


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits of each value."""
    high = values >> np.uint64(32)
    low = np.frexp((values & np.uint64(0xFFFFFFFF)).astype(np.float64))[1]
    return np.where(high > 0, 32 + np.frexp(high.astype(np.float64))[1], low).astype(np.uint8) if high.any() else low.astype(np.uint8)


def pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit values in little-endian words: three counts, the packed words, the notes, the wide values.

    Each word takes as many of the next values as fit. The last one may have room left.
    """
    n = len(values)
    widths = _widths(values)
    takes = np.ones(n, np.uint8)
    most, padded = widths, np.concatenate([widths, np.zeros(60, np.uint8)])
    for size in range(2, 61):
        most = np.maximum(most, padded[size - 1 : size - 1 + n])
        fits = most <= 60 // size
        if not fits.any():
            break
        if size in _SELECTOR:
            takes = np.maximum(takes, fits * np.uint8(size))
    starts, at, steps = [], 0, takes.tolist()
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts, np.int64)
    taken = takes[first]
    words = np.zeros(len(first), np.uint64)
    room = np.concatenate([values, np.zeros(60, np.uint64)])
    for size in np.unique(taken).tolist():
        own = np.flatnonzero(taken == size)
        word = np.full(len(own), _SELECTOR[size] << 60, np.uint64)
        for k in range(size):
            word |= room[first[own] + k] << np.uint64(k * (60 // size))
        words[own] = word
    wide = np.flatnonzero(widths[first] > 60)
    words[wide] = (np.uint64(_ELSEWHERE) << np.uint64(60)) | np.arange(len(wide), dtype=np.uint64)
    parts = [np.array([n, len(words), len(wide)]), words, first[::_STRIDE], values[first[wide]]]
    return b"".join(part.astype("<u8").tobytes() for part in parts)


def unpack(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The values from ``start`` up to ``stop``, all by default; only words that hold some of them are decoded."""
    stream = np.frombuffer(data, "<u8")
    n, n_words, n_wide = stream[:3].astype(np.int64).tolist()
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.empty(0, np.uint64)
    notes = stream[3 + n_words : len(stream) - n_wide].astype(np.int64)
    low = int(np.searchsorted(notes, start, "right")) - 1
    high = int(np.searchsorted(notes, stop, "left"))
    words = stream[3 + low * _STRIDE : 3 + min(high * _STRIDE, n_words)]
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[selectors]
    first = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(first[-1], np.uint64)
    for selector in np.unique(selectors).tolist():
        own = np.flatnonzero(selectors == selector)
        size = int(_COUNTS[selector])
        mask = np.uint64((1 << 60 // size) - 1)
        for k in range(size):
            out[first[own] + k] = words[own] >> np.uint64(k * (60 // size)) & mask
        if selector == _ELSEWHERE:
            out[first[own]] = stream[len(stream) - n_wide :][out[first[own]].astype(np.int64)]
    return out[start - notes[low] : stop - notes[low]]


def _byte_table() -> dict[int, int]:
    """Byte-level vocabularies write a byte as the Latin-1 character of that number if it prints, else as one from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
    return {byte: 256 + place for place, byte in enumerate(hidden)}


_HIDDEN = _byte_table()


def _byte_letters(word: str) -> str:
    return word.encode().decode("latin-1").translate(_HIDDEN)


class Encoder:
    """Token ids of many texts at once, each text followed by an end id.

    Most vocabularies of whole words take no notice of white space and cut words where
    letters end. Then each word is encoded once and remembered, by way of its lower-case
    letters and the stops after them. Otherwise whole texts are encoded.
    """

    def __init__(self, path: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        self._forget()
        self.by_word = all(self._whole([text])[0].tolist() == self._by_word([text.encode()])[1].tolist()[:-1] for text in _PROBES)

    def _forget(self) -> None:
        self.parts: dict[str, bytes] = {"": b""}
        self.slots: dict[int, int] = {}
        # The ids of slot i lie in self.ids from self.first[i] to self.first[i + 1]; slot 0 is the end of a text.
        self.ids, self.first = array("I", [self.end_id]), array("q", [0, 1])

    def _whole(self, texts: list[str]) -> list[array]:
        return [array("I", found.ids) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: list[int], words: list[str]) -> np.ndarray:
        """Remember the ids of new words; returns their slots."""
        split = []
        for word in words:
            core = word.rstrip(_STOPS)
            split.append((core.lower() if core.isascii() else core, word[len(core) :]) if core[-1:].isalnum() else (word, ""))
        new = set(chain.from_iterable(split)).difference(self.parts)
        plain = [part for part in new if _LETTERS(part)]
        rest = list(new.difference(plain))
        pieces_of = self.tokenizer.model.tokenize
        self.parts.update((part, array("I", [piece.id for piece in pieces_of(part if part.isascii() else _byte_letters(part))]).tobytes()) for part in plain)
        self.parts.update((part, ids.tobytes()) for part, ids in zip(rest, self._whole(rest)))
        ids = [self.parts[core] + self.parts[stops] for core, stops in split]
        slots = np.arange(len(ids)) + len(self.first) - 1
        ends = len(self.ids) + np.cumsum([len(own) // 4 for own in ids], dtype=np.int64)
        self.first.frombytes(ends.tobytes())
        self.ids.frombytes(b"".join(ids))
        self.slots.update(zip(keys, slots.tolist()))
        return slots

    def _joined(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these slots in a row, and where each slot's end."""
        first = np.frombuffer(self.first, np.int64)
        size = first[slots + 1] - first[slots]
        ends = np.cumsum(size)
        return ends, np.frombuffer(self.ids, np.uint32)[np.repeat(first[slots] - ends + size, size) + np.arange(ends[-1])]

    def _by_word(self, texts: list[bytes] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lengths, ids = [], []
        for _, words in words_of(pa.array(texts), as_written()):
            if len(self.slots) > _REMEMBERED:
                self._forget()
            keys, at, word = np.unique(words.hashes, return_index=True, return_inverse=True)
            data, known, keys = words.data.tobytes(), self.slots.get, keys.tolist()
            slots = np.array([known(key, 0) for key in keys])
            new = np.flatnonzero(slots == 0)
            spans = zip(words.starts[at[new]].tolist(), words.ends[at[new]].tolist())
            slots[new] = self._learn([keys[i] for i in new.tolist()], [data[start:end].decode() for start, end in spans])
            slots = slots[word]
            slots = np.insert(slots, words.first[1:], 0)
            ends, found = self._joined(slots)
            ids.append(found)
            lengths.append(np.diff(ends[words.first[1:] + np.arange(len(words.first) - 1)], prepend=0))
        return np.concatenate(lengths), np.concatenate(ids)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each text has, and all of them."""
        if self.by_word:
            return self._by_word(texts)
        ids = [np.append(own, np.uint32(self.end_id)) for own in self._whole(texts.fill_null("").to_pylist())]
        return np.array([len(own) for own in ids]), np.concatenate(ids)


@lru_cache(1)
def _encoder(path: str, end_id: int) -> Encoder:
    """A worker keeps its encoder for its next tasks."""
    return Encoder(path, end_id)


def _blocks(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, start = _encoder(path, end_id), 0
        for batch in batches:
            row = 0
            while row < len(batch):
                some = batch.slice(row, _BLOCK_TEXTS)
                lengths, ids = encode(some.column(2))
                ends = np.cumsum(lengths)
                # A document ends a block if it crosses a multiple of the block's size.
                cuts = [0, *(np.flatnonzero(np.diff(ends // _BLOCK_IDS, append=-1)) + 1).tolist()]
                for low, high in zip(cuts[:-1], cuts[1:]):
                    own = ids[ends[low] - lengths[low] : ends[high - 1]]
                    columns = [some.column(0)[:1], [start], [len(own)], [some.column(1)[low:high]], [lengths[low:high]], [pack(own.astype(np.uint64))]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, _BLOCK.types)], schema=_BLOCK)
                    start += len(own)
                row += len(some)

    return blocks


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of each document to a new ``folder``, in ascending order of id, with ``end_id`` after each document.

    ``tokenizer_path`` names a file of the tokenizers library that every executor has.
    Null and empty texts have the end id alone. Documents without an id come first, and
    rows that share an id are in order of their texts' hashes. Other columns are ignored.
    An empty table gives a folder without blocks.
    """
    by = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = source.repartitionByRange(parts, *by).sortWithinPartitions(*by)
    ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(
        _blocks(tokenizer_path, end_id), _BLOCK_COLUMNS).write.parquet(folder)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, data in zip(*(batch.column(name) for name in ("start", "doc_ids", "lengths", "ids"))):
            ids = unpack(data.as_buffer()).astype("<u4")
            ends = np.cumsum(lengths.values.to_numpy())
            offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int64).tobytes())
            own = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(ids.tobytes())])
            starts = pa.array(start.as_py() + ends - lengths.values.to_numpy())
            yield pa.RecordBatch.from_arrays([doc_ids.values, starts, own.cast(pa.binary())], ["doc_id", "start", "ids"])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document: its place in the whole stream of ids, and its ids as little-endian 32-bit integers."""
    blocks = spark.read.parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition that was written.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(parts), "part").select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "lengths", "ids")
    return placed.mapInArrow(_documents, "doc_id long, start long, ids binary")


def default_tokenizer() -> str:
    """The vocabulary of lower-case words in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
