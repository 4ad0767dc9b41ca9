"""Stretches of text that repeat themselves with a fixed period.

A run of period q is a maximal pair: the words from its start and those q words later
agree as far as the run goes, and differ before and after. Pairs are read off the tree
of common prefixes of a text's suffixes, from the longest prefixes down. Only suffixes
that share many words can belong to a run, so most texts need no tree at all.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import Words, as_written, words_of

#: A run has at least so many words and so many periods.
MIN_WORDS = 24
MIN_PERIODS = 3
#: A run's words and those one period later agree over at least so many words.
_SHARED = -(-MIN_WORDS * (MIN_PERIODS - 1) // MIN_PERIODS)

_RUNS = "array<struct<start: int, length: int, period: int>>"


def _repeating_texts(words: Words) -> np.ndarray:
    """The texts in which some ``_SHARED`` words in a row occur twice."""
    hashes, at = words.runs(_SHARED)
    text = np.searchsorted(words.first, at, "right") - 1
    keys = np.sort(hashes ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    if not (keys[1:] == keys[:-1]).any():
        return np.empty(0, np.int64)
    order = np.lexsort((hashes, text))
    again = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.unique(text[order][1:][again])


def _sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a text in order, and how many words each shares with the one before.

    Ranks of stretches of 1, 2, 4, ... words are kept, and common lengths are added up from them.
    """
    n = len(ids)
    ranks = [np.unique(ids, return_inverse=True)[1] + 1]
    while ranks[-1].max() < n and 1 << len(ranks) - 1 < n:
        rank, step = ranks[-1], 1 << len(ranks) - 1
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:]
        ranks.append(np.unique(rank * (n + 1) + after, return_inverse=True)[1] + 1)
    order = np.argsort(ranks[-1], kind="stable")
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        padded = np.append(ranks[level], 0)
        # A stretch that goes beyond the end of the text has a rank of its own.
        same = (a < n) & (b < n) & (padded[np.minimum(a, n)] == padded[np.minimum(b, n)])
        step = same.astype(np.int64) << level
        a, b = a + step, b + step
        shared[1:] += step
    return order, shared


def runs_of(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run in a text of word ids, in order.

    Each node of the tree has its suffixes in order of place. When two nodes join, the
    nearest neighbours from either side are maximal pairs if the words before them
    differ. Any longer distance would be a multiple of the period.
    """
    order, shared = _sorted_suffixes(ids)
    before = [None, *ids[:-1].tolist()]
    found: dict[tuple[int, int], int] = {}

    def joined(depth: int, some: list[int], more: list[int]) -> list[int]:
        if len(some) > len(more):
            some, more = more, some
        for place in some:
            at = bisect_left(more, place)
            for other in more[max(0, at - 1) : at + 1]:
                start, later = (place, other) if place < other else (other, place)
                period = later - start
                if (MIN_PERIODS - 1) * period <= depth >= MIN_WORDS - period and before[start] != before[later]:
                    span = start, later + depth
                    found[span] = min(period, found.get(span, period))
        if len(some) == 1:
            more.insert(bisect_left(more, some[0]), some[0])
        else:
            more += some
            more.sort()
        return more

    nodes: list[tuple[int, list[int]]] = []
    for place, depth in zip(order.tolist(), [*shared[1:].tolist(), 0]):
        own = [place]
        while nodes and nodes[-1][0] > depth:
            own = joined(*nodes.pop(), own)
        if nodes and nodes[-1][0] == depth:
            own = joined(*nodes.pop(), own)
        if depth >= _SHARED:
            nodes.append((depth, own))
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _kept(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats, with one space between them."""
    words = text.split()
    gone = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return b" ".join([word for word, times in zip(words, np.cumsum(gone).tolist()) if not times] if runs else words)


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = as_written()
    for batch in batches:
        column = batch.column(1)
        counts, runs = np.zeros(len(column), np.int32), [[] for _ in range(len(column))]
        for row, words in words_of(column, table):
            counts[row : row + len(words.first) - 1] = np.diff(words.first)
            for text in _repeating_texts(words).tolist():
                runs[row + text] = runs_of(words.hashes[words.first[text] : words.first[text + 1]])
        kept = [_kept(text.as_py() or b"", own) for text, own in zip(column.cast(pa.binary()), runs)]
        starts, lengths, periods = zip(*(run for own in runs for run in own)) if any(runs) else ((), (), ())
        spans = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (starts, lengths, periods)], ["start", "length", "period"])
        ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts), pa.ListArray.from_arrays(ends, spans), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_words, runs, collapsed``.

    ``runs`` has the start, length and period in words of each run, in order of start and
    period. ``collapsed`` is the text with one period left of each, its words joined by
    single spaces. Words stand between ASCII white space and are compared as written.
    Null, empty and blank texts have no words, no runs and an empty ``collapsed``.
    Repeated rows come back repeated; other columns are ignored. An empty table gives an
    empty result.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(_found, f"doc_id long, n_words int, runs {_RUNS}, collapsed string")
