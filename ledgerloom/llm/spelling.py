"""Words of a corpus with the spellings that they are likely variants of.

The vocabulary is sorted once as it stands and once with its words reversed. Two words
that differ by one character agree in their first or their last half, so all of a word's
near words lie in one stretch of either list. A scan of that stretch keeps, for each
prefix, the three cells of the edit matrix that an edit of one can reach; the next word
goes on from the prefix that it shares with the last one, and once a prefix is two edits
away, all words that share it are skipped.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpointed

#: Words are runs of Latin letters.
LETTERS = "A-Za-z\\u00C0-\\u00FF"
MIN_LENGTH = 7
MIN_COUNT = 2
#: A word's form has at least so many times its occurrences.
MORE_COMMON = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` for the words of ``MIN_LENGTH`` letters that occur ``MIN_COUNT`` times; A-Z count as lower case."""
    word = F.explode(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"[{LETTERS}]{{{MIN_LENGTH},}}"), F.lit(0)))
    # lower() also changes accented capitals, so words with any go letter by letter.
    lowered = F.when(F.col("word").rlike("[\\u00C0-\\u00DE]"), F.translate("word", _UPPER, _LOWER)).otherwise(F.lower("word"))
    return docs.select(word.alias("word")).groupBy(lowered.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


def _steps() -> np.ndarray:
    """How a row of the edit matrix follows from the one above, by its three cells and which characters match.

    Cells are 0, 1 or 2 for more; a row is their number in base 3.
    """
    table = np.empty((27, 8), np.uint8)
    for row in range(27):
        left, middle, right = row // 9, row // 3 % 3, row % 3
        for equal in range(8):
            a = min(left + (not equal & 4), middle + 1)
            b = min(middle + (not equal & 2), right + 1, a + 1)
            c = min(right + (not equal & 1), b + 1)
            table[row, equal] = 9 * min(a, 2) + 3 * min(b, 2) + min(c, 2)
    return table


_STEPS = _steps()
_EQUAL_SO_FAR = 9 * 1 + 3 * 0 + 1
_TOO_FAR = 26


def _shared(codes: np.ndarray, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """How many characters from ``a`` and ``b`` on are equal, for many places at once."""
    length = np.zeros(len(a), np.int64)
    going = np.arange(len(a))
    while len(going):
        i, j = a[going] + length[going], b[going] + length[going]
        going = going[(i < a_end[going]) & (j < b_end[going])]
        i, j = a[going] + length[going], b[going] + length[going]
        going = going[codes[i] == codes[j]]
        length[going] += 1
    return length


def near_pairs(words: list[str], reverse: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of words that are one edit apart, each pair in both orders.

    ``words`` are sorted and distinct. A pair belongs to the list of words as they stand
    if half of the shorter one, rounded up, begins both. Others belong to the list of
    reversed words, for which ``reverse`` is set. Pairs of the other list are left out.
    """
    n = len(words)
    size = np.array([len(word) for word in words], np.int64)
    # Two zeros around each word match no character.
    codes = np.frombuffer(("\0\0" + "\0\0".join(words) + "\0\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    start = np.concatenate([[0], np.cumsum(size[:-1] + 2)]) + 2
    shared = np.zeros(n + 1, np.int64)  # with the word before
    shared[1:n] = _shared(codes, start[:-1], start[:-1] + size[:-1], start[1:], start[1:] + size[1:])
    shared[0] = shared[n] = -1
    lower = [n] * (n + 1)  # the next word that shares less with the one before it
    depths, stack = shared.tolist(), []
    for place, depth in enumerate(depths):
        while stack and depths[stack[-1]] > depth:
            lower[stack.pop()] = place
        stack.append(place)
    lower = np.array(lower, np.int64)

    least = size // 2  # both words share so much, so the scan begins there
    word, depth = np.arange(n), least.copy()
    at = np.zeros(n, np.int64)
    for length in np.unique(least).tolist():
        heads = np.flatnonzero(shared[:n] < length)
        own = np.flatnonzero(least == length)
        at[own] = heads[np.searchsorted(heads, own, "right") - 1]
    rows = np.zeros(int((size + 3).sum()), np.uint8)  # the row after each prefix of the word that is being looked at
    base = np.concatenate([[0], np.cumsum(size[:-1] + 3)])
    rows[base + depth] = _EQUAL_SO_FAR
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(word):
        row = rows[base[word] + depth]
        ended = depth == size[at]
        if ended.any():
            gap = size[word[ended]] - depth[ended]  # the last cell's place in the row
            cells = np.stack([row[ended] // 9, row[ended] // 3 % 3, row[ended] % 3])
            near = (np.abs(gap) <= 1) & (cells[np.clip(gap + 1, 0, 2), np.arange(len(gap))] == 1)
            found.append((word[ended][near], at[ended][near]))
        own = start[word] + depth
        character = codes[start[at] + depth]
        equal = 4 * (codes[own - 1] == character) + 2 * (codes[own] == character) + (codes[np.minimum(own + 1, len(codes) - 1)] == character)
        row = _STEPS[row, equal]
        on = ~ended & (row != _TOO_FAR)
        rows[base[word[on]] + depth[on] + 1] = row[on]
        # Others go to the next word that shares no prefix which is too far.
        off = np.flatnonzero(~on)
        after = at[off] + 1
        far = np.flatnonzero(shared[after] > depth[off])
        while len(far):
            after[far] = lower[after[far]]
            far = far[shared[after[far]] > depth[off][far]]
        at[off] = after
        depth = depth + on
        depth[off] = shared[after]
        left = on | (depth >= least[word])
        word, at, depth = word[left], at[left], depth[left]
    a, b = (np.concatenate([pair[side] for pair in found]) if found else np.empty(0, np.int64) for side in (0, 1))
    a_end, b_end = start[a] + size[a], start[b] + size[b]
    if reverse:
        top = len(codes)
        common = _shared(codes[::-1], top - a_end, top - start[a], top - b_end, top - start[b])
    else:
        common = _shared(codes, start[a], a_end, start[b], b_end)
    own = (common >= (np.minimum(size[a], size[b]) + 1) // 2) != reverse
    return a[own], b[own]


def _may_reach(word: str, prefix: str) -> bool:
    """Whether some word with the prefix can be one edit away."""
    row, padded = _EQUAL_SO_FAR, f"\0{word}\0\0\0"
    for i, character in enumerate(prefix):
        row = _STEPS[row, 4 * (padded[i : i + 1] == character) + 2 * (padded[i + 1 : i + 2] == character) + (padded[i + 2 : i + 3] == character)]
    return row != _TOO_FAR


def _placed(bounds: list[tuple[int, str, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each word in its own part of the sorted lists, and as a guest in others that may have words near it."""
    lists = [[b for b in bounds if b[0] % 2 == side] for side in (0, 1)]
    lows, highs = ([[b[k] for b in own] for own in lists] for k in (1, 2))
    prefixes = {part: low[: next((i for i, (x, y) in enumerate(zip(low, high)) if x != y), min(len(low), len(high)))] for part, low, high in bounds}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part, key, n in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append((part, key, n, False))
                side, half = part % 2, key[: len(key) // 2]
                first, last = bisect_left(highs[side], half), bisect_right(lows[side], half + "\U0010ffff")
                if last - first > 1:
                    others = (other for other, _, _ in lists[side][first:last] if other != part)
                    rows += [(other, key, n, True) for other in others if _may_reach(key, prefixes[other])]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int32(), pa.string(), pa.int64(), pa.bool_()))],
                                             ["part", "key", "n", "guest"])

    return placed


def _near(table: pa.Table) -> pa.Table:
    """``word, n_near, best_n, best`` for the words that have near ones at home in this part."""
    table = table.combine_chunks().sort_by("key")
    keys, reverse = table["key"].to_pylist(), bool(table["part"][0].as_py() % 2)
    words = [key[::-1] for key in keys] if reverse else keys
    n, guest = table["n"].to_numpy(), table["guest"].to_numpy()
    a, b = near_pairs(keys, reverse)
    a, b = a[~guest[b]], b[~guest[b]]
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((rank[b], -n[b], a))
    a, b = a[order], b[order]
    word, first, count = np.unique(a, return_index=True, return_counts=True)
    names = pa.array(words, pa.string())
    return pa.table({"word": names.take(pa.array(word)), "n_near": count, "best_n": n[b[first]], "best": names.take(pa.array(b[first]))})


def near_words(counts: DataFrame) -> DataFrame:
    """Each row of ``word, n`` with ``n_near``, how many other words differ by one character, and the most common of those, ``best`` and ``best_n``."""
    spark = counts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("key")), F.struct(F.lit(1).alias("side"), F.reverse("word").alias("key"))))
    both = counts.select(sides.alias("s"), "n").select("s.side", "s.key", "n").repartitionByRange(parts, "side", "key")
    lists = checkpointed(both.select((2 * F.spark_partition_id() + F.col("side")).alias("part"), "key", "n"))
    # At most one row more than there are partitions.
    bounds = [tuple(r) for r in lists.groupBy("part").agg(F.min("key"), F.max("key")).orderBy("part").collect()]
    placed = lists.mapInArrow(_placed(bounds), "part int, key string, n long, guest boolean")
    near = placed.groupBy("part").applyInArrow(_near, "word string, n_near long, best_n long, best string")
    none = F.lit(None)
    rows = counts.select("word", "n", F.lit(0).cast("long").alias("n_near"), none.cast("long").alias("best_n"), none.cast("string").alias("best"))
    rows = rows.unionByName(near.withColumn("n", none.cast("long")))
    best = F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("order"), F.col("best").alias("best")))
    found = rows.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min(best).alias("b"))
    return found.select("word", "n", "n_near", F.col("b.best").alias("best"), (-F.col("b.order")).alias("best_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for links ``word, root``: where they lead in the end. Each round doubles the steps taken."""
    while True:
        after = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = checkpointed(forms.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if forms.where("moved").isEmpty():
            return forms.select("word", "root")
        forms = forms.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per word of the corpus: ``word, n, n_near, form, form_n, root``.

    Words are runs of at least ``MIN_LENGTH`` Latin letters that occur ``MIN_COUNT`` times,
    with A-Z in lower case. ``n_near`` is the number of words that differ by one inserted,
    deleted or replaced character. The most common of those is the word's ``form`` if it
    occurs ``MORE_COMMON`` times as often; among equals, the first in code-point order.
    ``root`` is where forms lead in the end, the word itself if it has none. Null and empty
    texts have no words; repeated rows count again; other columns are ignored. An empty
    table gives an empty result.
    """
    near = near_words(checkpointed(word_counts(docs, text_col)))
    has_form: Column = F.col("best_n") >= MORE_COMMON * F.col("n")
    words = checkpointed(near.select("word", "n", "n_near", F.when(has_form, F.col("best")).alias("form"), F.when(has_form, F.col("best_n")).alias("form_n")))
    roots = _roots(words.where("form is not null").select("word", F.col("form").alias("root")))
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
