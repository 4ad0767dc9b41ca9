"""Summaries of a fixed size, small enough for every task at any input size.

More input only makes them less sharp: a bit table lets more strangers through
and a count table overstates more counts. Callers use them to leave work out,
never to decide a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 20
_SHIFT = np.uint64(44)
_LOW = np.uint64(63)


def cell_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _SHIFT).astype(np.int64)


def _gathered(cells: DataFrame, dtype: type) -> np.ndarray:
    """At most one row for each of the table's cells reaches the driver."""
    table = np.zeros(CELLS, dtype)
    rows: pa.Table = cells.toArrow()
    table[rows.column(0).to_numpy()] = rows.column(1).to_numpy().view(dtype)
    return table


def text_sample(rows: DataFrame, n: int) -> DataFrame:
    """``h, text``: up to ``n`` different values of the column ``text``, by their hashes; the same ones each time.

    The hashes are looked through first, so that no more texts than needed travel.
    """
    hashed = rows.select("text", F.xxhash64("text").alias("h"))
    last = hashed.select("h").distinct().orderBy("h").limit(n).agg(F.max("h")).first()[0]
    return hashed.where(F.col("h") <= F.lit(last)).groupBy("h").agg(F.min("text").alias("text"))


def sampled_texts(rows: DataFrame, n: int) -> list[str]:
    """The texts of :func:`text_sample`, in order of their hashes."""
    return [r.text for r in text_sample(rows, n).orderBy("h").collect()]


def bit_table(hashes: DataFrame) -> np.ndarray:
    """Which of 2**26 places the values of the first column (long) fall into."""
    h = F.col(hashes.columns[0])
    bits = hashes.select(F.shiftrightunsigned(h, int(_SHIFT)).alias("cell"), h.alias("h"))
    return _gathered(bits.groupBy("cell").agg(F.expr("bit_or(shiftleft(1L, cast(h & 63 as int)))")), np.uint64)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False only for hashes that aren't in the table."""
    return (table[cell_of(hashes)] >> (hashes & _LOW)) & np.uint64(1) != 0


def count_table(counts: DataFrame) -> np.ndarray:
    """Sums of ``n`` for each ``cell``."""
    return _gathered(counts.groupBy("cell").agg(F.sum("n")), np.int64)
