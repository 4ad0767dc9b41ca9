"""Gapless ordered surrogate keys (1..n) for tables of any size.

The rows are range-partitioned on the key's order, with a row hash last so that a
frequent value spreads over partitions. The partition number is stored with the
rows; each partition is then numbered on its own and shifted by the sizes of those
before it. Ties are numbered in an unspecified order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import checkpointed

_PART = "__seq_part"
_HASH = "__seq_hash"
_OFFSET = "__seq_offset"


@dataclass(frozen=True)
class Asc:
    """An ascending sort column with NULLs first or last."""

    column: str
    nulls_last: bool = True

    def order(self) -> Column:
        c = F.col(self.column)
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def with_sequence_key(df: DataFrame, key_name: str, order: list[Asc | str], partitions: int | None = None) -> DataFrame:
    """Add ``key_name`` = 1..n following ``order`` (ascending), without gaps.

    Writes the rows once to the checkpoint folder. ``partitions`` defaults to the
    session's number of shuffle partitions; one offset row for each is broadcast.
    """
    by = [(o if isinstance(o, Asc) else Asc(o)).order() for o in order] + [F.col(_HASH)]
    hashed = df.withColumn(_HASH, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    ranged = hashed.repartitionByRange(*([partitions] if partitions else []), *by)
    stored = checkpointed(ranged.withColumn(_PART, F.spark_partition_id()))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy(_PART).count().select(_PART, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(_OFFSET))
    place = F.row_number().over(Window.partitionBy(_PART).orderBy(*by))
    numbered = stored.withColumn(key_name, place).join(F.broadcast(offsets), _PART)
    return numbered.select((F.col(key_name) + F.col(_OFFSET)).cast("long").alias(key_name), *df.columns)
