"""Sharing amounts out to the cent.

Each member of a group gets its part by weight, rounded down. The cents that are left go
to the members whose parts lost most by rounding, one each, so the shares of a group add
up to its amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keys import with_sequence_key


def _whole(value: Column) -> Column:
    """Hundredths as a whole number."""
    return (value * 100).cast("decimal(19,0)")


def allocate(members: DataFrame, pots: DataFrame, keys: list[str], amount: str, weight: str, ties: list[str], share: str = "share") -> DataFrame:
    """``members`` with their share of the ``amount`` that ``pots`` has for each value of ``keys``.

    Amounts and weights have up to two decimal places. Weights that are NULL or below 0
    count as 0, and a member without weight gets 0. So do all members of a group whose
    weights add up to 0 or that has no pot. A negative amount is shared out like a
    positive one. Among equal losses the first in order of ``ties`` get the cents left.
    Rows are numbered across partitions, so a group may be of any size.
    """
    units = _whole(F.greatest(F.coalesce(F.col(weight), F.lit(0)), F.lit(0)))
    rows = members.withColumn("__w", units)
    totals = rows.groupBy(*keys).agg(F.sum("__w").cast("decimal(19,0)").alias("__all"))
    pot = pots.select(*keys, F.abs(_whole(F.col(amount))).alias("__cents"), F.signum(amount).cast("int").alias("__sign"))
    # Both sides have a row for each group.
    groups = totals.where("__all > 0").join(pot, keys)
    rows = rows.join(groups, keys, "left")
    product = F.col("__cents") * F.col("__w")
    rows = rows.withColumns({"__part": F.floor((product - product % F.col("__all")) / F.col("__all")).cast("decimal(19,0)"), "__lost": -(product % F.col("__all"))})
    ordered = with_sequence_key(rows, "__place", [*keys, "__lost", *ties])
    first = ordered.where("__all is not null").groupBy(*keys).agg(F.min("__place").alias("__first"), F.sum("__part").alias("__given"))
    ordered = ordered.join(first, keys, "left")
    more = F.when(F.col("__place") - F.col("__first") < F.col("__cents") - F.col("__given"), 1).otherwise(0)
    cents = F.coalesce(F.col("__sign") * (F.col("__part") + more), F.lit(0))
    return ordered.select(*members.columns, (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias(share))
