"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint keeps the ``SIZE`` smallest distinct hashes, in order. That of two
parts taken together is the smallest of both, and the share of a union's smallest
hashes that lie in both parts estimates their resemblance. All of it is built-in
functions on columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import SHINGLE
from ledgerloom.operators.keys import with_sequence_key

SIZE = 256
#: Ids in a block; the documents of one block meet in one task.
_BLOCK = 1024
_SPACE = 2.0**64


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once; a lambda's body would compute it for every element."""
    return F.transform(F.array(value), use)[0]


def _longer(step: int) -> Callable[[Column], Column]:
    return lambda runs: F.zip_with(
        runs, F.slice(runs, step + 1, F.greatest(F.size(runs) - step, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def shingle_hashes(text: Column, size: int = SHINGLE) -> Column:
    """The hash of each run of ``size`` words between ASCII white space, A-Z lower-cased.

    Fewer words, but not none, are one run; null, empty and blank texts have none.
    """
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(F.coalesce(lower, F.lit("")), "[ \\t-\r]+"), lambda w: w != "")
    runs, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < size:  # runs that begin `step` words apart make runs that are `step` words longer
        step = min(width, size - width)
        runs = _with(runs, _longer(step))
        width += step
    return _with(runs, lambda r: F.slice(r, 1, F.greatest(F.size(r) - size + 1, F.lit(1))))


def fingerprint(text: Column, size: int = SIZE) -> Column:
    return F.slice(F.array_distinct(F.sort_array(shingle_hashes(text))), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, 0 to 1; exact if they have up to ``size`` together. Two empty ones are alike."""
    return _with(merged(a, b, size), lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    reach = (F.element_at(a, -1).cast("double") + _SPACE / 2) / _SPACE
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reach)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has, 0 to 1; null if the first has none."""
    alike = resemblance(a, b, size)
    common = alike * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) > 0, F.least(common / distinct_shingles(a, size), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """The fingerprint as one string of hexadecimal digits."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(docs: DataFrame, id_col: str, carried: list[str], derive: dict[str, Column]) -> DataFrame:
    """Each row with the values that the next document has in ``carried``, by descending id; after the last comes the first.

    ``derive`` adds columns on the way, after the rows are in place. Documents meet in
    blocks of ids, so a text moves once. The highest document of each block is copied
    to the block above, whose last row it follows.
    """
    block = F.floor(F.col(id_col) / _BLOCK)
    tops = docs.groupBy(block.alias("__block")).agg(F.max(id_col).alias("__top"))
    placed = with_sequence_key(tops, "__place", ["__block"])
    n = placed.count()
    above = placed.select(F.col("__block").alias("__to"), (F.col("__place") - 1).alias("__place"))
    above = above.withColumn("__place", F.when(F.col("__place") == 0, F.lit(n)).otherwise(F.col("__place")))
    guests = placed.join(above, "__place").select("__top", "__to")
    guests = docs.join(guests, F.col(id_col).eqNullSafe(F.col("__top"))).drop("__top")
    rows = docs.withColumn("__to", block).withColumn("__guest", F.lit(False)).unionByName(guests.withColumn("__guest", F.lit(True)))
    rows = rows.repartition("__to").withColumns(derive)
    order = "PARTITION BY __to ORDER BY __guest, {0} DESC NULLS LAST, {1}".format(f"`{id_col}`", ", ".join(f"`{c}`" for c in carried))
    following = {f"next_{c}": F.expr(f"lead(`{c}`) OVER ({order})") for c in carried}
    return rows.withColumns(following).where("not __guest").drop("__to", "__guest")


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far a fingerprint follows an edit: each text against one whose second half is the next document's beginning.

    Columns: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, n_distinct``. A null text counts as empty. Documents
    follow each other by descending id, repeated ids by text, missing ids last; the
    only document follows itself. Other columns are ignored. An empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = with_next(texts, "doc_id", ["text", "marks"], {"marks": fingerprint(F.col("text"))})
    n = F.length("text").cast("long")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (n - half).cast("int")), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n.alias("n_chars"), edited.alias("edited"), "marks", "next_marks")
    rows = rows.select("*", fingerprint(F.col("edited")).alias("edited_marks"))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("marks")).alias("fingerprint"), as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        resemblance(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        resemblance(F.col("marks"), F.col("next_marks")).alias("near_next"),
        distinct_shingles(F.col("marks")).alias("n_distinct"))
