"""Language identification with a sparse linear model on characters.

Texts are vectors of hashed runs of one to three characters, weighted by how few
training documents have each. A multinomial logistic regression is trained online by
follow-the-regularised-leader, whose elastic-net penalty leaves most weights at zero.
Documents kept out of that fit set the temperature that makes its scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.characters import codes_of, hashed

UNKNOWN = "und"
BITS = 16
_RUNS = ((0,), (0, 1), (0, 1, 2))


@dataclass(frozen=True)
class Training:
    """The model is fitted on up to ``documents`` different texts of each language; how common each
    feature is comes from all training texts."""

    documents: int = 800
    epochs: int = 3
    rate: float = 1.0
    l1: float = 0.02
    l2: float = 0.02


@dataclass(frozen=True)
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def _vectors(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of each text and how often it has them."""
    for _, codes, starts in codes_of([t.lower() for t in texts], 2):
        runs = [hashed(codes, steps, BITS) for steps in _RUNS]
        for a, b in zip(starts[:-1], starts[1:]):
            counts = sum(np.bincount(run[a : b - 2], minlength=1 << BITS) for run in runs)
            at = np.flatnonzero(counts)
            yield at, counts[at]


def _weighted(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = (1 + np.log(counts)) * idf[at]
    return x / max(np.sqrt(x @ x), 1e-9)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _fitted(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, how: Training) -> np.ndarray:
    """Weights by follow-the-regularised-leader with per-coordinate rates."""
    z, n = np.zeros((1 << BITS, classes)), np.zeros((1 << BITS, classes))

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - how.l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / how.rate + how.l2)

    rng = np.random.default_rng(3)
    for _ in range(how.epochs):
        for k in rng.permutation(len(rows)):
            at, x, label = rows[k]
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / how.rate * w
            n[at] = grown
    return weights(slice(None))


def _sampled(rows: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` different texts of each language, by their hashes; the same ones each time."""
    hashed_rows = rows.withColumn("h", F.xxhash64("text"))
    first = Window.partitionBy("lang").orderBy("h")
    chosen = hashed_rows.select("lang", "h").distinct().withColumn("place", F.row_number().over(first)).where(F.col("place") <= n)
    return hashed_rows.join(chosen.drop("place"), ["lang", "h"]).groupBy("lang", "h").agg(F.min("text").alias("text"))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as the numbers of their features and how often they have each."""
    for batch in batches:
        found = list(_vectors(batch.column(2).to_pylist()))
        features, counts = (pa.array([pair[side] for pair in found], pa.list_(pa.int32())) for side in (0, 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), features, counts], ["lang", "h", "features", "counts"])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", how: Training = Training()) -> Model:
    """A model of the languages in ``labelled``; rows without a text or a language are left out.

    Whole texts are turned into features inside tasks, so only bounded vectors of the
    sample reach the driver. The table is read as often with one language as with many.
    No rows give a model without languages, which finds every text unknown.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")

    def having(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for at, _ in _vectors(batch.column(0).to_pylist()):
                total[at] += 1
                seen += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(total[at], seen))], ["feature", "n"])

    counted: pa.Table = rows.select("text").mapInArrow(having, "feature long, n long").groupBy("feature").agg(F.sum("n")).toArrow()
    common = np.zeros((1 << BITS) + 1, np.int64)
    common[counted.column(0).to_numpy()] = counted.column(1).to_numpy()
    idf = np.log((1 + common[-1]) / (1 + common[:-1])) + 1

    found: pa.Table = _sampled(rows, how.documents).mapInArrow(
        _counted, "lang string, h long, features array<int>, counts array<int>").toArrow().sort_by([("lang", "ascending"), ("h", "ascending")])
    names = found.column("lang").to_pylist()
    languages = sorted(set(names))
    vectors = ((at.values.to_numpy(), n.values.to_numpy()) for at, n in zip(found.column("features"), found.column("counts")))
    sample = [(at, _weighted(at, counts, idf), languages.index(name)) for name, (at, counts) in zip(names, vectors)]
    if not languages:
        return Model([], idf, np.zeros((1 << BITS, 0)), 1.0)
    order = np.random.default_rng(5).permutation(len(sample))
    kept_out = [sample[k] for k in order[: len(order) // 5]] or sample
    weights = _fitted([sample[k] for k in order[len(order) // 5 :]], len(languages), how)
    scores, labels = np.array([x @ weights[at] for at, x, _ in kept_out]), [label for *_, label in kept_out]
    loss = {t: -np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
    return Model(languages, idf, weights, min(loss, key=loss.get))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score``, from the whole text alone.

    A null text and one without a letter are ``und`` with score 0. Repeated rows come
    back repeated; other columns are ignored. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            letters = pc.match_substring_regex(batch.column(1).fill_null(""), "\\pL").to_pylist()
            names, best = [], []
            for (at, counts), known in zip(_vectors(batch.column(1).fill_null("").to_pylist()), letters):
                if known and m.languages:
                    p = _softmax(_weighted(at, counts, m.idf) @ m.weights[at] / m.temperature)
                    names.append(m.languages[int(p.argmax())])
                    best.append(float(p.max()))
                else:
                    names.append(UNKNOWN)
                    best.append(0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(best, pa.float64())], ["doc_id", "lang_pred", "score"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(predict, "doc_id long, lang_pred string, score double")
