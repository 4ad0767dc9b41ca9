"""Toxicity by a string-kernel support vector machine.

Two strings are alike by the subsequences of four characters that they share, where
up to one character may stand between two of them, at a discount. An insult with
inserted characters therefore stays close to the plain one. The machine works on a
Nyström map to a set of landmark strings. As the map is linear in the subsequences,
the trained machine folds into one weight for each, and a whole text is scored in one
sweep: its score is that of its worst stretch of characters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.characters import codes_of, hashed
from ledgerloom.llm.tables import text_sample

BITS = 22
STRETCH = 12
_SHAPES = [(0, a, a + b, a + b + c) for a, b, c in product((1, 2), repeat=3)]
_DISCOUNT = 0.7
_REACH = _SHAPES[-1][-1]
_WORD = re.compile(r"[^\W\d_]{3,}")


@dataclass(frozen=True)
class Training:
    """The machine is fitted on up to ``documents`` texts of each label of at most ``characters`` characters."""

    documents: int = 1500
    characters: int = 20_000
    landmarks: int = 400
    rounds: int = 3
    penalty: float = 1e-4


@dataclass(frozen=True)
class Model:
    """Weights of the subsequences, and the logistic curve from a text's worst stretch to a probability."""

    features: np.ndarray
    weights: np.ndarray
    slope: float
    middle: float


def _subsequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all subsequences in a short string and their discounts."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found = [hashed(codes, shape, BITS) for shape in _SHAPES if len(codes) > shape[-1]]
    sizes = [_DISCOUNT ** (shape[-1] - 3) for shape in _SHAPES if len(codes) > shape[-1]]
    return np.concatenate([*found, np.empty(0, np.uint32)]), np.repeat(sizes, [len(x) for x in found])


class _Kernel:
    """The Nyström map to some landmark strings."""

    def __init__(self, landmarks: list[str]) -> None:
        own = [_subsequences(x) for x in landmarks]
        self.features = np.unique(np.concatenate([h for h, _ in own]))
        self.table = np.zeros((len(self.features), len(landmarks)))
        for k, (h, w) in enumerate(own):
            np.add.at(self.table[:, k], np.searchsorted(self.features, h), w)
        values, vectors = np.linalg.eigh(self.table.T @ self.table)
        good = values > 1e-6 * values.max()
        self.root = vectors[:, good] / np.sqrt(values[good])

    def mapped(self, text: str) -> np.ndarray:
        h, w = _subsequences(text)
        at = np.minimum(np.searchsorted(self.features, h), len(self.features) - 1)
        known = self.features[at] == h
        return (w[known] @ self.table[at[known]]) @ self.root


def _machine(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Hinge-loss weights by averaged stochastic subgradients; both labels weigh alike, the last column is constant."""
    rng = np.random.default_rng(2)
    share = np.where(y > 0, 0.5 / max((y > 0).mean(), 1e-9), 0.5 / max((y < 0).mean(), 1e-9))
    w, mean = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    steps = np.concatenate([rng.permutation(len(y)) for _ in range(12)])
    for t, k in enumerate(steps, 1):
        rate = 1 / (penalty * (t + 1000))
        w *= 1 - rate * penalty
        if y[k] * (x[k] @ w) < 1:
            w += min(rate, 1.0) * share[k] * y[k] * x[k]
        if t > len(steps) // 2:
            mean += w
    return mean / max(1, len(steps) - len(steps) // 2)


def _weights(landmarks: list[str], toxic: list[str], clean: list[str], penalty: float) -> tuple[np.ndarray, np.ndarray, float]:
    """The subsequences of the landmarks, their weights in a machine that tells the two lists apart, and its offset."""
    kernel = _Kernel(landmarks)
    x = np.ones((len(toxic) + len(clean), kernel.root.shape[1] + 1))
    for row, text in zip(x, [*toxic, *clean]):
        row[:-1] = kernel.mapped(text)
    size = np.sqrt((x[: len(toxic), :-1] ** 2).sum(axis=1).mean()) or 1.0
    x[:, :-1] /= size
    w = _machine(x, np.repeat([1.0, -1.0], [len(toxic), len(clean)]), penalty)
    return kernel.features, kernel.table @ (kernel.root @ w[:-1]) / size, w[-1]


def _worst(texts: list[str], table: np.ndarray) -> Iterator[tuple[float, int]]:
    """The highest sum of weights in any stretch of each text, and where that begins."""
    for _, codes, starts in codes_of([t.lower() for t in texts], STRETCH + _REACH):
        total = np.zeros(len(codes), np.float64)
        for shape in _SHAPES:
            h = hashed(codes, shape, BITS)
            total[: len(h)] += table[h] * np.float32(_DISCOUNT ** (shape[-1] - 3))
        run = np.concatenate([[0.0], np.cumsum(total)])
        sums = run[STRETCH:] - run[:-STRETCH]
        for a, b in zip(starts[:-1], starts[1:]):
            own = sums[a : b - STRETCH]
            k = int(own.argmax())
            yield float(own[k]), k


def _table(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << BITS, np.float32)
    table[features] = weights
    return table


def _telling(toxic: Counter, clean: Counter, share: float) -> dict[str, int]:
    """Word beginnings that only toxic texts have, in more of them than chance would give to any beginning."""
    as_common = np.bincount([min(n, 10_000) for n in (toxic + clean).values()])[::-1].cumsum()[::-1]
    return {w: n for w, n in toxic.items() if not clean[w] and share**n * as_common[min(n, 10_000)] < 0.5}


def _fit(texts: dict[int, list[str]], how: Training) -> Model:
    """A model from the texts of each label."""
    share = len(texts[1]) / max(1, len(texts[0]) + len(texts[1]))
    flat = Model(np.zeros(0, np.int64), np.zeros(0), 0.0, -np.log(max(share, 1e-3) / max(1 - share, 1e-3)))
    if not texts[0] or not texts[1]:
        return flat

    fit = {y: own[len(own) // 5 :] or own for y, own in texts.items()}
    having = {y: Counter(w for t in own for w in {v[:k] for v in _WORD.findall(t.lower()) for k in range(4, 13) if len(v) >= k}) for y, own in fit.items()}
    telling = _telling(having[1], having[0], len(fit[1]) / (len(fit[0]) + len(fit[1])))
    del having
    if not telling:
        return flat
    rng = np.random.default_rng(1)
    toxic, marks = [], Counter()
    for text in fit[1]:
        low = text.lower()
        found = [(telling.get(m[0][:k], 0), k, m.start()) for m in _WORD.finditer(low) for k in range(4, 13) if len(m[0]) >= k and m[0][:k] in telling]
        if not found:
            continue
        most = max(found)[0]
        for n, k, start in found:
            if 2 * n >= most:
                toxic.append(low[start : start + STRETCH])
                marks[low[start : start + k]] += 1
    clean = []
    for text in fit[0]:
        for start in rng.integers(0, max(1, len(text) - STRETCH), 4):
            clean.append(text[start : start + STRETCH])

    for _ in range(how.rounds):
        half = how.landmarks // 2
        landmarks = [w for w, _ in marks.most_common(half)] + [clean[k] for k in rng.permutation(len(clean))[:half]]
        features, weights, offset = _weights(landmarks, toxic, clean, how.penalty)
        table = _table(features, weights)
        worst = list(_worst(fit[0], table))
        clean += [t[k : k + STRETCH] for t, (s, k) in zip(fit[0], worst) if s + offset > -1]

    # The curve's middle lies between the labels, by texts that the machine hasn't seen.
    seen = {y: np.array([s for s, _ in _worst(own[: max(1, len(own) // 5)], table)]) for y, own in texts.items()}
    values, y = np.concatenate([seen[0], seen[1]]), np.repeat([0.0, 1.0], [len(seen[0]), len(seen[1])])
    cuts = np.unique(values)
    cuts = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else cuts
    wrong = np.array([(seen[1] < c).mean() + (seen[0] >= c).mean() for c in cuts])
    best = cuts[wrong == wrong.min()]
    cut = float(best[len(best) // 2])
    spread = float(np.abs(values[(values >= cut) == (y > 0)] - cut).mean())
    low, high = values[values < cut].max(initial=cut - spread), values[values >= cut].min(initial=cut + spread)
    gap = max(high - low, spread / 4, 1e-6)
    # Below the gap's centre, as an insult with inserted characters scores less than the plain ones seen here.
    middle = cut - 0.15 * gap
    return Model(features.astype(np.int64), weights, 8 / gap, middle)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", how: Training = Training()) -> Model:
    """A model from labelled texts; rows without a text or a label are left out.

    The labels hold for whole texts. Words that toxic texts have and others don't
    show which of their stretches are meant, and each round adds the clean stretches
    that the last machine took for toxic. If a label has no texts, or nothing tells
    the toxic ones apart, every text scores the share of toxic ones.

    A task fits the model to the sample, so the driver gets no texts, only the weights.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("toxic"))
    rows = rows.where(F.col("text").isNotNull() & (F.length("text") <= how.characters))
    clean, toxic = (text_sample(rows.where(F.col("toxic") == y), how.documents).withColumn("toxic", F.lit(y)) for y in (0, 1))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = {0: [], 1: []}
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts[label].append(text)
        model = _fit(texts, how)
        yield pa.RecordBatch.from_pylist([{"features": model.features, "weights": model.weights, "slope": float(model.slope), "middle": float(model.middle)}])

    sample = clean.union(toxic).repartition(1).sortWithinPartitions("toxic", "h").select("toxic", "text")
    found = sample.mapInArrow(fitted, "features array<long>, weights array<double>, slope double, middle double").collect()
    if not found:
        return _fit({0: [], 1: []}, how)
    return Model(np.array(found[0].features, np.int64), np.array(found[0].weights, np.float64), found[0].slope, found[0].middle)


def _probabilities(texts: pa.Array, model: Model, table: np.ndarray) -> np.ndarray:
    values = np.array([s for s, _ in _worst(texts.fill_null("").to_pylist(), table)])
    sloped = (values - model.middle) * model.slope if model.slope else np.full(len(values), -model.middle)
    return 1 / (1 + np.exp(-np.clip(sloped, -50, 50)))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, score``, 0 to 1, from the whole text alone.

    A null text is an empty one. Repeated rows come back repeated; other columns are
    ignored. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(shared.value.features, shared.value.weights)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_probabilities(batch.column(1), shared.value, table))], ["doc_id", "score"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(scored, "doc_id long, score double")


def below(docs: DataFrame, model: Model, limit: float, text_col: str = "text") -> DataFrame:
    """The documents that score less than ``limit``, with all their columns."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(shared.value.features, shared.value.weights)
        for batch in batches:
            yield batch.filter(pa.array(_probabilities(batch.column(place), shared.value, table) < limit))

    return docs.mapInArrow(clean, docs.schema)
