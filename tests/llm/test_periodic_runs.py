"""Runs against a search for every period at every place."""

import random
import re

import numpy as np
import pytest
from llm.corpus import SCHEMA, documents

from ledgerloom.llm.periodic_runs import periodic_runs, runs_of


def expected(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period)
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_those_of_a_search_for_every_period(seed):
    rng, words = random.Random(seed), []
    while len(words) < 250:
        period = [rng.randrange(4) for _ in range(rng.randint(1, 12))]
        words += (period * rng.randint(2, 30))[: rng.randint(2, 120)]
        words += [rng.randrange(rng.choice([1, 2, 50])) for _ in range(rng.randint(0, 9))]
        if rng.random() < 0.2:
            words += words[-rng.randint(1, len(words)) :]
    assert runs_of(np.array(words, np.uint64)) == expected(words)


def test_documents_keep_one_period_of_each_run(spark):
    rng = random.Random(3)
    own = [" ".join(f"w{rng.randrange(9)}" for _ in range(5)) for _ in range(4)]
    texts = ["x\t" + (own[0] + "\n") * 9 + "y", (own[1] + " ") * 5 + (own[2] + " ") * 12, "a A " * 40, own[3], "Ça va " * 12 + "漢 " * 30]
    rows = [(i, t) for i, t in enumerate(texts)] + [(i + 10, (own[3] + " ") * 9000) for i in range(1)]
    docs = spark.createDataFrame([(*r, None, "s", 0, "x", 1, "y") for r in rows], SCHEMA).unionByName(documents(spark))
    found = periodic_runs(docs).collect()
    result = []
    for r in docs.collect():
        words = re.findall("[^\x20\x09-\x0d]+", r.text or "")
        runs = expected(words) if len(words) < 5000 else [(0, len(words), min(p for p in range(1, 6) if words[p:] == words[:-p]))]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        result.append((r.doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=str) == sorted(result, key=str)
    assert sum(len(r.runs) for r in found) >= 7


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
