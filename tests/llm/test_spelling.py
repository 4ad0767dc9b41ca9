"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

import pytest
from llm.corpus import SCHEMA, documents
from llm.corpus_rules import lowered

from ledgerloom.llm.spelling import near_pairs, spelling_variants


def one_edit(x, y):
    if x == y or abs(len(x) - len(y)) > 1:
        return False
    at = next((i for i, (a, b) in enumerate(zip(x, y)) if a != b), min(len(x), len(y)))
    return x[at + (len(x) >= len(y)) :] == y[at + (len(y) >= len(x)) :]


@pytest.mark.parametrize("seed", range(30))
def test_pairs_equal_those_of_comparing_all_words(seed):
    rng = random.Random(seed)
    words = sorted({"".join(rng.choice("ab" if seed % 2 else "abcdé") for _ in range(rng.randint(1, 9))) for _ in range(120)})
    back = sorted(word[::-1] for word in words)
    found = [(words[a], words[b]) for a, b in zip(*near_pairs(words, False))]
    found += [(back[a][::-1], back[b][::-1]) for a, b in zip(*near_pairs(back, True))]
    assert sorted(found) == sorted((x, y) for x in words for y in words if one_edit(x, y))


def expected(texts):
    counts = Counter(lowered(word) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(word) >= 7)
    counts = {word: n for word, n in counts.items() if n >= 2}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    best = {word: min(others, key=lambda o: (-counts[o], o)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 10 * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted((word, n, len(near[word]), form.get(word), counts.get(form.get(word)), root(word)) for word, n in counts.items())


def test_variants_of_a_crowded_vocabulary(spark):
    rng = random.Random(7)
    # Many words begin alike, so that their stretch goes over several partitions.
    stems = ["prefixes" + "".join(rng.choice("abc") for _ in range(rng.randint(0, 4))) for _ in range(300)]
    texts = [" ".join(rng.choice(stems) for _ in range(60)) for _ in range(30)]
    texts += ["Letters " * 300, "Leters lettrs. leters Leters lettérs, lettérs LETTÈRS LETTèRS", "leter " * 5, "x" * 5000 + " " + "x" * 5000 + "y", "x" * 5000 + " " + "x" * 5000 + "y"]
    texts += ["lettersx " * 20 + "Lettersxy lettersxy"]
    docs = spark.createDataFrame([(i, t, None, "s", 0, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA).unionByName(documents(spark))
    found = sorted(map(tuple, spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()), key=str)
    assert found == sorted(expected([r.text for r in docs.collect()]), key=str)
    assert any(form and form != root for _, _, _, form, _, root in found)


def test_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
