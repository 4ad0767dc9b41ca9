import re

import pytest
from llm.corpus import SCHEMA, documents, prose
from llm.corpus_rules import lowered

from ledgerloom.llm.decontamination import benchmark_hits

WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def words_of(text):
    return re.findall(WORD, lowered(text or ""))


def expected(text, items):
    words, hit, met = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        for start in range(max(1, len(own) - 9)) if own else ():
            window = own[start : start + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    met |= {str(item)} - {"None"}
    return len(words), len(hit), tuple(sorted(met))


@pytest.mark.parametrize("short", [[], ["two words", "z", "a b c d e"]])
def test_hits_equal_those_of_a_search_for_every_window(spark, short):
    import random

    docs = documents(spark)
    texts = [r.text for r in docs.collect() if r.text and len(r.text) > 500]
    rng = random.Random(5)
    passages = [" ".join(t.replace("\n", " ").split(" ")[5:k]).upper() for t, k in zip(texts, (12, 15, 16, 30, 60, 90))]
    items = list(enumerate([*passages, prose(rng, 40), passages[3] + " and more", None, "", "?!", *short]))
    items.append((None, texts[7]))
    found = benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found), key=str) == sorted(
        ((r.doc_id, *expected(r.text, items)) for r in docs.collect()), key=str)
    assert sum(r.n_hit > 0 for r in found) > 5


def test_no_rows(spark):
    docs, none = documents(spark), spark.createDataFrame([], "item_id long, text string")
    assert {(r.n_hit, *r["items"]) for r in benchmark_hits(docs, none).collect()} == {(0,)}
    assert benchmark_hits(spark.createDataFrame([], SCHEMA), none).collect() == []
