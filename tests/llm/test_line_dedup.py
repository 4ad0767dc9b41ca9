import random
import re

import pytest
from llm.corpus import SCHEMA, documents, prose
from llm.corpus_rules import groups_of, jaccard_percent, lowered

from ledgerloom.llm import groups, line_dedup
from ledgerloom.llm.line_dedup import removals, without_repeated_lines


def lines_of(text):
    for number, line in enumerate((text or "").split("\n")):
        words = re.findall("[^\x20\x09-\x0d]+", lowered(line))
        if words:
            yield number, frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def expected(rows):
    places = [((r.doc_id is not None, r.doc_id or 0, n), s, r.doc_id, r.text) for r in rows for n, s in lines_of(r.text)]
    sets = list({s for _, s, _, _ in places})
    links = [(a, b) for a in range(len(sets)) for b in range(a) if jaccard_percent(sets[a], sets[b], 75)]
    group = groups_of(range(len(sets)), links)
    number = {s: group[i] for i, s in enumerate(sets)}
    first = {}
    for place, s, _, _ in places:
        first[number[s]] = min(first.get(number[s], place), place)
    return {(i, text, place[2]) for place, s, i, text in places if place != first[number[s]]}


@pytest.mark.parametrize("seed, crowd", [(1, 100), (2, 2)])
def test_removed_lines_equal_those_of_comparing_all_pairs(spark, monkeypatch, seed, crowd):
    monkeypatch.setattr(groups, "CROWD", crowd)
    docs = documents(spark, seed).where("doc_id is null or doc_id <> 10")  # 10 is shared by two texts
    found = removals(docs).join(docs.selectExpr("doc_id d", "text", "xxhash64(text) k").distinct(), on=None, how="cross")
    found = found.where("doc_id <=> d and text_key = k").selectExpr("doc_id", "text", "explode(removed.line)").collect()
    assert {tuple(r) for r in found} == expected(docs.collect())
    assert len(found) == len(set(found))


def test_texts_keep_their_other_lines(spark):
    long = "one two three four five six seven"
    rows = [(1, long + "\nshort\n\n"), (2, "own words stand here alone\n" + long.upper() + "\nshort"), (3, long), (4, None), (5, ""), (None, "x")]
    docs = spark.createDataFrame([(*r, None, "s", 0, "x", 1, "y") for r in rows], SCHEMA)
    left = without_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text) for r in left.collect()} == {
        (1, long + "\nshort\n\n"), (2, "own words stand here alone"), (4, None), (5, ""), (None, "x")}


def test_repeated_short_lines_go_and_copies_with_them(spark):
    text = "All rights reserved.\n\none two three four five six\nend"
    rows = [(1, text), (2, text), (3, "all  rights reserved.\nAll rights\n \nEnd"), (4, " \n")]
    docs = spark.createDataFrame([(*r, None, "s", 0, "x", 1, "y") for r in rows], SCHEMA)
    assert {(r.doc_id, r.text) for r in without_repeated_lines(docs).collect()} == {(1, text), (3, "All rights\n "), (4, " \n")}


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert removals(empty).collect() == [] and without_repeated_lines(empty).collect() == []


def test_lines_unlike_all_others_are_not_stored(spark, monkeypatch):
    rng = random.Random(3)  # made-up words
    texts = ["\n".join(prose(rng, 20) for _ in range(20)) for _ in range(20)]
    texts.append(texts[0].split("\n")[3] + "\n" + texts[1].split("\n")[5] + " more")
    docs = spark.createDataFrame([(i, t, None, "s", 0, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)
    stored, store = [], line_dedup.checkpointed

    def counted(rows):
        kept = store(rows)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(line_dedup, "checkpointed", counted)
    assert [(r.doc_id, [tuple(x) for x in r.removed]) for r in removals(docs).collect()] == [(20, [(0, 0), (1, 1)])]
    assert max(stored) < 20  # of 402 lines
