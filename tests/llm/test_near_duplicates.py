import re

import pytest
from llm.corpus_rules import groups_of, jaccard_percent, lowered
from llm.corpus import SCHEMA, documents

from ledgerloom.llm import groups
from ledgerloom.llm.groups import components
from ledgerloom.llm.near_duplicates import confirmed, near_duplicates


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", lowered(text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [(r.doc_id, shingles(r.text)) for r in rows]
    named = [(i, s) for i, s in sets if i is not None and s]
    links = [(a, b) for a, x in named for b, y in named if a < b and jaccard_percent(x, y, 75)]
    group = groups_of([i for i, _ in named], links)
    return sorted(((i, len(s), i if i is None or not s else group[i]) for i, s in sets), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_those_of_comparing_all_pairs(spark, seed):
    docs = documents(spark, seed)
    found = near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == expected(docs.collect())
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)


def test_crowded_buckets_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(groups, "CROWD", 3)
    monkeypatch.setattr(groups, "_BLOCK_ELEMENTS", 400)
    docs = documents(spark, 3)
    found = near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == expected(docs.collect())


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(200, 260)]}}


def test_components_that_no_task_can_hold(spark, monkeypatch):
    monkeypatch.setattr(groups, "_TASK_LINKS", 10)
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)], "a long, b long")
    found = dict(components(links.repartition(8)).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(200, 260)]}}


def test_buckets_with_the_same_items_are_kept_once(spark):
    rows = [(5, 1, 2), (5, 2, 3), (4, 1, 6), (4, 2, 7), (3, 1, 8), (3, 3, 8), (2, 9, 0)]
    shared = groups.shared_buckets(spark.createDataFrame(rows, "bucket long, id long, place int"), order="place")
    assert sorted((r.bucket, r.id, r.place) for r in shared.collect()) == [(3, 1, 8), (3, 3, 8), (5, 1, 2), (5, 2, 3)]


def test_rows_are_not_stored_again_after_the_last_comparison(spark, monkeypatch):
    sets = spark.createDataFrame([(0, [1, 2, 3, 4, 5]), (1, [1, 10, 11, 12, 13]), (2, [1, 10, 11, 12, 14])], "id long, items array<long>")
    shared = groups.shared_buckets(spark.createDataFrame([(1, i) for i in range(3)], "bucket long, id long"))
    stored, store = [], groups._unsettled
    monkeypatch.setattr(groups, "_unsettled", lambda rows, found: stored.append(1) or store(rows, found))
    found = groups.linked_groups(shared, lambda pairs: confirmed(pairs, sets, 60), sets, 60)
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1)}
    assert len(stored) == 1
