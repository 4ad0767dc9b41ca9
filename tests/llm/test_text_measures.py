"""Fingerprints, passage removal, token counts, archive and mixture against plain versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from llm.corpus import SCHEMA, documents, prose
from llm.corpus_rules import lowered

from ledgerloom.llm import repeated_passages as repeated
from ledgerloom.llm.fingerprints import edited_fingerprints
from ledgerloom.llm.mixing import Mixture, mixed, mixture
from ledgerloom.llm.repeated_passages import repeated_passages, without_repeated_passages
from ledgerloom.llm.tables import CELLS, cell_of
from ledgerloom.llm.token_counts import PieceCounter, token_counts
from ledgerloom.llm.warc import read_archive, record_table, write_archive
from ledgerloom.llm.words import blank_separated, words_of

BLANK = "\x20\x09-\x0d"


def shingles(text):
    words = re.findall(f"[^{BLANK}]+", lowered(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints_follow_edits(spark):
    docs = documents(spark).where("doc_id is not null and doc_id <> 10").dropDuplicates(["doc_id"])
    docs = docs.withColumn("doc_id", docs.doc_id * 700)  # several blocks of ids
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    found = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    assert len(found) == len(rows)
    for (i, text), (_, after) in zip(rows, [*rows[1:], rows[0]]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for other, near in ((edited, found[i].near_edited), (after, found[i].near_next)):
            a, b = shingles(text), shingles(other)
            exact = len(a & b) / len(a | b) if a | b else 1.0
            assert near == pytest.approx(exact, abs=1e-9 if len(a | b) <= 256 else 0.15)
    assert edited_fingerprints(spark.createDataFrame([], SCHEMA)).collect() == []


def test_passages_are_cut_out_but_for_the_first(spark):
    passage = "This made up sentence has clearly more than eight words in it."
    rows = [(1, f"Start. {passage} End."), (2, f"{passage.upper()}\nOther  line."), (3, f"x\nQuite short. {passage} {passage}"), (4, None), (5, "")]
    docs = spark.createDataFrame([(*r, None, "s", 0, "x", 1, "y") for r in rows], SCHEMA)
    found = {r.doc_id: [tuple(x) for x in r.removed] for r in repeated_passages(docs).collect()}
    n = len(passage)
    assert found == {2: [(0, n, 1)], 3: [(15, n, 1), (16 + n, n, 1)]}
    texts = {r.doc_id: r.text for r in without_repeated_passages(docs.withColumn("removed", docs.source)).collect()}
    assert texts == {1: rows[0][1], 2: "\nOther  line.", 3: "x\nQuite short.  ", 4: None, 5: ""}
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_passages_go_wherever_they_stand(spark):
    words = [f"漢w{i}" for i in range(120)]
    passage, listed = " ".join(words[:60]), "\n".join(f"{a} {b}." for a, b in zip(words[60::2], words[61::2]))
    texts = {1: f"Before {passage} after.\n{listed}", 2: f"Ünlike words {passage.upper()} then others.", 3: listed,
             4: " ".join(words[:49]), 5: "Few words.\nIn a row.\nAre taken together.", 6: "Few words. In a row. Are taken together.", 7: "so " * 130}
    docs = spark.createDataFrame([(*r, None, "s", 0, "x", 1, "y") for r in texts.items()], SCHEMA)
    left = {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}
    assert left == texts | {2: "Ünlike words  then others.", 3: "", 6: "", 7: "so " * 50 + " "}
    found = {r.doc_id: [tuple(x) for x in r.removed] for r in repeated_passages(docs).collect()}
    assert found[2] == [(13, len(passage), 1)]


def test_copies_are_compared_by_stretches_of_words():
    text = prose(random.Random(3), 2000)
    copies = pa.array([text, text.upper(), text])
    marks = np.concatenate([repeated._runs(words)[1] for _, words in words_of(copies, blank_separated())])
    table = np.zeros(CELLS, np.uint64)
    np.bitwise_or.at(table, cell_of(marks), np.uint64(1) << (marks & np.uint64(63)))
    assert 0 < sum(len(found[0]) for found in repeated._run_units(copies, table)) < 3 * 2000 / 5


def test_token_counts_are_those_of_greedy_matching(spark, scratch):
    import base64

    pieces = [b" w", b" w0", b"w0", b"00", b"012", b"12", b"1234", b"ord", b" wo", "é".encode(), b"abcde", b"bcd", b"cdx"]
    counter, known = PieceCounter(pieces), {*pieces, *(bytes([b]) for b in range(256))}

    def greedy(word):
        word, n = b" " + word, 0
        while word:
            word = word[next(k for k in range(len(word), 0, -1) if word[:k] in known) :]
            n += 1
        return n

    docs = documents(spark)
    words = {w for r in docs.collect() for w in (r.text or "").encode().split()} | {b"abcdx", b"abcdexbcd", b"12341234012"}
    assert {w: counter[w] for w in words} == {w: greedy(w) for w in words}
    with open(f"{scratch}/pieces", "wb") as out:
        out.writelines(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(pieces))
    found = token_counts(docs, f"{scratch}/pieces").collect()
    expected = [(r.doc_id, len((r.text or "").encode().split()), sum(map(greedy, (r.text or "").encode().split()))) for r in docs.collect()]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_archive_gives_every_page_back(spark, scratch):
    long, bare = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 60, "x" * 999
    pages = [(1, "http://a.example/\r\nX: 1", long), (5, None, long), (3, "u", long), (2, "u", bare), (4, "u", bare), (6, "u", None), (7, "u", ""), (None, "u", long)]
    df = spark.createDataFrame([(*p, "header") for p in pages], "page_id long, url string, html string, address string")
    write_archive(df, f"{scratch}/archive")
    records = read_archive(spark, f"{scratch}/archive")
    assert Counter(bytes(r.payload) for r in records.collect()) == Counter((p[2] or "").encode() for p in pages)
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_digest) for r in record_table(records).collect()}
    for i, _, html in pages:
        kind = ("revisit", 5) if i in (1, 3) else ("response", None)
        assert found[i] == (*kind, hashlib.sha1((html or "").encode()).hexdigest())


def test_mixture_meets_its_targets(spark):
    docs = documents(spark).selectExpr("doc_id", "text", "case when doc_id % 5 = 0 then null else concat('s', doc_id % 5) end source", "1 shard")
    rows = mixture(docs).collect()
    assert len(rows) == docs.count() and sorted(rows, key=str) == sorted(mixture(docs.repartition(5)).collect(), key=str)
    taken, size = defaultdict(int), defaultdict(int)
    for r in rows:
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        assert r.taken <= 2 * r["size"]
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(size.values()))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 3 and target <= 2 * size[source]
    mix = mixed(docs.withColumn("place", docs.shard), Mixture())
    assert mix.columns == ["doc_id", "text", "source", "shard", "place"]
    words = Counter()
    for r in mix.collect():
        words[r.source] += len(re.findall(f"[^{BLANK}]+", r.text or ""))
    assert words == Counter(taken)
    assert mixture(spark.createDataFrame([], SCHEMA)).collect() == []
