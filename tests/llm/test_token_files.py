"""Packed ids come back as they were, and are those of the tokenizer over whole texts."""

import json
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from llm.corpus import SCHEMA, documents
from tokenizers import Tokenizer

from ledgerloom.llm.token_files import default_tokenizer, pack, read_tokens, unpack, write_tokens

WIDTHS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 300)), max_size=8)


@settings(max_examples=150, deadline=None)
@given(WIDTHS, st.randoms(use_true_random=False))
def test_any_values_come_back(widths, rng):
    values = np.array([rng.getrandbits(bits) if bits else 0 for bits, times in widths for _ in range(times)], np.uint64)
    data = pack(values)
    assert len(data) % 8 == 0 and unpack(data).tolist() == values.tolist()
    start, stop = sorted((rng.randint(0, len(values)), rng.randint(0, len(values) + 2)))
    assert unpack(data, start, stop).tolist() == values[start:stop].tolist()


def check(docs, path, folder):
    write_tokens(docs, folder, path, 2)
    found = read_tokens(docs.sparkSession, folder).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    expected = sorted((r.doc_id is not None, r.doc_id or 0, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in docs.collect())
    assert sorted((r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    at = 0
    for r in found:
        assert r.start == at
        at += len(r.ids) // 4
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))


def test_files_hold_the_ids_of_whole_texts_in_order(spark, scratch):
    rng = random.Random(1)
    odd = ["It's  'll x", "été, ÉTÉ. ßÿ", "<|endoftext|> a", "12 3rd!? x?!.", "a b c\u0085d", "ǅ ΣΣ İx, fiﬁ µ"]
    rows = [(1000 + i, t, None, "s", 0, "x", 1, "y") for i, t in enumerate([*odd, " ".join(f"{rng.choice('aeiou')}{i}éb." for i in range(70_000))])]
    docs = documents(spark).unionByName(spark.createDataFrame(rows, SCHEMA))
    check(docs, default_tokenizer(), f"{scratch}/words")


def test_vocabularies_that_see_white_space(spark, scratch):
    # A made-up vocabulary of characters that keeps spaces.
    with open(f"{scratch}/characters.json", "w") as out:
        model = {"type": "WordLevel", "vocab": {c: i + 3 for i, c in enumerate(" abcdeotwnrs?")}, "unk_token": "?"}
        split = {"type": "Split", "pattern": {"Regex": "."}, "behavior": "Isolated", "invert": False}
        json.dump({"version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None, "pre_tokenizer": split,
                   "post_processor": None, "decoder": None, "model": model}, out)
    check(documents(spark), f"{scratch}/characters.json", f"{scratch}/ids")


def test_no_rows(spark, scratch):
    write_tokens(spark.createDataFrame([], SCHEMA), f"{scratch}/none", default_tokenizer(), 2)
    assert read_tokens(spark, f"{scratch}/none").collect() == []
