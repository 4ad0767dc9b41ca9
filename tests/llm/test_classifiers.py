"""Held-out accuracy of the two models on small made-up texts."""

import random
import tracemalloc

from llm.corpus import SCHEMA, documents

from ledgerloom.llm import language, toxicity

SOUNDS = {"aa": "ka lo mi ta ne ru", "bb": "sch ein ung zer ach ob", "cc": "eau oi que ment ai ou"}


def sentence(rng, sounds, n):
    return " ".join("".join(rng.choice(sounds.split()) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(lang, sentence(rng, s, rng.randint(5, 80))) for lang, s in SOUNDS.items() for _ in range(60)]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    found = language.identify(frame, language.train(frame.where("doc_id % 4 <> 2"))).collect()
    right = [r.lang_pred == rows[r.doc_id][0] for r in found if r.doc_id % 4 == 2]
    assert sum(right) / len(right) > 0.95 and all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!"), (None, None)], "doc_id long, text string")
    model = language.train(frame)
    assert {(r.lang_pred, r.score) for r in language.identify(odd, model).collect()} == {("und", 0.0)}
    assert len(language.identify(documents(spark), model).collect()) == documents(spark).count()
    nothing = language.train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.identify(frame, nothing).collect()} == {"und"}


def test_what_follows_a_long_opening_is_learned_too(spark):
    rng = random.Random(4)
    opening = "0 1 2 3 4 5 6 7 8 9 " * 400  # longer than most texts, and the same in all languages
    rows = [(i, opening + sentence(rng, SOUNDS[lang], 60), lang) for i in range(120) for lang in SOUNDS]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, sentence(rng, SOUNDS[lang], 30), lang) for i, lang in enumerate([*SOUNDS] * 10)]
    found = {r.doc_id: r.lang_pred for r in language.identify(spark.createDataFrame(new, "doc_id long, text string, lang string"), model).collect()}
    assert sum(found[i] == lang for i, _, lang in new) >= 28


def test_insults_are_found_with_inserted_characters(spark):
    # The insults and the texts around them are made up for the test.
    rng = random.Random(2)
    insults, rows = ["grubnik", "zorflet", "quimpard"], []
    for i in range(400):
        words = sentence(rng, rng.choice([*SOUNDS.values()]), 60).split()
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(insults)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.where("doc_id % 3 <> 1"))
    found = {r.doc_id: r.score for r in toxicity.score(frame, model).collect()}
    right = [(found[i] >= 0.7) == bool(y) for i, _, y in rows if i % 3 == 1]
    assert sum(right) / len(right) > 0.95
    clean = sentence(rng, SOUNDS["aa"], 50)
    odd = [(1, f"{clean} gru.bnik {clean}"), (2, f"{clean} z-orflet"), (3, clean), (4, None), (5, ""), (6, "quimpard")]
    odd = spark.createDataFrame([(*r, None, "s", 0, "x", 1, "y") for r in odd], SCHEMA)
    assert {r.doc_id for r in toxicity.score(odd, model).collect() if r.score >= 0.7} == {1, 2, 6}
    assert {r.doc_id for r in toxicity.below(odd, model, 0.7).collect()} == {3, 4, 5}
    alone = toxicity.train(frame.where("toxic = 0"))
    assert all(0 <= r.score < 0.5 for r in toxicity.score(odd, alone).collect())


def test_samples_hold_each_text_once(spark):
    from ledgerloom.llm.tables import sampled_texts

    rows = spark.createDataFrame([(f"text {i % 5}",) for i in range(100)], "text string")
    assert sorted(sampled_texts(rows, 5)) == [f"text {i}" for i in range(5)]
    assert len(set(sampled_texts(rows, 3))) == 3


def test_training_for_toxicity_takes_little_memory_of_the_driver(spark):
    # The insult and the texts around it are made up for the test.
    rng = random.Random(3)
    rows = [(sentence(rng, rng.choice([*SOUNDS.values()]), 60) + " grubnik" * (i % 2), i % 2) for i in range(300)]
    frame = spark.createDataFrame(rows, "text string, toxic int")
    tracemalloc.start()
    try:
        model = toxicity.train(frame)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.features) > 1000 and most < 10_000_000
