"""Small made-up corpora for the tests, with copies, edits and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, items string, group int, id string"


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words):03d}" for _ in range(n))


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def texts(seed=1):
    """Plain texts, near copies of each other, repeated lines, then odd ones."""
    rng = random.Random(seed)
    plain = ["\n".join(prose(rng, rng.choice([4, 7, 12, 30])) for _ in range(6)) for _ in range(12)]
    near = [edited(rng, plain[k % 4], k) for k in range(1, 9)]
    hot = [edited(rng, plain[5], rng.randrange(3)) for _ in range(25)]
    shared = [plain[6] + "\n" + plain[7].split("\n")[3] + "\n" + prose(rng, 20) for _ in range(3)]
    odd = [None, "", "   \n\t", "one", "One", "two words", "two words", "a b c d e", "A b C d e", "ÄÖ ß x\u0085y 漢字 z é è",
           "\n\n", "word " * 3000, plain[0], plain[0].upper(), plain[1] + " ", "x\x00y z\x1cw a b c d"]
    return plain + near + hot + shared + odd


def documents(spark, seed=1):
    """The texts as documents with clashing extra columns; the last rows repeat one, share an id and lack one."""
    rows = [(3 * i + 1, t) for i, t in enumerate(texts(seed))]
    rows += [rows[2], (rows[3][0], rows[4][1]), (None, rows[0][1]), (None, None)]
    random.Random(seed).shuffle(rows)
    return spark.createDataFrame([(*r, None, "s", 0, "x", 1, "y") for r in rows], SCHEMA)
