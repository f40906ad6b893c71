"""Small invented documents, odd ones included, and plain definitions to compare with."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def prose(rng, n):
    return " ".join(rng.choice("Ran mo tel ÜBer sol vi Kar pé dun lo".split()) + rng.choice("aeiou") * rng.randint(0, 4) for _ in range(n))


def documents(spark, seed=0):
    """Some 120 rows: originals, edited and exact copies, shared lines, and rows that break rules."""
    rng, texts = random.Random(seed), []
    line, passage = "This line is in MANY documents. ", prose(rng, 60)
    for i in range(40):
        text = prose(rng, rng.choice([3, 30, 80, 200]))
        texts.append(text)
        if i % 4 == 0:
            own = text.split(" ")
            own[len(own) // 2] = "changed"
            texts += [" ".join(own), text, text.upper()]
        if i % 3 == 0:
            texts.append(f"{prose(rng, 25)}\n{line if i % 2 else line.lower() + chr(9)}\n{passage if i % 2 else ''} {prose(rng, 25)}")
    texts += [None, "", " \n\t", "one", "a b c d e", "A  b c d\te", "x " * 90, "é" * 400, prose(rng, 6000), "\n\n\n"]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "b", "b", None]), None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(frame):
    return [row.asDict() for row in frame.collect()]
