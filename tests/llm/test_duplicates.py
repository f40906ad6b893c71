"""Shared lines, near duplicates and repeated passages against plain definitions."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import ASCII_LOWER, SCHEMA, documents, rows_of, words

from tillroll.llm.line_dedup import drop_shared_lines
from tillroll.llm.near_duplicates import near_duplicates, sketch
from tillroll.llm.passage_dedup import drop_repeated_passages


def test_shared_lines_stay_in_the_last_document_only(spark):
    docs = documents(spark)
    texts = {r["doc_id"]: r["text"] or "" for r in rows_of(docs)}
    holders = defaultdict(set)

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)

    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    found = rows_of(drop_shared_lines(docs))
    assert len(found) == len(texts) and sum(r["n_dropped"] for r in found) > 10
    for r in found:
        lines = texts[r["doc_id"]].split("\n")
        own = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == r["doc_id"]]
        assert (r["text"], r["n_lines"], r["n_dropped"]) == ("\n".join(own), len(lines), len(lines) - len(own))


def _components(texts, percent):
    sets = {}
    for i, text in texts.items():
        w = words((text or "").translate(ASCII_LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    low = {i: i for i in texts}
    for _ in texts:
        before = dict(low)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
        if low == before:
            return sets, low


def test_near_duplicates_equal_all_pairs(spark):
    docs = documents(spark)
    sets, low = _components({r["doc_id"]: r["text"] for r in rows_of(docs)}, 85)
    found = rows_of(near_duplicates(docs))
    assert len(found) == len(low) > len(set(low.values()))
    for r in found:
        i = r["doc_id"]
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), low[i], low[i] == i)


def test_large_group_of_edited_copies_keeps_links_that_miss_its_first_document(spark):
    rng = np.random.default_rng(1)
    base = [f"w{k}" for k in range(150)]
    texts = {}
    for i in range(300):  # copies with 1 to 12 edits: many are only close to some others
        own = list(base)
        for k in rng.integers(0, 150, rng.integers(1, 13)):
            own[k] = f"e{rng.integers(0, 4)}"
        texts[i] = " ".join(own)
    _, low = _components(texts, 85)
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in rows_of(found)} == low


def test_sketch_fills_every_bin_and_estimates_similarity():
    a, b = np.arange(1, 1001, dtype=np.uint64), np.arange(201, 1201, dtype=np.uint64)
    rows = sketch(np.concatenate([a, b, a[:1]]), np.array([0, 1000, 2000, 2001]), 400)
    assert (rows != np.uint64(2**64 - 1)).all()
    assert abs((rows[0] == rows[1]).mean() - 800 / 1200) < 0.1


def test_repeated_passages_equal_a_count_of_all_windows(spark):
    docs = documents(spark)
    docs = docs.union(docs.limit(3)).union(docs.limit(1).selectExpr("null", "text", "lang", "source", "n_chars", "size", "kept"))
    texts = [(r["doc_id"], words(r["text"])) for r in rows_of(docs)]
    seen = Counter(tuple(w[i : i + 35]) for _, w in texts for i in range(len(w) - 34))
    want = []
    for i, w in texts:
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        want.append((str(i), len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    found = [(str(r["doc_id"]), r["n_words"], r["n_removed"], r["text"]) for r in rows_of(drop_repeated_passages(docs))]
    assert sorted(found) == sorted(want) and sum(x[2] for x in want) > 500


@pytest.mark.parametrize("operator", [drop_shared_lines, near_duplicates, drop_repeated_passages])
def test_empty_table_gives_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
