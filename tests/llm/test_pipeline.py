"""Stages of the corpus pipeline."""

import random
from collections import Counter

import corpus_pipeline
from corpus import SCHEMA, prose, rows_of, words


def table(spark, texts):
    """Documents of one source from (doc_id, text)."""
    return spark.createDataFrame([(i, text, "en", "a", None, "", "") for i, text in texts], SCHEMA)


def test_one_of_two_documents_similar_by_82_percent_stays(spark):
    own = [f"w{k}" for k in range(104)]
    edited = own[:95]
    edited[40] = "changed"  # 86 of 105 shingles are shared
    docs = table(spark, [(1, " ".join(own)), (2, " ".join(edited)), (3, prose(random.Random(1), 80))])
    assert {r["doc_id"] for r in rows_of(corpus_pipeline.keep_one_of_similar(spark, docs, ""))} == {1, 3}


def test_stages_judge_rows_with_null_and_repeated_ids_one_by_one(spark, tmp_path):
    rng = random.Random(2)
    good = [prose(rng, 60) for _ in range(6)]
    leaked = prose(rng, 60)
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    once = [(None, good[0]), (None, good[1]), (7, good[2]), (7, good[3]), (8, good[4])]
    bad = [(None, "too short"), (7, "short too")]

    def after(stage, rows):
        return Counter((r["doc_id"], r["text"]) for r in rows_of(stage(spark, table(spark, rows), str(tmp_path))))

    repeated = once + [(8, good[4])] * 3 + [(None, good[0])]
    assert after(corpus_pipeline.keep_good_quality, repeated + bad) == Counter(repeated)
    assert after(corpus_pipeline.keep_one_of_similar, repeated + [(None, good[2])]) == Counter(once)
    assert after(corpus_pipeline.drop_benchmark, repeated + [(None, leaked), (7, leaked)]) == Counter(repeated)

    taken = rows_of(corpus_pipeline.mix(spark, table(spark, repeated), ""))
    n_words = Counter()
    for r in taken:
        n_words[r["doc_id"]] += len(words(r["text"]))
    assert abs(sum(n_words.values()) - 1.5 * 60 * len(repeated)) <= 32
    assert all(60 * n <= n_words[i] <= 120 * n for i, n in Counter(i for i, _ in repeated).items())
    dealt = rows_of(corpus_pipeline.shard(spark, table(spark, repeated), ""))
    assert Counter((r["doc_id"], r["text"]) for r in dealt) == Counter(repeated)
    assert len({(r["shard"], r["slot"]) for r in dealt}) == len(repeated)


def test_run_keeps_all_columns_and_leaves_one_written_table(spark, tmp_path):
    rng = random.Random(5)
    leaked = prose(rng, 60)
    texts = [prose(rng, 60) for _ in range(30)] + [leaked, "too short", None]
    rows = [(i, text, "en", "a", 7, "", "") for i, text in enumerate(texts + texts[:9])]
    docs = spark.createDataFrame(rows, SCHEMA.replace("n_chars", "n_words")).withColumnRenamed("kept", "whole")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    made = []

    class Watched(corpus_pipeline.Scratch):
        def __init__(self, *args):
            super().__init__(*args)
            made.append(self)

    corpus_pipeline.Scratch, plain = Watched, corpus_pipeline.Scratch
    try:
        result = corpus_pipeline.run(spark, str(tmp_path))
    finally:
        corpus_pipeline.Scratch = plain
    found = rows_of(result)
    assert set(docs.columns) < set(result.columns) and {r["n_words"] for r in found} == {7}
    assert {r["text"] for r in found if len(words(r["text"])) == 60} <= set(texts[:30])
    assert abs(sum(len(words(r["text"])) for r in found) - 1.5 * 60 * 30) <= 32
    assert [sorted(s.written) for s in made if s.written] == [["stage-4"]]


def test_run_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
