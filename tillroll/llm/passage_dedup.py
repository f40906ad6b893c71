"""Removal of long passages that occur more than once: seed and extend.

A seed is the 12-word sequence with the least hash among the 24 that start in a
window of 35 words (winnowing), so two copies of a window have the same seed at
the same place. Every window belongs to one seed; the windows of one seed are
consecutive, and the words they cover are its surroundings.

Seeds meet their copies by hash, and only those that two Bloom filters suspect
of having copies are shuffled. From a seed, a match grows to both sides: first
all surroundings are compared as a whole, then, where they differ, window by
window. Both comparisons count equal hashes, so m copies cost m rows, not
m * m pairs. Overlapping windows that match add up to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import Scratch
from tillroll.llm.seen_filter import SeenFilter, repeated_hashes
from tillroll.llm.words import Words, find_words, mix, powers, runs, slices

WINDOW = 35
SEED = 12


def _seeds(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every seed in use: its hash, a hash of its surroundings, its first window and their number; and all windows' hashes."""
    windows, begins = runs(words, window, seed=1)
    empty = np.empty(0, np.int64)
    if not len(begins):
        return empty.view(np.uint64), empty.view(np.uint64), empty, empty, empty.view(np.uint64)
    n = len(words.hash)
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hash * up[:n], out=sums[1:])
    hashed = mix((sums[SEED:] - sums[:-SEED]) * down[: n - SEED + 1], SEED)
    place = np.uint64((1 << int(n).bit_length()) - 1)
    least = (hashed & ~place) | np.arange(len(hashed), dtype=np.uint64)  # ties go to the first
    span, have = window - SEED + 1, 1
    while have < span:
        step = min(have, span - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    seed = (least[begins] & place).astype(np.int64)
    new = np.ones(len(seed), bool)
    new[1:] = (seed[1:] != seed[:-1]) | (begins[1:] != begins[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(seed)))
    start, seed = begins[first], seed[first]
    whole = mix((sums[start + count + window - 1] - sums[start]) * down[start]) ^ mix((count * window + seed - start).astype(np.uint64))
    return hashed[seed], whole, first, count, windows


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a window of `window` words that also starts elsewhere.

    `docs` needs doc_id and text; other columns are ignored. Words are runs of
    characters other than ASCII white space, compared as they are. All windows are
    judged on the input, so no copy stays. Null, empty and shorter texts lose
    nothing. Rows that repeat a whole row lose all words of long enough texts.

    Returns doc_id, text (the words that stay, joined by one space), n_words
    (before) and n_removed, one row per input row.
    """
    if window < 2 * SEED:
        raise ValueError(f"window must be at least {2 * SEED} words")
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "passages")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("doc_id", "text"))  # names a row; doc_id may repeat or be null

    repeated = repeated_hashes(texts.select("text"), lambda part: _seeds(find_words(part.column("text")), window)[0])

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = SeenFilter(cells=repeated.value)
        for part in slices(batches):
            words = find_words(part.column("text"))
            seed, whole, first, count, windows = _seeds(words, window)
            if not len(seed):
                continue
            keep = np.flatnonzero(known.has(seed))
            own = np.repeat(keep, count[keep])
            at = np.zeros(len(keep) + 1, np.int32)
            np.cumsum(count[keep], out=at[1:])
            inside = np.arange(len(own)) - np.repeat(at[:-1], count[keep]) + first[own]
            begins = runs(words, window, seed=1)[1][first[keep]]
            text = words.text_of_word()[begins]
            yield pa.record_batch(
                [
                    part.column("text_hash").take(pa.array(text)),
                    pa.array(begins - words.first[text], pa.int64()),
                    pa.array(seed[keep].view(np.int64)),
                    pa.array(whole[keep].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(at), pa.array(windows[inside].view(np.int64))),
                ],
                names=["text_hash", "start", "seed", "whole", "windows"],
            )

    found = scratch.save(
        "seeds", texts.mapInArrow(suspects, "text_hash long, start long, seed long, whole long, windows array<long>")
    )
    key = ["seed", "whole"]
    distinct = found.groupBy(key).agg(F.count("*").alias("n"))
    distinct = scratch.save("distinct", distinct)
    shared = distinct.groupBy("seed").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).where("total > 1")
    copies = found.select("text_hash", "start", *key, F.size("windows").alias("n_windows")).join(distinct.where("n > 1"), key)
    copies = copies.select("text_hash", "start", "n_windows")

    # One occurrence of each kind of surroundings stands for all of them.
    single = found.join(distinct.where("n = 1"), key).join(shared.where("kinds > 1").select("seed"), "seed")
    many = found.join(distinct.where("n > 1"), key).join(shared.where("kinds > 1").select("seed"), "seed")
    many = many.groupBy(*key, "n").agg(F.first("windows").alias("windows"))
    fields = ["seed", F.posexplode("windows").alias("shift", "window")]
    alone = scratch.save("alone", single.select("text_hash", "start", *fields))
    known = alone.select("seed", "window").union(many.select(*fields).select("seed", "window"))
    again = scratch.save("again", known.groupBy("seed", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    grown = alone.join(again, ["seed", "window"]).select("text_hash", (F.col("start") + F.col("shift")).alias("start"), F.lit(1).alias("n_windows"))
    ranges = copies.union(grown).groupBy(F.col("text_hash").alias("of_text"))
    ranges = scratch.save("ranges", ranges.agg(F.collect_set(F.struct("start", "n_windows")).alias("ranges")))
    scratch.drop("seeds", "distinct", "alone", "again")
    joined = texts.join(ranges, F.col("text_hash") == F.col("of_text"), "left")
    joined = joined.select("doc_id", "text", F.col("ranges.start").alias("starts"), F.col("ranges.n_windows").alias("lengths"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = find_words(part.column("text"))
            starts, lengths = part.column("starts"), part.column("lengths")
            edge = np.zeros(len(words.hash) + 1, np.int64)
            for i in np.flatnonzero(starts.is_valid().to_numpy(False)):
                start = starts[int(i)].values.to_numpy() + words.first[i]
                np.add.at(edge, start, 1)
                np.add.at(edge, start + lengths[int(i)].values.to_numpy() + window - 1, -1)
            stay = np.cumsum(edge)[:-1] == 0
            n_kept = np.diff(np.concatenate([[0], np.cumsum(stay)])[words.first])
            raw, kept = words.data.tobytes(), []
            begin, end = words.start[stay].tolist(), words.end[stay].tolist()
            at = np.concatenate([[0], np.cumsum(n_kept)]).tolist()
            for i in range(len(n_kept)):
                own = slice(at[i], at[i + 1])
                kept.append(b" ".join([raw[a:b] for a, b in zip(begin[own], end[own])]))
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(words.counts), pa.array(words.counts - n_kept)],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    return joined.mapInArrow(rewrite, "doc_id long, text string, n_words long, n_removed long")
