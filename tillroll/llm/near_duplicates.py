"""Near-duplicate documents: fast similarity sketches, banding, exact check.

A document is the set of its distinct 5-word shingles. Its sketch comes from
rounds of hashed bin placement: in each round every shingle falls into one bin
with a random value, and a bin keeps the least value of the earliest round that
reached it. As many more rounds put all shingles into one bin each, so every
bin fills, and the share of equal bins estimates the Jaccard similarity with
the concentration of independent samples, also for tiny sets.

Documents that share a band of bins are candidates. They are compared in two
steps, so that a group of m copies never costs m * m rows:

1. Equal sets become one class. Each class is compared with the first and the
   last class of its buckets; confirmed links join into components.
2. Only buckets that still hold several components are compared whole, as
   pairs of bounded blocks. A task intersects two blocks by matrix products and
   returns a few links that connect the same classes.

All links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.scratch import Scratch
from tillroll.llm.words import Words, find_words, mix, runs, slices

SHINGLE = 5
BINS = 80
BAND = 4  # at similarity 0.85 a pair misses all 20 bands once in some 2.5 million, at 0.8 in some 38,000
BLOCK = 128
_UNSET = np.uint64(2**64 - 1)


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and where each text's begin."""
    hashed, begins = runs(words, SHINGLE)
    owner = words.text_of_word()
    texts = owner[begins]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    for i in short:  # fewer words than a shingle: the whole sequence is one
        sequence = words.hash[words.first[i] : words.first[i + 1]]
        value = np.uint64(len(sequence))
        for h in sequence:
            value = mix(np.array([value ^ h]), 7)[0]
        hashed, texts = np.append(hashed, value), np.append(texts, i)
    order = np.lexsort((hashed, texts))
    hashed, texts = hashed[order], texts[order]
    new = np.ones(len(hashed), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (texts[1:] != texts[:-1])
    hashed, texts = hashed[new], texts[new]
    return hashed, np.searchsorted(texts, np.arange(len(words.counts) + 1))


def sketch(shingles: np.ndarray, first: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of `bins` values per set; a row of an empty set stays unset."""
    sizes = np.diff(first)
    table = np.full((len(sizes), bins), _UNSET)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    for turn in range(2 * bins):
        if not len(rows):
            break
        hashed = mix(shingles, 1000 + turn)
        at = ((hashed >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32) if turn < bins else np.uint64(turn - bins)
        value = (np.uint64(turn) << np.uint64(52)) | (mix(hashed) >> np.uint64(12))
        np.minimum.at(table.reshape(-1), rows * bins + np.asarray(at).astype(np.int64), value)
        open_rows = (table == _UNSET).any(axis=1)[rows]
        rows, shingles = rows[open_rows], shingles[open_rows]
    return table


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        shingles, first = shingle_sets(find_words(part.column("text"), fold_case=True))
        sizes = np.diff(first)
        table = sketch(shingles, first).reshape(len(sizes), -1, BAND)
        bands = np.zeros(table.shape[:2], np.uint64)
        for k in range(BAND):
            bands = mix(bands ^ table[:, :, k], k)
        bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64))
        sums = np.zeros((2, len(shingles) + 1), np.uint64)
        for k in range(2):  # two sums over a set tell whether sets are equal
            np.cumsum(mix(shingles, 50 + k), out=sums[k, 1:])
        low, high = sums[:, first[1:]] - sums[:, first[:-1]]
        at = np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32)
        yield pa.record_batch(
            [
                part.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(low.view(np.int64)),
                pa.array(high.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(at), pa.array(bands.reshape(-1).view(np.int64))),
            ],
            names=["doc_id", "n_shingles", "set_low", "set_high", "bands"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        shingles, first = shingle_sets(find_words(part.column("text"), fold_case=True))
        packed = pa.Array.from_buffers(
            pa.large_binary(), len(first) - 1, [None, pa.py_buffer((first * 8).astype(np.int64)), pa.py_buffer(shingles)]
        )
        yield pa.record_batch([part.column("doc_id"), packed.cast(pa.binary())], names=["doc_id", "shingles"])


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a_set"), batch.column("b_set")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.concatenate([a, b])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _shared(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets in `a` with all in `b`, column block by block."""
    counts = np.zeros((len(a), len(b)), np.float64)
    flat = [np.concatenate(x) for x in (a, b)]
    rows = [np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (a, b)]
    common = np.intersect1d(flat[0], flat[1])
    for begin in range(0, len(common), 1 << 14):
        part = common[begin : begin + (1 << 14)]
        sides = []
        for values, row, n in zip(flat, rows, (len(a), len(b))):
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[at] == values
            side = np.zeros((n, len(part)), np.float32)
            side[row[hit], at[hit]] = 1
            sides.append(side)
        counts += sides[0] @ sides[1].T
    return counts


def _block_links(percent: int):
    """Links between two blocks of a bucket, thinned to those that join components."""

    def links(table: pa.Table) -> pa.Table:
        ids, side = table.column("doc_id").to_numpy(), table.column("side").to_numpy()
        group = np.unique(table.column("component").to_numpy(), return_inverse=True)[1]
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        left, right = (np.flatnonzero(side == k) for k in (0, 1))
        right = right if len(right) else left
        shared = _shared([sets[i] for i in left], [sets[i] for i in right])
        size = np.array([len(s) for s in sets])
        linked = 100 * shared >= percent * (size[left][:, None] + size[right][None, :] - shared)
        linked &= group[left][:, None] != group[right][None, :]
        found = []
        for i, j in zip(*np.nonzero(linked)):
            x, y = left[i], right[j]
            if group[x] != group[y]:
                found.append((ids[x], ids[y]))
                group[group == group[y]] = group[x]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return links


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Component of each document under links of at least `percent` % similarity.

    `docs` needs doc_id (long) and text; other columns are ignored. Words are
    runs of characters other than ASCII white space, with A-Z lower-cased. A text
    of fewer than five words is one shingle; null, empty and blank texts have
    none and link with nothing. Rows that repeat a doc_id count as one document
    if their texts are similar; a null doc_id stays apart, as its own component.

    Returns one row per input row: doc_id, n_shingles, component_id (smallest
    doc_id reachable over links), kept (whether the row is that document).
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = scratch.save(
        "sketches",
        texts.mapInArrow(_sketches, "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>"),
    )
    key = ["set_low", "set_high", "n_shingles"]
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = scratch.save("classes", usable.groupBy(key).agg(F.min("doc_id").alias("doc_id"), F.min("bands").alias("bands")))

    members = classes.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"), F.count("*").alias("n"))
    buckets = scratch.save("buckets", buckets.where("n > 1"))
    members = scratch.save("members", members.join(buckets, "bucket"))
    ends = F.explode(F.array("lowest", "highest")).alias("b")
    pairs = scratch.save(
        "pairs",
        members.select("doc_id", ends)
        .where("doc_id != b")
        .select(F.least("doc_id", "b").alias("b"), F.greatest("doc_id", "b").alias("a"))
        .distinct(),
    )
    wanted = members.select("doc_id").distinct()
    sets = scratch.save(
        "sets",
        texts.join(wanted, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .mapInArrow(_full_sets, "doc_id long, shingles binary"),
    )
    a_sets, b_sets = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"{k}_set")) for k in "ab")
    links = scratch.save("links", pairs.join(a_sets, "a").join(b_sets, "b").mapInArrow(_confirm(percent), "a long, b long"))
    found = components(scratch, links, "first")

    named = members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    named = named.select("bucket", "doc_id", "n", F.coalesce("low", "doc_id").alias("component"))
    split = named.where("n > 3").groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    split = split.where("x != y").select("bucket")
    more = _links_within(scratch, named.join(split, "bucket"), sets, percent)
    found = components(scratch, links.union(more), "all")

    joined = classes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    joined = joined.select(*key, F.coalesce("low", "doc_id").alias("component_id"))
    result = scratch.save(
        "result",
        sketches.select("doc_id", *key)
        .join(joined, key, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))),
    )
    scratch.drop(*(scratch.written - {"result"}))
    return result


def _links_within(scratch: Scratch, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links inside whole buckets: every pair of blocks is one bounded task group."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select(
        "bucket",
        "doc_id",
        "component",
        F.least("own", "other").alias("i"),
        F.greatest("own", "other").alias("j"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
    )
    grouped = dealt.join(sets, "doc_id").groupBy("bucket", "i", "j")
    return scratch.save("more", grouped.applyInArrow(_block_links(percent), "a long, b long"))
