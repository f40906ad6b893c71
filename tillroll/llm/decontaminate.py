"""Benchmark text inside training documents: a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words, and a window is
the set of its short shingles. A document that contains a window contains all
its shingles, so it is enough to look for the window's rarest one, by how often
each shingle occurs in the corpus. Where a document has it, its place in the
window says where the window would begin; windows that would leave the document
are ruled out, and the rest are verified on all their words.

The benchmark is read in blocks of a fixed number of windows. Each block is
sent to all tasks and takes one pass over the documents, which never shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import ROW, Scratch
from tillroll.llm.words import Words, find_words, mix, powers, runs, slices

#: Every ASCII character but digits and letters stands between words.
BETWEEN = bytes(b for b in range(128) if not chr(b).isalnum())
WINDOW = 10
SHINGLE = 3
BLOCK_WINDOWS = 1_000_000
_FIELDS = "doc_id long, text string, n_words long, n_hit long, hit binary, items array<string>"


def _words(texts: pa.Array, seed: int = 0) -> Words:
    return find_words(texts, BETWEEN, fold_case=True, seed=seed)


def _spans(words: Words, start: np.ndarray, length: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Hashes of word sequences of given lengths."""
    _, down = powers(len(words.hash) + 1)
    return mix((sums[start + length] - sums[start]) * down[start]) ^ length.astype(np.uint64)


def _sums(words: Words) -> np.ndarray:
    up, _ = powers(len(words.hash) + 1)
    sums = np.zeros(len(words.hash) + 1, np.uint64)
    np.cumsum(words.hash * up[: len(words.hash)], out=sums[1:])
    return sums


def _windows(window: int):
    """One row per window and shingle in it; `check` comes from an independent hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, other = _words(part.column("text")), _words(part.column("text"), 1)
            length = np.minimum(words.counts, window)
            first = np.repeat(words.first[:-1], words.counts)
            width = np.repeat(length, words.counts)
            at = np.arange(len(words.hash))
            start = at[at - first + width <= np.repeat(words.counts, words.counts)]
            width, item = width[start], words.text_of_word()[start]
            sums, check = _sums(words), _spans(other, start, width, _sums(other))
            window_hash = _spans(words, start, width, sums)
            short = np.minimum(width, SHINGLE)
            per = width - short + 1
            row = np.repeat(np.arange(len(start)), per)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(per) - per, per)
            shingle = _spans(words, start[row] + offset, short[row], sums)
            columns = [window_hash[row], check[row], shingle]
            yield pa.record_batch(
                [part.column("item_id").take(pa.array(item[row]))]
                + [pa.array(x.view(np.int64)) for x in columns]
                + [pa.array(x, pa.int64()) for x in (width[row], short[row], offset)],
                names=["item_id", "window", "check", "shingle", "width", "short", "offset"],
            )

    return cut


def _shingle_counts(widths: list[int], wanted):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted.value), np.int64)
        for part in slices(batches):
            words = _words(part.column("text"))
            sums = _sums(words)
            for width in widths:
                _, begins = runs(words, width)
                found = _spans(words, begins, np.full(len(begins), width), sums)
                at = np.minimum(np.searchsorted(wanted.value, found), len(total) - 1)
                total += np.bincount(at[wanted.value[at] == found], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch(
            [pa.array(wanted.value[seen].view(np.int64)), pa.array(total[seen])], names=["shingle", "n"]
        )

    return count


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All indices of the ranges low[i]:high[i], each with its i."""
    sizes = high - low
    owner = np.repeat(np.arange(len(low)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]


def _find(index):
    """Mark the words of all windows of the block, and name their items."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = index.value
        for part in slices(batches):
            words = _words(part.column("text"))
            sums, stop = _sums(words), np.repeat(words.first[1:], words.counts)
            starts, rows = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for width in np.unique(block["short"]):
                _, begins = runs(words, int(width))
                found = _spans(words, begins, np.full(len(begins), width), sums)
                at, row = _expand(*(np.searchsorted(block["shingle"], found, side) for side in ("left", "right")))
                start = begins[at] - block["offset"][row]
                owner_first = np.repeat(words.first[:-1], words.counts)[begins[at]]
                fits = (start >= owner_first) & (start + block["width"][row] <= stop[begins[at]]) & (block["short"][row] == width)
                start, row = start[fits], row[fits]
                same = _spans(words, start, block["width"][row], sums) == block["window"][row]
                starts.append(start[same])
                rows.append(row[same])
            start, row = np.concatenate(starts), np.concatenate(rows)
            if len(start):
                other = _words(part.column("text"), 1)
                same = _spans(other, start, block["width"][row], _sums(other)) == block["check"][row]
                start, row = start[same], row[same]
            edge = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + block["width"][row], -1)
            hit = np.cumsum(edge)[:-1] > 0
            owner = words.text_of_word()[start]
            masks, items = part.column("hit").to_pylist(), part.column("items").to_pylist()
            n_hit = part.column("n_hit").to_numpy().copy()
            for i in np.unique(owner):
                own = np.packbits(hit[words.first[i] : words.first[i + 1]])
                own = own if masks[i] is None else own | np.frombuffer(masks[i], np.uint8)
                masks[i], n_hit[i] = own.tobytes(), np.unpackbits(own).sum()
                names = {block["items"][k] for k in np.unique(block["item"][row[owner == i]])}
                items[i] = sorted(names.union(items[i] or ()))
            yield pa.record_batch(
                [part.column("doc_id"), part.column("text"), pa.array(words.counts), pa.array(n_hit)]
                + [pa.array(masks, pa.binary()), pa.array(items, pa.list_(pa.string()))],
                names=["doc_id", "text", "n_words", "n_hit", "hit", "items"],
            )

    return find


def _block_index(spark, texts: DataFrame, block: DataFrame):
    """Broadcast of a block's windows, each under the shingle that is rarest in the corpus."""
    keys = block.select("shingle", "short").distinct().toPandas()
    wanted = spark.sparkContext.broadcast(np.unique(keys["shingle"].to_numpy(np.int64).view(np.uint64)))
    widths = sorted(int(x) for x in keys["short"].unique())
    counts = texts.select("text").mapInArrow(_shingle_counts(widths, wanted), "shingle long, n long")
    counts = counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset", "short")).alias("rarest")
    chosen = block.join(counts, "shingle", "left").groupBy("item_id", "window", "check", "width").agg(rarest)
    rows = chosen.select("item_id", "window", "check", "width", "rarest.*").where("n > 0").toPandas()
    rows["shingle"] = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    rows = rows.sort_values("shingle")
    codes, items = rows["item_id"].factorize()
    index = {k: rows[k].to_numpy(np.int64) for k in ("width", "offset", "short")}
    index |= {k: rows[k].to_numpy(np.int64).view(np.uint64) for k in ("window", "check")}
    return spark.sparkContext.broadcast(index | {"shingle": rows["shingle"].to_numpy(), "item": codes, "items": list(items)})


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Words of each document that lie in a window of `window` words of a benchmark item.

    `docs` needs doc_id and text, `benchmark` item_id and text; other columns are
    ignored. Words are runs of ASCII letters and digits and of non-ASCII
    characters, A-Z lower-cased. An item of fewer words is one window. Texts
    without words, null included, neither hit nor are hit, and items with a null
    item_id count for the hits but have no name.

    Returns, per input row: doc_id, text, n_words, n_hit, hit (a bit for each word, the
    first in the highest bit; null if there is none) and items (ascending
    item_ids as text; null if there are none).
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "decontaminate")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string").alias("text"))
    fields = "item_id string, window long, check long, shingle long, width long, short long, offset long"
    windows = scratch.save("windows", items.distinct().mapInArrow(_windows(window), fields))
    blocks = -(-windows.where("offset = 0").count() // block_windows)
    empty = {"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long")}
    empty |= {"hit": F.lit(None).cast("binary"), "items": F.lit(None).cast("array<string>")}
    marked = texts.withColumns(empty)
    for k in range(max(1, blocks)):
        if k:  # one block's windows at a time are in the tasks' memory
            marked = scratch.save(f"marked-{k}", marked)
            scratch.drop(f"marked-{k - 1}")
        block = windows.where(F.pmod(F.xxhash64("window"), F.lit(max(1, blocks))) == k)
        marked = marked.mapInArrow(_find(_block_index(spark, texts, block)), _FIELDS)
    return marked.withColumn("items", F.filter("items", lambda x: x != ""))


def drop_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark window, with all their columns.

    Each row is judged by its own text; a doc_id may be null or repeated.
    """
    rows = Scratch(docs.sparkSession, "benchmark-rows").number_rows(docs)
    found = find_benchmark_text(rows.select(F.col(ROW).alias("doc_id"), "text"), benchmark)
    hit = found.where("hit is not null").select(F.col("doc_id").alias("hit_row"))
    return rows.join(hit, F.col(ROW) == F.col("hit_row"), "left_anti").drop(ROW)
