"""Removal of lines that many documents share.

Two Bloom filters find the lines that may occur in several documents. Only
those lines are shuffled, for an exact count of documents by the line itself
and for the choice of the document that keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import Scratch
from tillroll.llm.seen_filter import SeenFilter, repeated_hashes
from tillroll.llm.words import hash_spans, slices, text_bytes

MIN_CHARS = 20
MIN_DOCS = 3


@dataclass
class Lines:
    """Lines of some texts; `first[i]:first[i + 1]` are those of text i. A key is a line without outer white space."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key_start: np.ndarray
    key_end: np.ndarray
    key_chars: np.ndarray
    key_hash: np.ndarray


def find_lines(texts: pa.Array) -> Lines:
    data, at = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([at[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([at[1:], breaks]), kind="stable")
    first = np.searchsorted(breaks, at) + np.arange(len(at))
    solid = np.flatnonzero((data != 32) & ((data < 9) | (data > 13)))
    low, high = np.searchsorted(solid, start), np.searchsorted(solid, end)
    some = high > low
    key_start, key_end = start.copy(), start.copy()
    key_start[some], key_end[some] = solid[low[some]], solid[high[some] - 1] + 1
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    hashed = hash_spans(data, key_start, key_end, fold_case=True)
    return Lines(data, first, start, end, key_start, key_end, chars[key_end] - chars[key_start], hashed)


def _shared_keys(lines: Lines, min_chars: int) -> np.ndarray:
    """One line of each text for every long enough key in it."""
    owner = np.repeat(np.arange(len(lines.first) - 1), np.diff(lines.first))
    long = np.flatnonzero(lines.key_chars >= min_chars)
    order = long[np.lexsort((lines.key_hash[long], owner[long]))]
    new = np.ones(len(order), bool)
    new[1:] = (lines.key_hash[order][1:] != lines.key_hash[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    return order[new]


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Drop lines found in at least `min_docs` documents, except in the largest doc_id.

    `docs` needs doc_id and text; other columns are ignored. Lines are compared
    without outer ASCII white space and with A-Z lower-cased; keys under
    `min_chars` characters always stay. Null and empty texts are one empty line.
    Rows with one doc_id are one document; a null doc_id ranks below all others.

    Returns doc_id, text (the lines that stay, joined by newlines), n_lines
    (before dropping) and n_dropped, one row per input row.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "line-dedup")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def hashes(part: pa.RecordBatch) -> np.ndarray:
        lines = find_lines(part.column("text"))
        return lines.key_hash[_shared_keys(lines, min_chars)]

    seen = repeated_hashes(texts.select("text"), hashes)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = SeenFilter(cells=seen.value)
        for part in slices(batches):
            lines = find_lines(part.column("text"))
            chosen = _shared_keys(lines, min_chars)
            chosen = chosen[repeated.has(lines.key_hash[chosen])]
            owner = np.searchsorted(lines.first, chosen, "right") - 1
            keys = [lines.data[a:b].tobytes().lower() for a, b in zip(lines.key_start[chosen], lines.key_end[chosen])]
            yield pa.record_batch(
                [part.column("doc_id").take(pa.array(owner)), pa.array(keys, pa.binary()), pa.array(lines.key_hash[chosen].view(np.int64))],
                names=["doc_id", "line", "hash"],
            )

    found = scratch.save("suspects", texts.mapInArrow(suspects, "doc_id long, line binary, hash long"))
    holders = found.select("line", "doc_id").distinct().groupBy("line")
    shared = scratch.save(
        "shared", holders.agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_docs)
    )
    dropped = found.join(shared, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    dropped = dropped.groupBy(F.col("doc_id").alias("from_doc")).agg(F.collect_set("hash").alias("drop"))
    joined = texts.join(dropped, F.col("doc_id").eqNullSafe(F.col("from_doc")), "left").select("doc_id", "text", "drop")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lines = find_lines(part.column("text"))
            counts = np.diff(lines.first)
            drops = part.column("drop")
            dropped = np.zeros(len(lines.start), bool)
            for i in np.flatnonzero(drops.is_valid().to_numpy(False)):
                own = slice(lines.first[i], lines.first[i + 1])
                gone = drops[int(i)].values.to_numpy().view(np.uint64)
                dropped[own] = np.isin(lines.key_hash[own], gone) & (lines.key_chars[own] >= min_chars)
            n_dropped = np.add.reduceat(dropped, lines.first[:-1], dtype=np.int64)
            kept = part.column("text").fill_null("").to_pylist()
            for i in np.flatnonzero(n_dropped):
                stay = ~dropped[lines.first[i] : lines.first[i + 1]]
                kept[i] = "\n".join(x for x, y in zip(kept[i].split("\n"), stay) if y)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(n_dropped)],
                names=["doc_id", "text", "n_lines", "n_dropped"],
            )

    return joined.mapInArrow(rewrite, "doc_id long, text string, n_lines long, n_dropped long")
