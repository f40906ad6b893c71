"""Mixing sources to target weights by Sainte-Lague apportionment.

Targets are tokens per source: shares of a budget by weight, where no source
gives more than `passes` times its size and the rest is shared again by weight.

Tokens are handed out in blocks of equal size, as many as the budget holds. The
k-th block of a source with target t has the quotient t / (2k - 1), and the blocks
with the highest quotients of all sources are taken. A source has
floor(t / d + 1/2) blocks with a quotient of d / 2 or more, so quotas need no ranking
of blocks: a search finds the divisor d at which they add up to the wanted number.
Every output shard takes the next range of quotients, which gives it whole blocks
of every source in nearly the mix's own proportions.

Then a source's documents are laid end to end in a seeded random order, and its
quotas are consecutive stretches of that line, which starts again at its end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.scratch import Scratch
from tillroll.llm.words import find_words, slices

WORD = r"[^\x20\x09-\x0D]++"
BLOCK_WORDS = 32
SHARDS = 16
_BINS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, passes: float) -> DataFrame:
    """Targets of sources; `sizes` has one row per source: source, source_size.

    Sources in code point order, null last, have the given weights in turn. They
    share `budget` times the total size; a target above `passes` times its source's
    size stops there, and what is over is shared by weight among the others.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    weighted = weighted.withColumn("most", F.lit(float(passes)) * F.col("source_size"))
    every, before = Window.partitionBy(), Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = before.rowsBetween(Window.unboundedPreceding, -1)

    def rest(total, taken):
        return total - F.coalesce(taken, F.lit(0.0))

    total = F.lit(float(budget)) * F.sum("source_size").over(every)
    level = rest(total, F.sum("most").over(before)) / rest(F.sum("weight").over(every), F.sum("weight").over(before))
    full = weighted.withColumn("total", total).withColumn("full", F.col("most") <= level * F.col("weight"))
    shared = rest(F.col("total"), F.sum(F.when(F.col("full"), F.col("most"))).over(every))
    among = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    return full.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * shared / among)).select(
        "source", "source_size", "target"
    )


def find_divisors(claims: DataFrame, totals: Sequence[int]) -> list[float]:
    """For each total, the divisor at which the rounded quotients of column `claim` add up to it.

    Every step counts the blocks at many divisors in one pass over the sources.
    """
    facts = claims.agg(F.count("*"), F.sum("claim"), F.max("claim")).first()
    low = np.array([facts[1] / (n + facts[0]) for n in totals])  # enough blocks here
    high = np.full(len(totals), 2.0 * facts[2] + 1)  # none here
    wanted = np.array(totals, np.float64)
    found = np.where(wanted > 0, np.nan, np.inf)

    for _ in range(12):
        if not np.isnan(found).any():
            break
        tried = low[:, None] + (high - low)[:, None] * np.linspace(0, 1, 65)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(tried.shape)
            for batch in batches:
                for claim in np.array_split(batch.column("claim").to_numpy(), batch.num_rows // 512 + 1):
                    total += np.floor(claim[:, None, None] / tried + 0.5).sum(axis=0)
            yield pa.record_batch([pa.array([total.reshape(-1)])], names=["blocks"])

        parts = claims.select("claim").mapInArrow(count, "blocks array<double>").collect()
        blocks = np.sum([part.blocks for part in parts], axis=0).reshape(tried.shape)
        for j in range(len(totals)):
            at = int(np.searchsorted(-blocks[j], -wanted[j], "right"))  # first divisor with too few blocks
            if blocks[j, at - 1] == wanted[j]:
                found[j] = tried[j, at - 1]
            low[j], high[j] = tried[j, at - 1], tried[j, min(at, 64)]
    return [float(x) for x in np.where(np.isnan(found), high, found)]


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    passes: int = 2,
    shards: int = SHARDS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Choose words of all documents so that each source comes near its target.

    `docs` needs doc_id, source and text; other columns are ignored. Words are runs
    of characters other than ASCII white space; texts without words, null included,
    have size 0. A null source is a source of its own. `block_words` is the most words
    of a block; small sources make blocks smaller. Equal rows and seeds always
    give the same mix; rows that repeat a doc_id are chosen one by one.

    Returns one row per input row: doc_id, size, source_size, target, taken (words
    taken, repeats counted) and pieces, an array of (shard, copy, from_word, n_words),
    then the columns of `docs` named in `keep`.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "mix")
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = scratch.save(
        "sized",
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            key.alias("key"),
            F.pmod(key, F.lit(_BINS)).cast("int").alias("bin"),
            *keep,
        ),
    )
    bins = scratch.save("bins", sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size")))
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, budget, passes)
    # Sources of equal claim would get their blocks all at once; a trace of their name's hash parts them.
    trace = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 50)
    targets = scratch.save("targets", targets.withColumn("claim", F.col("target") * (1 + trace)))
    whole = targets.where("target > 0").agg(F.sum("target").alias("all"), F.min("target").alias("least")).first()
    # The smallest source gets its share to a few per cent.
    block = max(1, min(block_words, int((whole["least"] or 0) // 16)))
    divisors = [float("inf")] * (shards + 1)
    if whole["all"]:
        totals = [round(whole["all"] * j / (shards * block)) for j in range(shards + 1)]
        divisors = find_divisors(targets, totals)
    bounds = F.transform(
        F.array(*map(F.lit, divisors)),
        lambda d: F.least(F.floor(F.col("claim") / d + 0.5) * block, F.col("source_size") * passes),
    )
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    places = bins.withColumn("bin_start", F.coalesce(F.sum("bin_size").over(before), F.lit(0)))
    targets = targets.withColumn("bounds", bounds).drop("claim").withColumnRenamed("source", "of_source")
    places = places.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    places = places.withColumnRenamed("bin", "of_bin").drop("source", "bin_size")
    places = scratch.save("places", places)
    inside = Window.partitionBy("source", "bin").orderBy("key", "doc_id", "size", *keep).rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("shift", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(places, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bin") == F.col("of_bin")))
    placed = placed.withColumn("start", F.col("bin_start") + F.col("shift"))

    def piece(copy, shard):
        start = F.col("start") + copy * F.col("source_size")
        low = F.greatest(start, F.element_at("bounds", shard + 1))
        high = F.least(start + F.col("size"), F.element_at("bounds", shard + 2))
        return F.struct(
            shard.alias("shard"), copy.alias("copy"), (low - start).alias("from_word"), (high - low).alias("n_words")
        )

    copies, each = F.sequence(F.lit(0), F.lit(passes - 1)), F.sequence(F.lit(0), F.lit(shards - 1))
    pieces = F.flatten(F.transform(copies, lambda copy: F.transform(each, lambda shard: piece(copy, shard))))
    placed = placed.withColumn("pieces", F.filter(pieces, lambda x: x["n_words"] > 0))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, x: total + x["n_words"])
    return placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "pieces", *keep)


def cut_pieces(docs: DataFrame, mixed: DataFrame, on: str = "doc_id") -> DataFrame:
    """The mix as documents: the columns of `docs`, one row per piece taken.

    A piece that is a whole document has its text unchanged; others have the text
    from their first to their last word. The column `on` of both tables must name one
    row; null is a name too.
    """
    # Names that no table has: all columns of the documents pass through.
    of_doc, cuts = "__of_doc__", ["__from_word__", "__n_words__", "__whole__"]
    pieces = mixed.select(F.col(on).alias(of_doc), F.col("size"), F.explode("pieces").alias("piece"))
    values = F.col("piece.from_word"), F.col("piece.n_words"), F.col("piece.n_words") == F.col("size")
    pieces = pieces.select(of_doc, *(value.alias(name) for value, name in zip(values, cuts)))
    rows = docs.join(pieces, docs[on].eqNullSafe(pieces[of_doc])).drop(of_doc)
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, texts = find_words(part.column("text")), part.column("text").to_pylist()
            for i, (begin, count, whole) in enumerate(zip(*(part.column(c).to_pylist() for c in cuts))):
                if not whole:
                    first = words.first[i] + begin
                    texts[i] = words.data[words.start[first] : words.end[first + count - 1]].tobytes().decode()
            columns = [pa.array(texts, pa.string()) if c == "text" else part.column(c) for c in names]
            yield pa.record_batch(columns, names=names)

    return rows.mapInArrow(cut, docs.schema)
