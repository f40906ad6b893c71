"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, then of their doc_id, so equal
texts lie together. To cut that order into shards, bytes below candidate
boundaries are counted exactly over all partitions; each round probes 4096 finer
boundaries inside the ranges that still hold a cut, until every cut is within
tolerance. Only then do the documents move, once.

The driver sees at most 4096 sums per cut and round. A text so frequent that it
would unbalance the shards is cut by doc_id, which later probes reach by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.scratch import Scratch

TOLERANCE = 0.002
_DIGIT = 12  # bits that one round resolves
_DIGITS = 4  # rounds for each of the two hashes
_BINS = 1 << 16


def _hash48(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _DIGIT * _DIGITS)


def _find_cuts(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Lower ends of shards 1, 2, ... as numbers of 2 * _DIGITS digits; `keys` has high, low and size."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack, base = tolerance * total / shards, 1 << _DIGIT
    cuts: dict[int, int] = {}
    open_cuts = {k: (0, 0) for k in range(1, shards)}  # the digits found so far as one number, and the bytes below
    for depth in range(1, 2 * _DIGITS + 1):
        if not open_cuts:
            break
        finer = _DIGIT * (_DIGITS - depth % _DIGITS) % (_DIGIT * _DIGITS)
        part = F.shiftrightunsigned("high" if depth <= _DIGITS else "low", finer)
        prefix, inside = F.shiftrightunsigned(part, _DIGIT), F.lit(True)
        if depth > _DIGITS:
            mask = (1 << _DIGIT * (depth - 1 - _DIGITS)) - 1
            pairs = {(p >> _DIGIT * (depth - 1 - _DIGITS), p & mask) for p, _ in open_cuts.values()}
            inside = F.struct("high", prefix).isin([F.struct(F.lit(a).cast("long"), F.lit(b).cast("long")) for a, b in pairs])
        else:
            inside = prefix.isin(sorted({p for p, _ in open_cuts.values()}))
        high = F.col("high") if depth > _DIGITS else F.lit(0)
        counted = keys.where(inside).groupBy(high.alias("high"), part.alias("part")).agg(F.sum("size").alias("size"))
        sums: dict[int, list[tuple[int, int]]] = {}
        for row in sorted(counted.collect()):
            number = row.high * (1 << _DIGIT * max(0, depth - _DIGITS)) + row.part
            sums.setdefault(number // base, []).append((number, row["size"]))
        rest = _DIGIT * (2 * _DIGITS - depth)
        for k, (known, below) in list(open_cuts.items()):
            goal = total * k / shards
            for number, size in sums.get(known, []):
                if below + size >= goal:
                    break
                below += size
            else:
                cuts[k] = 0 if not total else (known + 1) * base << rest
                del open_cuts[k]
                continue
            under, over = goal - below, below + size - goal
            if min(under, over) <= slack or depth == 2 * _DIGITS:
                cuts[k] = (number if under <= over else number + 1) << rest
                del open_cuts[k]
            else:
                open_cuts[k] = (number, below)
    return [cuts[k] for k in range(1, shards)]


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = TOLERANCE) -> DataFrame:
    """Deal documents to shards of nearly equal bytes, each with gapless slots from 0.

    `docs` needs doc_id and text. A document's size is its text's UTF-8 bytes plus one;
    a null text has none. Equal texts share a shard unless that would unbalance it.
    Slots follow a hash of the doc_id, so a shard reads in random order. Repeated rows
    each get their own slot.

    Returns the columns of `docs` and size, shard, slot; columns of `docs` with these
    names are replaced.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    high, low = _hash48(text), _hash48(F.lit(1), F.col("doc_id"))
    keys = scratch.save("keys", docs.select(high.alias("high"), low.alias("low"), size.alias("size")))
    width = _DIGIT * _DIGITS
    shard: Column = F.lit(0)
    for cut in _find_cuts(keys, shards, tolerance):
        a, b = F.lit(cut >> width), F.lit(cut & ((1 << width) - 1))
        shard = shard + ((F.col("high") > a) | ((F.col("high") == a) & (F.col("low") >= b))).cast("int")
    per_shard = max(1, _BINS // shards)
    place = F.pmod(F.col("low"), F.lit(per_shard))

    counts = keys.groupBy(shard.alias("in_shard"), place.alias("in_bin")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("in_shard").orderBy("in_bin").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("in_shard", "in_bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = scratch.save("counts", counts)

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c not in ("size", "shard", "slot")]).alias("row"), size.alias("size"), high.alias("high"), low.alias("low"))
    rows = rows.select("row", "size", "high", "low", shard.alias("shard"), place.alias("bin"))
    rank = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("low", "high")) - 1
    dealt = rows.withColumn("rank", rank)
    # At most _BINS rows, or one for each shard if there are more.
    dealt = dealt.join(F.broadcast(counts), (F.col("shard") == F.col("in_shard")) & (F.col("bin") == F.col("in_bin")))
    return dealt.select("row.*", "size", "shard", (F.col("before") + F.col("rank")).alias("slot"))
