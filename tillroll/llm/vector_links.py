"""Near-duplicate vectors: exact range join in the metric space of angles.

Vectors of one label whose cosine is high enough are linked. Pivots cut each
large label into cells: a vector's home is the cell of its nearest pivot. A
vector within angle r of a home vector of another cell must, by the triangle
inequality, lie within 2 r of being that cell's own, and within r of the cell's
radius; it is copied to the cells where both hold. Every home vector so meets
all its partners inside its cell, and cells are joined independently, as pairs
of bounded blocks.

Equal directions are one class, counted once, so copies are never compared with
each other. A block returns the number of partners of each vector and only as
many links as hold its components together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.scratch import ROW, Scratch

CELL_ROWS = 4096
MOST_PIVOTS = 4096  # bounds what every task holds; beyond it cells grow, and have more blocks
_SLACK = 1e-6  # radians, above the rounding of arccos near 1


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale vectors to length one, as packed doubles."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.list_value_length(batch.column("embedding")).to_numpy()
        first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        flat = flat / np.repeat(np.maximum.reduceat(np.abs(flat), first[:-1]), sizes)
        flat /= np.repeat(np.sqrt(np.add.reduceat(flat * flat, first[:-1])), sizes)
        packed = pa.Array.from_buffers(
            pa.large_binary(), len(sizes), [None, pa.py_buffer(first * 8), pa.py_buffer(np.ascontiguousarray(flat + 0.0))]
        )
        yield pa.record_batch([batch.column(ROW), batch.column("space"), packed.cast(pa.binary())], names=[ROW, "space", "unit"])


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _cells(pivots: dict[str, np.ndarray], reach: float, radius: dict[str, np.ndarray] | None = None):
    """Home cell and angle of each vector or, once the cells' radius is known, all cells it belongs to."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = np.array([s if s in pivots else "" for s in batch.column("space").to_pylist()], object)
            for space in set(spaces):  # all spaces of one cell go together, however many there are
                part = batch.filter(pa.array(spaces == space))
                angles = np.zeros((part.num_rows, 1))
                if space in pivots:
                    angles = np.arccos(np.clip(_matrix(part.column("unit")) @ pivots[space].T, -1, 1))
                home, nearest = angles.argmin(axis=1), angles.min(axis=1)
                if radius is None:
                    at, cell = np.arange(part.num_rows), home
                else:
                    within = angles <= nearest[:, None] + 2 * reach + _SLACK
                    if space in pivots:
                        within &= angles <= radius[space] + reach + _SLACK
                    within[np.arange(part.num_rows), home] = True
                    at, cell = np.nonzero(within)
                yield pa.record_batch(
                    [*part.take(pa.array(at)).columns, pa.array(cell, pa.int32()), pa.array(nearest[at]), pa.array(cell == home[at])],
                    names=[*part.schema.names, "cell", "angle", "home"],
                )

    return deal


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) that connect what all links connect."""
    rows, columns, found = linked.any(axis=1), linked.any(axis=0), []
    for start in np.flatnonzero(rows):
        waiting = [start] if rows[start] else []
        rows[start] = False
        while waiting:
            row = waiting.pop()
            for column in np.flatnonzero(linked[row] & columns):
                columns[column] = False
                more = np.flatnonzero(linked[:, column] & rows)
                rows[more] = False
                found += [(row, column), *((r, column) for r in more)]
                waiting += list(more)
    return found


def _compare(cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        side, node, n = (table.column(c).to_numpy() for c in ("side", "node", "n"))
        units = _matrix(table.column("unit"))
        left, right = np.flatnonzero(side & 1), np.flatnonzero(side & 2)
        linked = np.empty((len(left), len(right)), bool)
        for begin in range(0, len(left), 512):
            own = left[begin : begin + 512]
            linked[begin : begin + 512] = (units[own] @ units[right].T >= cosine) & (node[own][:, None] != node[right][None, :])
        partners = linked @ n[right].astype(np.float64)
        some = np.flatnonzero(partners)
        pairs = np.array(_forest(linked), np.int64).reshape(-1, 2)
        a = np.concatenate([node[left][some], node[left][pairs[:, 0]]])
        b = np.concatenate([np.full(len(some), -1), node[right][pairs[:, 1]]])
        counts = np.concatenate([partners[some].astype(np.int64), np.zeros(len(pairs), np.int64)])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "partners": pa.array(counts, pa.int64())})

    return compare


def _pivots(classes: DataFrame, cell_rows: int) -> dict[str, np.ndarray]:
    """Vectors spread over each space of more than `cell_rows` classes, one for every `cell_rows`."""
    total = classes.count()
    cell_rows = max(cell_rows, 2 * total // MOST_PIVOTS)
    large = classes.groupBy("space").count().where(F.col("count") > cell_rows)
    large = large.select("space", F.ceil(F.col("count") / cell_rows).alias("cells"))
    picked = classes.join(large, "space").groupBy("space", F.pmod(F.xxhash64("node"), "cells")).agg(F.min("node").alias("node"))
    found: dict[str, list[bytes]] = {}
    for row in classes.join(picked.select("node"), "node").orderBy("node").select("space", "unit").collect():
        found.setdefault(row.space, []).append(row.unit)
    return {space: np.frombuffer(b"".join(units)).reshape(len(units), -1) for space, units in found.items()}


def link_vectors(vectors: DataFrame, cosine: float = 0.93, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links between vectors of one label whose cosine is at least `cosine` (above 0), and their components.

    `vectors` needs vec_id (long), embedding (array of numbers) and label; other
    columns are ignored. A vector that is null, empty, zero or holds a null or
    non-finite entry links with nothing, nor does one without label or of another
    length. Cosines are computed in double precision.

    Returns one row per input row: vec_id, n_links (other rows linked directly,
    equal ones included), component_id (smallest vec_id reachable over links) and
    kept (whether the row is that one). Rows that repeat a vec_id count as rows
    of their own; a null vec_id has the component of its partners, if any.
    """
    scratch = Scratch(vectors.sparkSession, "vector-links")
    rows = scratch.number_rows(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label"))
    usable = rows.where("label is not null and size(embedding) > 0").where(
        ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))) & F.exists("embedding", lambda c: c != 0)
    )
    usable = usable.select(ROW, F.concat_ws(":", F.size("embedding"), "label").alias("space"), "embedding")
    units = usable.mapInArrow(_units, f"{ROW} long, space string, unit binary").withColumn("key", F.md5("unit"))
    units = scratch.save("units", units)
    same = ["space", "key"]
    classes = units.groupBy(same).agg(F.min(ROW).alias("node"), F.count("*").alias("n"))
    classes = scratch.save("classes", classes.join(units.select(F.col(ROW).alias("node"), "unit"), "node"))

    reach, pivots = float(np.arccos(min(cosine, 1.0))), _pivots(classes, cell_rows)
    schema = "space string, node long, n long, unit binary, cell int, angle double, home boolean"
    members, radius = classes.select("space", "node", "n", "unit"), {}
    if pivots:
        homes = members.where(F.col("space").isin(list(pivots))).mapInArrow(_cells(pivots, reach), schema)
        for row in homes.groupBy("space", "cell").agg(F.max("angle").alias("angle")).collect():
            radius.setdefault(row.space, np.full(len(pivots[row.space]), -np.pi))[row.cell] = row.angle
    members = scratch.save("members", members.mapInArrow(_cells(pivots, reach, radius), schema).drop("angle"))

    sizes = members.groupBy("space", "cell").agg(F.count("*").alias("all"), F.count_if("home").alias("own"))
    sizes = sizes.where("all > 1 and own > 0")
    blocks = sizes.select("space", "cell", *(F.ceil(F.col(c) / cell_rows).cast("int").alias(f"{c}_blocks") for c in ("own", "all")))
    dealt = members.join(blocks, ["space", "cell"])
    spread = F.xxhash64("node")
    left = dealt.where("home and own_blocks * all_blocks > 1").select(
        "*", F.pmod(spread, "own_blocks").alias("i"), F.explode(F.sequence(F.lit(0), F.col("all_blocks") - 1)).alias("j"), F.lit(1).alias("side")
    )
    right = dealt.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.col("own_blocks") - 1)).alias("i"),
        F.pmod(spread, "all_blocks").alias("j"),
        F.when(F.expr("home and own_blocks * all_blocks = 1"), 3).otherwise(2).alias("side"),
    )
    needed = ["space", "cell", "i", "j", "side", "node", "n", "unit"]
    grouped = left.select(needed).union(right.select(needed)).groupBy("space", "cell", "i", "j")
    found = scratch.save("found", grouped.applyInArrow(_compare(cosine), "a long, b long, partners long"))

    partners = found.where("b < 0").groupBy(F.col("a").alias("node")).agg(F.sum("partners").alias("partners"))
    joined = components(scratch, found.where("b >= 0").select("a", "b"))
    classes = classes.select(*same, "node", "n").join(partners, "node", "left").join(joined, "node", "left")
    classes = classes.select(
        *same, F.coalesce("low", "node").alias("component"), (F.coalesce("partners", F.lit(0)) + F.col("n") - 1).alias("n_links")
    )
    placed = units.select(ROW, *same).join(classes, same).select(ROW, "component", "n_links")
    placed = scratch.save("placed", rows.select(ROW, "vec_id").join(placed, ROW, "left").drop(ROW))
    lowest = placed.where("n_links > 0").groupBy("component").agg(F.min("vec_id").alias("lowest"))
    component = F.coalesce("lowest", "vec_id")
    return placed.join(lowest, "component", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
