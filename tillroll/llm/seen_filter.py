"""Two Bloom filters that tell which hashes of a corpus may occur more than once.

Every task fills a filter of hashes seen once and one of hashes seen again.
Merging two tasks also moves what both saw into the second filter. The filters
have a fixed size, whatever the corpus: a fuller filter only lets more unique
hashes through to the exact count that must follow, and never misses a repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillroll.llm.words import mix, slices

FILTER_BITS = 1 << 27  # 16 MB a filter: few false suspects up to some 30 million distinct hashes
_PIECES = 256


class SeenFilter:
    """Membership of 64-bit hashes; two bits each, in a table of 64-bit cells."""

    def __init__(self, bits: int = FILTER_BITS, cells: np.ndarray | None = None):
        self.bits = bits
        self.cells = np.zeros(bits // 64, np.uint64) if cells is None else cells

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for seed in (11, 12):
            at = mix(hashes, seed) % np.uint64(self.bits)
            yield (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for cell, bit in self._places(hashes):
            found &= (self.cells[cell] & bit) != 0
        return found

    def add(self, hashes: np.ndarray) -> None:
        for cell, bit in self._places(hashes):
            np.bitwise_or.at(self.cells, cell, bit)


def _merge(table: pa.Table) -> pa.Table:
    once = again = None
    for x, y in zip(table.column("once"), table.column("again")):
        x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
        once, again = (x, y) if once is None else (once | x, again | y | (once & x))
    return pa.table({"piece": table.column("piece")[:1], "again": pa.array([again.tobytes()], pa.binary())})


def repeated_hashes(
    texts: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray], bits: int = FILTER_BITS
) -> Broadcast:
    """Broadcast filter holding every hash that `hashes_of` gives at least twice.

    `texts` needs a column text. The filters are filled by as many tasks as the
    cluster runs at once, each reading several input splits.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = SeenFilter(bits), SeenFilter(bits)
        for part in slices(batches):
            hashes, counts = np.unique(hashes_of(part), return_counts=True)
            again.add(hashes[(counts > 1) | once.has(hashes)])
            once.add(hashes)
        pieces = [x.cells.reshape(_PIECES, -1) for x in (once, again)]
        used = np.flatnonzero(pieces[0].any(axis=1))
        for k in used:
            yield pa.record_batch(
                [pa.array([int(k)], pa.int32()), *(pa.array([p[k].tobytes()], pa.binary()) for p in pieces)],
                names=["piece", "once", "again"],
            )

    spark = texts.sparkSession
    filled = texts.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(fill, "piece int, once binary, again binary")
    cells = np.zeros((_PIECES, bits // 64 // _PIECES), np.uint64)
    for row in filled.groupBy("piece").applyInArrow(_merge, "piece int, again binary").toLocalIterator():
        cells[row.piece] = np.frombuffer(row.again, np.uint64)
    return spark.sparkContext.broadcast(cells.reshape(-1))
