"""Sums of NumPy arrays over all tasks of a pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def added(df: DataFrame, rows: int, columns: int, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of `work`, a (rows, columns) array for the batches of a task, over all tasks.

    Spark adds the arrays up row by row, so the driver gets a single one, however many tasks there are.
    """
    names = [f"c{k}" for k in range(columns)]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.ascontiguousarray(work(batches).T, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(range(rows), pa.int32()), *map(pa.array, total)], names=["i", *names])

    parts = df.mapInArrow(apply, "i int, " + ", ".join(f"{c} double" for c in names))
    out = np.zeros((rows, columns))
    for r in parts.groupBy("i").agg(*[F.sum(c).alias(c) for c in names]).collect():
        out[r.i] = r[1:]
    return out


def key_filter(keys: DataFrame, most_bits_log2: int = 27) -> np.ndarray:
    """A bit for each hash value that `keys`, a single column of evenly spread longs, has; others share bits by chance.

    Tasks drop rows with it before a shuffle that only rows with a known key need. The filter has 16 bits or more for each key until
    it reaches its greatest size, 16 MB; beyond that more rows pass needlessly, which costs shuffle and changes no result.
    """
    name = keys.columns[0]
    size = 1 << min(most_bits_log2, max(10, (16 * keys.count()).bit_length()))
    bit = F.pmod(F.col(name), F.lit(size))
    words = keys.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, CAST(pmod({name}, 64) AS INT))").alias("bits"))
    found = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(size >> 6, dtype=np.int64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def passing(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be among those of the filter; all that are among them pass."""
    at = keys.view(np.uint64) & np.uint64(64 * len(bits) - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0
