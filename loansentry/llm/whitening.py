"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

Vectors are first rounded down to multiples of 1/256, and each distinct one counts once, so copies don't bend the
axes. The covariance matrix is never built: Jacobi-Davidson asks for its products with a few vectors, and each
such product is one pass over the centred vectors, added up by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loansentry.llm.eigenpairs import EPS, largest_eigenpairs
from loansentry.llm.reductions import added
from loansentry.llm.tables import stored

SCALE = 256
BLOCK_VALUES = 1 << 18
MOST_LONG = (1 << 63) - 1


@dataclass
class Axes:
    """n distinct vectors with sums S; eigenvalues and unit eigenvectors (as columns) of their covariance."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, x): floor(scale * entry) of each vector (vec_id, embedding) that has finite entries only.

    Shorter vectors are filled up with zeros, so that all have the length of the longest. Values beyond the range of longs
    are set to its limits.
    """
    limit = F.lit(float("inf"))
    whole = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < limit))
    rows = embeddings.where(F.col("embedding").isNotNull() & whole)
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long"))
    kept = stored(rows.select("vec_id", x.alias("x")), "integer-vectors")
    sizes = kept.agg(F.min(F.size("x")).alias("least"), F.max(F.size("x")).alias("most")).first()
    if sizes.least == sizes.most:
        return kept
    return kept.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), sizes.most - F.size("x"))))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix of longs."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as matrices of bounded size, which later passes read without taking lists apart."""
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch["x"])
            step = max(1, BLOCK_VALUES // max(1, x.shape[1]))
            yield pa.RecordBatch.from_pydict({"block": pa.array([x[i : i + step].tobytes() for i in range(0, len(x), step)], pa.binary())})


def _added(blocks: DataFrame, size: int, columns: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `work`, a (size, columns) array, over all blocks."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((size, columns))
        for batch in batches:
            for block in batch["block"]:
                total += work(np.frombuffer(block.as_buffer(), dtype=np.int64).reshape(-1, size))
        return total

    return added(blocks, size, columns, of_task)


def fit(vectors: DataFrame, components: int = 4) -> Axes | None:
    """The leading axes of the distinct vectors x (all of one length); null if they don't vary at all.

    There are fewer than `components` if the vectors vary in fewer directions.
    """
    blocks = stored(vectors.select("x").distinct().mapInArrow(_packed, "block binary"), "vector-blocks").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(blocks, vectors, components)
    finally:
        blocks.unpersist()


def _fit(blocks: DataFrame, vectors: DataFrame, components: int) -> Axes | None:
    first = vectors.select(F.size("x")).first()
    if first is None or not first[0]:
        return None
    size = first[0]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(size, dtype=object)
        for batch in batches:
            for block in batch["block"]:
                x = np.frombuffer(block.as_buffer(), dtype=np.int64).reshape(-1, size)
                n += len(x)
                # Exact: halves of 32 bits can't overflow within a block
                total += (x >> 32).sum(axis=0).astype(object) * (1 << 32) + (x & 0xFFFFFFFF).sum(axis=0).astype(object)
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(-1, size), pa.int32()), "total": pa.array([str(v) for v in (n, *total)])})

    exact = blocks.mapInArrow(sums, "i int, total string").groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals = {r.i: int(r.total) for r in exact.collect()}
    n = totals.pop(-1)
    axes = Axes(n, [totals[i] for i in range(size)], np.zeros(0), np.zeros((size, 0)), 0.0, 0.0)
    mean = axes.mean
    axes.total_variance = float(_added(blocks, size, 1, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None]).sum()) / n
    if not axes.total_variance:
        return None

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _added(blocks, size, block.shape[1], part) / n

    values, found = largest_eigenpairs(covariance_times, size, components)
    real = values > size * EPS * values[0]
    axes.values, axes.vectors = values[real], found[:, real]
    scaled = axes.vectors / np.sqrt(axes.values)
    axes.identity_error = float(np.abs(scaled.T @ covariance_times(scaled) - np.eye(len(axes.values))).max())
    return axes


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """The sum over dimensions of (n * x - S)^2, exactly; null where a long can't hold it."""
    bound = n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, sums))
    if bound * bound * x.shape[1] <= MOST_LONG:
        return pa.array((((n * x) - np.array(sums, dtype=np.int64)) ** 2).sum(axis=1))
    exact = ((n * x.astype(object) - np.array(sums, dtype=object)) ** 2).sum(axis=1)
    return pa.array([int(v) if v <= MOST_LONG else None for v in exact], pa.int64())


def whitened(vectors: DataFrame, axes: Axes | None) -> DataFrame:
    """One row for each vector (vec_id, x) and axis: the vector's centred projection over the axis's standard deviation.

    Beside `whitened` stand component (1 has the most variance), n, deviation (the squared distance from the mean
    times n squared; null if a long can't hold it), the share of variance that the axis explains, and the identity_error
    of all axes. Repeated vectors give repeated rows. Without axes there are no rows.
    """
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if axes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    mean, scaled, count = axes.mean, axes.vectors / np.sqrt(axes.values), len(axes.values)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["x"])
                row, component = np.repeat(np.arange(len(x)), count), np.tile(np.arange(count), len(x))
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": batch["vec_id"].take(pa.array(row)),
                        "component": pa.array(component + 1, pa.int32()),
                        "n": np.full(len(row), axes.n),
                        "deviation": _deviations(x, axes.n, axes.sums).take(pa.array(row)),
                        "whitened": ((x - mean) @ scaled).ravel(),
                        "explained": (axes.values / axes.total_variance)[component],
                        "identity_error": np.full(len(row), axes.identity_error),
                    }
                )

    return vectors.select("vec_id", "x").mapInArrow(apply, schema)


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every vector in the embeddings table."""
    vectors = integer_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return whitened(vectors, fit(vectors))
