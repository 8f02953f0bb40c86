"""Benchmark decontamination: MinHash containment search for short test items inside long documents.

A short item and a long document share too small a part of their union for plain MinHash. So items are
partitioned by size, and for each size class documents are cut into half-overlapping windows of twice
that size: an item that a document contains lies in one window and makes up a fair part of it, whatever
the length of the document. An item and a window become candidates if they agree in one of 64 minima;
the exact share of the item's shingles that the whole document has decides.

Documents are read once and never shuffled. Items are the query set: each block of them is sent to
every task, so memory is bounded by the block size however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loansentry.llm.minhash import shingle_sets
from loansentry.llm.tables import documents
from loansentry.llm.textarrays import U64, Texts, runs, seeds, slices

# An item of a size class makes up 0.19 of its window at least; it misses all minima with probability 1e-6.
HASHES = 64
SMALLEST_CLASS = 16
BLOCK_ITEMS = 4096
FACTORS = (seeds(HASHES, 23) >> U64(32)).astype(np.uint32) | np.uint32(1)
SHIFTS = (seeds(HASHES, 29) >> U64(32)).astype(np.uint32)


def _size_class(n: int) -> int:
    return max(SMALLEST_CLASS, 1 << (n - 1).bit_length())


class _Items:
    """One block of items: their sets, and by size class and hash function the minima to look for."""

    def __init__(self, ids: list[int], texts: list[str | None], words: int):
        values, starts = shingle_sets(pa.array(texts, pa.string()), words)
        self.sets = {i: values[a:b] for i, a, b in zip(ids, starts[:-1], starts[1:], strict=True) if b > a}
        self.minima: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for size in sorted({_size_class(len(s)) for s in self.sets.values()}):
            own = [i for i, s in self.sets.items() if _size_class(len(s)) == size]
            high = [(self.sets[i] >> U64(32)).astype(np.uint32) for i in own]
            self.minima[size] = []
            for factor, shift in zip(FACTORS, SHIFTS, strict=True):
                low = np.array([((x ^ shift) * factor).min() for x in high])
                order = np.argsort(low, kind="stable")
                quick = np.zeros(1 << 16, dtype=bool)
                quick[low & 0xFFFF] = True
                self.minima[size].append((low[order], np.array(own)[order], quick))

    def candidates(self, values: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs that agree in a minimum of some window."""
        found: set[tuple[int, int]] = set()
        if not self.minima or not len(values):
            return found
        blocks = -(-np.diff(first) // SMALLEST_CLASS)
        block_from = np.concatenate([[0], np.cumsum(blocks)])
        starts = np.repeat(first[:-1] - block_from[:-1] * SMALLEST_CLASS, blocks) + np.arange(block_from[-1]) * SMALLEST_CLASS
        high = (values >> U64(32)).astype(np.uint32)
        for k, (factor, shift) in enumerate(zip(FACTORS, SHIFTS, strict=True)):
            low, at, size = np.minimum.reduceat((high ^ shift) * factor, starts), block_from, SMALLEST_CLASS
            for wanted in self.minima:
                while size < wanted:
                    halves = -(-np.diff(at) // 2)
                    up = np.concatenate([[0], np.cumsum(halves)])
                    low = np.minimum.reduceat(low, np.repeat(at[:-1] - 2 * up[:-1], halves) + 2 * np.arange(up[-1]))
                    at, size = up, size * 2
                minima, items, quick = self.minima[wanted][k]
                # A window is two neighbouring blocks, and its minimum is that of one of them.
                hits = np.flatnonzero(quick[low & 0xFFFF])
                left, right = np.searchsorted(minima, low[hits]), np.searchsorted(minima, low[hits], side="right")
                texts = np.searchsorted(at, hits, side="right") - 1
                for text, a, b in zip(texts[left < right], left[left < right], right[left < right], strict=True):
                    found.update((int(text), int(i)) for i in items[a:b])
        return found


def contained_items(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, containment) for each document that has `percent` of an item's shingles.

    docs: (doc_id, text); items: (item_id, text), item_id an integer. Shingles are runs of `words` words, compared
    with A-Z as a-z. An item of fewer words is one shingle, found only in documents of the same words.
    Null, empty and blank texts contain nothing and are contained in nothing. Repeated rows count once.
    """
    items = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", F.lit(3)), F.lit(blocks)) == block).distinct().collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r.item_id, r.text) for r in rows])

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = _Items([i for i, _ in shared.value], [t for _, t in shared.value], words)
            for piece in slices(batches):
                texts = Texts(piece["text"], folded=True)
                starts, ends, first = texts.words()
                values, first = runs(texts.hashes(starts, ends), first, words)
                rows: list[tuple[int, int, float]] = []
                for text, item in sorted(wanted.candidates(values, first)):
                    own = wanted.sets[item]
                    share = int(np.isin(own, values[first[text] : first[text + 1]]).sum())
                    if 100 * share >= percent * len(own):
                        rows.append((text, item, share / len(own)))
                at, found, shares = zip(*rows, strict=True) if rows else ((), (), ())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": piece["doc_id"].take(pa.array(at, pa.int64())),
                    "item_id": pa.array(found, pa.int64()),
                    "containment": pa.array(shares, pa.float64()),
                })

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, item_id long, containment double")

    return reduce(DataFrame.unionAll, map(search, range(blocks))).distinct()


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark table, with the items."""
    return contained_items(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
