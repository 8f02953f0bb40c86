"""Near duplicates by b-bit MinHash.

A document's set holds the distinct hashes of its runs of consecutive words. Minima under many
hash functions are cut into bands; documents that agree in a band are candidates. Of each minimum
only the two lowest bits stay, packed into bit planes: counting equal positions, less those that
agree by chance, estimates the similarity of a candidate pair from 32 bytes a document. What passes
is confirmed on the full sets.

Exact copies are grouped by a 128-bit digest of their sets first, so that only one of them is
searched with.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loansentry.llm.grouping import linked_groups
from loansentry.llm.reductions import key_filter, passing
from loansentry.llm.tables import documents, stored
from loansentry.llm.textarrays import U64, Texts, distinct, mix, runs, seeds, signed, slices

# 20 bands of 5 minima: a pair of similarity 0.85 shares no band with probability 8e-6, one of 0.8 with 4e-4.
BANDS, ROWS = 20, 5
HASHES = BANDS * ROWS
PLANES = ["low_1", "low_2", "high_1", "high_2"]
# The estimate's standard error is 0.045 near the threshold; five of them are allowed for.
ESTIMATE_MARGIN = 0.23
# Shingles that a block of sets is compared by at a time
COLUMNS = 4096


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct shingle hashes of all texts, and where each text's set starts."""
    bytes_ = Texts(texts, folded=True)
    starts, ends, first = bytes_.words()
    return distinct(*runs(bytes_.hashes(starts, ends), first, words))


def _minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(HASHES, sets) minima; all sets must have a member."""
    x = (values >> U64(32)).astype(np.uint32)
    factors = (seeds(HASHES, 11) >> U64(32)).astype(np.uint32) | np.uint32(1)
    shifts = (seeds(HASHES, 13) >> U64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((x ^ s) * f, starts) for f, s in zip(factors, shifts, strict=True)])


def _packed(bits: np.ndarray) -> list[np.ndarray]:
    """(HASHES, sets) of 0 and 1 as two longs a set."""
    padded = np.zeros((bits.shape[1], 128), dtype=np.uint8)
    padded[:, : bits.shape[0]] = bits.T
    return list(np.packbits(padded, axis=1).view(np.int64).T)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, digest_1, digest_2, bands, planes): null digests for documents without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            values, starts = shingle_sets(piece["text"], words)
            sizes = np.diff(starts)
            some = np.flatnonzero(sizes)
            columns: dict[str, np.ndarray] = {}
            bands = np.zeros((0, BANDS), dtype=np.int64)
            if len(some):
                at = starts[some]
                columns = {"digest_1": np.add.reduceat(values, at).view(np.int64), "digest_2": np.add.reduceat(mix(values + U64(1)), at).view(np.int64)}
                minima = _minima(values, at)
                keys = minima.reshape(BANDS, ROWS, -1).astype(U64)
                mixed = seeds(BANDS, 17)[:, None] * np.ones(len(some), dtype=U64)
                for row in range(ROWS):
                    mixed = mix(mixed + keys[:, row])
                bands = np.ascontiguousarray(mixed.T).view(np.int64)
                spread = mix(minima.astype(U64))
                for plane, bit in (("low", 0), ("high", 1)):
                    columns[f"{plane}_1"], columns[f"{plane}_2"] = _packed((spread >> U64(bit)) & U64(1))

            def whole(part: np.ndarray) -> pa.Array:
                out = np.zeros(len(sizes), dtype=np.int64)
                out[some] = part
                return pa.array(out, mask=sizes == 0)

            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            arrays = {"doc_id": piece["doc_id"], "n_shingles": pa.array(sizes.astype(np.int64)), "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.reshape(-1)))}
            none = np.zeros(0, dtype=np.int64)
            arrays |= {c: whole(columns.get(c, none)) for c in ["digest_1", "digest_2", *PLANES]}
            yield pa.RecordBatch.from_pydict(arrays)

    longs = ", ".join(f"{c} long" for c in ["digest_1", "digest_2", *PLANES])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, f"doc_id long, n_shingles long, bands array<long>, {longs}")


def estimated_similarity(p: str, q: str) -> Column:
    """Jaccard similarity from the packed bits: unrelated minima agree in both bits one time in four."""
    differ = lambda k: F.bit_count(F.col(f"{p}low_{k}").bitwiseXOR(F.col(f"{q}low_{k}")).bitwiseOR(F.col(f"{p}high_{k}").bitwiseXOR(F.col(f"{q}high_{k}"))))
    return (1 - (differ(1) + differ(2)) / F.lit(float(HASHES)) - 0.25) / 0.75


def full_sets(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """(id, content) for doc_ids (id): the set's hashes in ascending order.

    Texts are cut where they are read, and only sets that may be wanted are shuffled.
    """
    key = F.xxhash64("id").alias("key")
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(ids.select(key)))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.filter(pa.array(passing(shared.value, batch["key"].to_numpy())))
            for piece in slices([wanted]):
                values, starts = shingle_sets(piece["text"], words)
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer((starts * 8).astype(np.int64)), pa.py_buffer(values)])
                yield pa.RecordBatch.from_pydict({"id": piece["id"], "content": data.cast(pa.binary())})

    known = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    return known.select("id", "text", key).mapInArrow(sets, "id long, content binary").join(ids, "id", "left_semi").dropDuplicates(["id"])


def similar(left: Sequence[bytes], right: Sequence[bytes], percent: int) -> np.ndarray:
    """Which sets of `left` have the Jaccard similarity with which of `right`, counted exactly."""
    sets = [np.frombuffer(x, dtype=U64) for x in [*left, *right]]
    sizes, n = np.array([len(x) for x in sets]), len(left)
    if len(sets) == 2:
        both = np.array([[len(np.intersect1d(*sets, assume_unique=True))]])
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count > 1
        column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        both = np.zeros((n, len(right)), dtype=np.float64)
        for start in range(0, int(shared.sum()), COLUMNS):
            own = slice(*np.searchsorted(column, [start, start + COLUMNS]))
            has = np.zeros((len(sets), COLUMNS), dtype=np.float32)
            has[owner[own], column[own] - start] = 1
            both += has[:n] @ has[n:].T
    return 100 * both >= percent * (sizes[:n, None] + sizes[n:] - both)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked when the Jaccard similarity of their sets of `words`-word shingles, in per
    cent, is `percent` or more; component_id is the smallest doc_id that links reach. A text with fewer
    words is one shingle; null, empty and blank texts have none and are linked with nothing. Repeated
    rows share a component. Rows without a doc_id can't be linked: they are kept, with a null component.
    """
    found = stored(sketches(docs, words), "sketches")
    same = ["digest_1", "digest_2", "n_shingles"]
    classes = found.where("digest_1 is not null and doc_id is not null").groupBy(same).agg(F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in [*PLANES, "bands"]])
    classes = stored(classes, "classes")
    members = classes.select(F.explode("bands").alias("bucket"), "id", "n_shingles", *PLANES)
    size = lambda p, q: F.least(p + "n_shingles", q + "n_shingles") * 100 >= F.greatest(p + "n_shingles", q + "n_shingles") * percent
    plausible = lambda p, q: size(p, q) & (estimated_similarity(p, q) >= percent / 100 - ESTIMATE_MARGIN)
    groups = linked_groups(members, ["n_shingles", *PLANES], plausible, lambda ids: full_sets(ids, docs, words), lambda left, right, *_: similar(left, right, percent))
    classes = classes.select(*same, "id").join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    rows = found.select("doc_id", *same).join(classes, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates of the documents table: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(documents(spark, tables_dir), words=3, percent=85)
