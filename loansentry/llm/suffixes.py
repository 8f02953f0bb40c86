"""Deduplication of repeated byte strings with suffix arrays.

A byte goes when a string of `length` bytes that covers it also starts in a document with a smaller doc_id.

Equal strings must meet in one task. Each string is therefore anchored at the 20-byte run in it with the
smallest hash, wherever it stands; neighbouring strings with the same anchor make one piece of text. Anchors
that a single document has can't repeat. If all documents have the same piece around an anchor, the first keeps
it. Where pieces differ, as at the edges of copied passages, they are cut into parts whose strings all hold the
same 43 bytes. What shares these with another document is sorted by suffix arrays, in which they are one symbol.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loansentry.llm.reductions import key_filter, passing
from loansentry.llm.repeats import later_owners
from loansentry.llm.tables import documents, stored
from loansentry.llm.textarrays import U64, Texts, signed, slices

ANCHOR = 20
# Strings of a part start within so many bytes.
WIDTH = 8
# Parts with one core that are sorted together
CROWD = 4096
SORTED_SYMBOLS = 1 << 16
EVERY = -1


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes in ascending order; the last value must be the only smallest one.

    Two linear phases (Baier, "Linear-time suffix sorting - a new approach for suffix array construction").
    First, suffixes are grouped by their longest Lyndon prefix. Groups are finished in descending order:
    each member points to the nearest smaller suffix before it, and that one's prefix grows by the group's, which
    moves it up within its own group. Then one pass from the smallest suffix on puts each suffix, and those
    it points to, at the next free place of its group.
    """
    n = len(text)
    members: dict[int, list[int]] = {}
    by_value: dict[int, list[int]] = {}
    for i, c in enumerate(text):
        by_value.setdefault(c, []).append(i)
    group, smaller = [0] * n, [-1] * n
    start_of, end_of = {}, {}
    start = 0
    for c in sorted(by_value):
        members[start] = by_value[c]
        for i in by_value[c]:
            group[i] = start
        start_of[start + len(by_value[c])], end_of[start] = start, start + len(by_value[c])
        start += len(by_value[c])
    high = n
    while high:
        start = start_of[high]
        grown: dict[int, int] = {}
        for s in members.pop(start):
            if group[s] != start:
                continue
            p = s - 1
            while p >= 0 and group[p] >= start:
                p = smaller[p]
            smaller[s] = p
            if p >= 0:
                grown[p] = grown.get(p, 0) + 1
        moved: dict[int, dict[int, list[int]]] = {}
        for p, times in grown.items():
            moved.setdefault(group[p], {}).setdefault(times, []).append(p)
        for old, classes in moved.items():
            end = end_of[old]
            for times in sorted(classes, reverse=True):
                new = end - len(classes[times])
                members[new] = classes[times] if new != old else [p for p in classes[times]]
                for p in classes[times]:
                    group[p] = new
                start_of[end], end_of[new] = new, end
                end = new
            if end > old:
                start_of[end], end_of[old] = old, end
        high = start
    order, free, placed = [0] * n, list(range(n)), bytearray(n)
    order[0], placed[n - 1] = n - 1, 1
    for i in range(n):
        s = order[i] - 1
        while s >= 0 and not placed[s]:
            order[free[group[s]]] = s
            free[group[s]] += 1
            placed[s] = 1
            s = smaller[s]
    return order


def earlier_strings(left: pa.Array, right: pa.Array, cores: np.ndarray, owners: np.ndarray, width: int) -> np.ndarray:
    """For each part a bit mask of its strings that a part with a smaller owner has too.

    A part reads left, core, right, where the core counts as one symbol; its strings are its runs of `width`
    symbols. Equal parts are sorted once.
    """
    zero = pa.scalar(b"\0", pa.large_binary())
    left, right = (side.cast(pa.large_binary()) for side in (left, right))
    texts = pc.binary_join_element_wise(left, right, pa.scalar(b"", pa.large_binary()), zero)
    where = pc.binary_length(left).to_numpy(zero_copy_only=False).astype(np.int64)
    names = pa.table({"text": texts, "core": cores, "where": where, "row": np.arange(len(cores))})
    once = names.group_by(["text", "core", "where"]).aggregate([("row", "min")])
    ranks = names.join(once.append_column("part", pa.array(np.arange(len(once)))), ["text", "core", "where"]).sort_by("row")["part"].to_numpy()
    texts, where = once["text"].combine_chunks(), once["where"].to_numpy()
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    data = np.append(np.frombuffer(b"".join(texts.to_pylist()), np.uint8).astype(np.int64) + 2, 0)
    data[starts[:-1] + where] = 258 + np.unique(once["core"].to_numpy(), return_inverse=True)[1]
    data[starts[1:] - 1] = 1
    order = np.array(suffix_array(data.tolist()))[1:]
    part = np.searchsorted(starts, order, side="right") - 1
    offset = order - starts[part]
    whole = offset + width < sizes[part]
    order, part, offset = order[whole], part[whole], offset[whole]
    same = np.ones(len(order) - 1, dtype=bool)
    for k in range(width):
        same &= data[order[1:] + k] == data[order[:-1] + k]
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    owner = np.full(len(once), np.iinfo(np.int64).max)
    np.minimum.at(owner, ranks, owners)
    lowest = np.full((len(once), width), np.iinfo(np.int64).max)
    lowest[part, offset] = np.repeat(np.minimum.reduceat(owner[part], first), np.diff(np.append(first, len(order))))
    return ((lowest[ranks] < owners[:, None]).astype(np.int64) << np.arange(width)).sum(axis=1)


class Pieces:
    """The pieces of some texts: anchors and their places, hashes, starts and ends, and each text's first piece."""

    def __init__(self, column: pa.Array, length: int):
        self.texts = Texts(column)
        n, wide = len(self.texts.data), length - ANCHOR + 1
        self.anchors = self.keys = np.zeros(0, dtype=U64)
        self.starts = self.ends = self.places = np.zeros(0, dtype=np.int64)
        if n > length:
            hashes = self.texts.window_hashes(ANCHOR)
            low = (hashes & ~U64((1 << 28) - 1)) | np.arange(len(hashes), dtype=U64)
            step = 1
            while 2 * step <= wide:
                low = np.minimum(low[:-step], low[step:])
                step *= 2
            if wide > step:
                low = np.minimum(low[: -(wide - step)], low[wide - step :])
            inside = np.zeros(n + 1, dtype=np.int8)
            some = np.diff(self.texts.bounds) > length
            inside[self.texts.bounds[:-1][some]] += 1
            inside[self.texts.bounds[1:][some] - length] -= 1
            inside = np.cumsum(inside[: len(low)], dtype=np.int8) > 0
            where = (low & U64((1 << 28) - 1)).astype(np.int64)
            new = inside.copy()
            new[1:] &= (where[1:] != where[:-1]) | ~inside[:-1]
            new[self.texts.bounds[:-1][some]] = True
            last = inside.copy()
            last[:-1] &= new[1:] | ~inside[1:]
            self.starts, self.ends = np.flatnonzero(new), np.flatnonzero(last) + length
            self.places = where[self.starts]
            self.anchors, self.keys = hashes[self.places], self.texts.hashes(self.starts, self.ends)
        self.first = np.searchsorted(self.starts, self.texts.bounds)


def _parts(pieces: DataFrame, length: int) -> DataFrame:
    """(key, doc_id, at, left, core, right): the pieces, cut by how far before its anchor a string starts.

    Strings of one part start within WIDTH bytes of each other, so they all hold the bytes in the middle, whose
    hash is the core. Equal strings lie in parts with equal cores. at: where in its piece a part starts.
    """
    inner = length - WIDTH + 1
    cut = pieces.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(length - ANCHOR), F.lit(WIDTH)))).withColumn("middle", F.col("place") - F.col("before"))
    cut = cut.withColumn("at", F.greatest(F.lit(0), F.col("middle") - WIDTH + 1)).withColumn("to", F.least(F.octet_length("content") - length, "middle"))
    part = lambda start, size: F.substring("content", start + 1, size)
    left, core = part(F.col("at"), F.col("middle") - F.col("at")), F.xxhash64("before", part(F.col("middle"), F.lit(inner)))
    right = part(F.col("middle") + inner, F.col("to") + length - F.col("middle") - inner)
    return cut.where("at <= to").select("key", "doc_id", "at", left.alias("left"), core.alias("core"), right.alias("right"))


def without_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for each row of docs (doc_id, text).

    removed: the maximal removed runs of bytes as an array of (start, end); kept: the other bytes, joined. Cuts
    may fall within a character, so kept is binary. length: from 50 to 83. Texts are judged as they came, not by
    what is left of them. Null counts as empty; shorter texts lose nothing. Exactly repeated rows come back
    alike, as one document. Rows without a doc_id come back whole.
    """
    named = docs.select(F.col("doc_id").cast("long"), "text")
    known = named.where("doc_id is not null")

    def anchors(batches: Iterator[pa.RecordBatch], shared: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pieces = Pieces(batch["text"], length)
            owner = pa.array(np.repeat(np.arange(len(batch)), np.diff(pieces.first)))
            found = pa.RecordBatch.from_pydict({"anchor": signed(pieces.anchors), "piece": signed(pieces.keys), "doc_id": batch["doc_id"].take(owner)})
            yield found.filter(pa.array(passing(shared.value, pieces.anchors))) if shared else found

    items = known.mapInArrow(anchors, "anchor long, piece long, doc_id long")
    shared = items.groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min("piece").alias("one"), F.max("piece").alias("other")
    )
    shared = stored(shared.where("low < high").select("anchor", "low", (F.col("one") != F.col("other")).alias("differs")), "shared-anchors")
    # Most anchors belong to a single document; their rows need not be shuffled again
    bits = docs.sparkSession.sparkContext.broadcast(key_filter(shared.select("anchor")))
    items = known.mapInArrow(lambda batches: anchors(batches, bits), "anchor long, piece long, doc_id long")
    shared = items.select("anchor", "doc_id").join(shared, "anchor").where("differs or doc_id > low")
    shared = stored(shared.groupBy("doc_id").agg(F.collect_set(F.when(~F.col("differs"), F.col("anchor"))).alias("whole"), F.collect_set(F.when(F.col("differs"), F.col("anchor"))).alias("mixed")), "anchors")

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pieces, mixed, rows = Pieces(batch["text"], length), batch["mixed"], []
            for i in range(len(batch)):
                own = slice(pieces.first[i], pieces.first[i + 1])
                rows.append(np.flatnonzero(np.isin(pieces.anchors[own].view(np.int64), mixed[i].values.to_numpy())) + own.start)
            owner = pa.array(np.repeat(np.arange(len(batch)), [len(r) for r in rows]))
            at, data = np.concatenate(rows).astype(np.int64), pieces.texts.data.tobytes()
            content = pa.array([data[a:b] for a, b in zip(pieces.starts[at], pieces.ends[at], strict=True)], pa.binary())
            yield pa.RecordBatch.from_pydict({"anchor": signed(pieces.anchors[at]), "key": signed(pieces.keys[at]), "doc_id": batch["doc_id"].take(owner), "place": pieces.places[at] - pieces.starts[at], "content": content})

    mixed = known.join(shared.where("size(mixed) > 0").select("doc_id", "mixed"), "doc_id")
    mixed = stored(mixed.mapInArrow(texts_of, "anchor long, key long, doc_id long, place long, content binary"), "pieces")
    distinct = mixed.groupBy("anchor", "key").agg(F.min("doc_id").alias("doc_id"), F.first("place").cast("int").alias("place"), F.first("content").alias("content"))
    parts = stored(_parts(distinct, length), "parts")
    crowds = parts.groupBy("core").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
    parts = stored(parts.join(crowds.where("low < high").select("core", "n"), "core"), "shared-parts")
    together = parts.where(F.col("n") <= CROWD)
    size = together.agg(F.sum(F.octet_length("left") + F.octet_length("right") + 2)).first()[0] or 0

    def sort(block: pa.Table) -> pa.Table:
        left, right = (block[c].combine_chunks() for c in ("left", "right"))
        masks = earlier_strings(left, right, block["core"].to_numpy(), block["doc_id"].to_numpy(), WIDTH) << block["at"].to_numpy()
        return pa.table({"key": block["key"], "doc_id": block["doc_id"], "mask": masks}).filter(pa.array(masks != 0))

    sorted_ = together.groupBy(F.pmod("core", F.lit(size // SORTED_SYMBOLS + 1)).alias("block")).applyInArrow(sort, "key long, doc_id long, mask long")
    # The strings of a crowd meet by their hashes, in an aggregate and a join that no single string can overload.
    begin = F.explode(F.sequence(F.lit(0), F.octet_length("left") + F.octet_length("right") + 1 - WIDTH))
    alone = parts.where(F.col("n") > CROWD).withColumn("skip", begin)
    after = F.substring("right", F.lit(1), WIDTH - 1 - F.octet_length("left") + F.col("skip"))
    string = F.xxhash64("core", F.octet_length("left") - F.col("skip"), F.substring("left", F.col("skip") + 1, F.octet_length("left")), after)
    alone = alone.select(string.alias("string"), "key", "doc_id", F.expr("shiftleft(1L, at + skip)").alias("mask"))
    earliest = alone.groupBy("string").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    sorted_ = sorted_.unionAll(alone.join(earliest, "string").where("doc_id > low").select("key", "doc_id", "mask"))
    marks = shared.select(F.explode("whole").alias("key"), "doc_id", F.lit(EVERY).cast("long").alias("mask"))
    marks = marks.unionAll(later_owners(mixed.select("key", "doc_id")).select("key", "doc_id", F.lit(EVERY).cast("long"))).unionAll(sorted_)
    marks = stored(marks.groupBy("doc_id").agg(F.collect_list(F.struct("key", "mask")).alias("marks")), "marks")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pieces = Pieces(batch["text"], length)
            data, bounds = pieces.texts.data, pieces.texts.bounds
            removed, kept = [], []
            for i in range(len(batch)):
                own, text = slice(pieces.first[i], pieces.first[i + 1]), data[bounds[i] : bounds[i + 1] - 1]
                spans: list[list[int]] = []
                if batch["marks"][i].is_valid:
                    known = batch["marks"][i].values
                    keys, masks = (known.field(c).to_numpy() for c in ("key", "mask"))
                    order = np.argsort(keys, kind="stable")
                    keys, first = np.unique(keys[order], return_index=True)
                    masks = np.bitwise_or.reduceat(masks[order], first)
                    mask = np.zeros(own.stop - own.start, dtype=np.int64)
                    for names in (pieces.anchors[own].view(np.int64), pieces.keys[own].view(np.int64)):
                        at = np.minimum(np.searchsorted(keys, names), len(keys) - 1)
                        mask |= np.where(keys[at] == names, masks[at], 0)
                    change = np.zeros(len(text) + 1, dtype=np.int32)
                    starts, ends = pieces.starts[own] - bounds[i], pieces.ends[own] - bounds[i]
                    np.add.at(change, starts[mask == EVERY], 1)
                    np.add.at(change, ends[mask == EVERY], -1)
                    some = np.flatnonzero((mask != EVERY) & (mask != 0))
                    piece, offset = np.nonzero(mask[some, None] >> np.arange(length - ANCHOR + 1) & 1)
                    np.add.at(change, starts[some][piece] + offset, 1)
                    np.add.at(change, starts[some][piece] + offset + length, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]).astype(np.int8)))
                    spans, text = edges.reshape(-1, 2).tolist(), text[~gone]
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(text.tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_bytes": np.diff(bounds) - 1, "removed": pa.array(removed, kind), "kept": pa.array(kept, pa.binary())})

    return named.join(marks, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def document_remains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What strings of 50 bytes that earlier documents have leave of each document, as sizes and a digest."""
    found = without_repeated_strings(documents(spark, tables_dir))
    n_removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", n_removed.cast("long").alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
