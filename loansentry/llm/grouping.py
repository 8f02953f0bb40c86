"""Groups of linked items, found without forming all pairs of a group and without the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loansentry.llm.tables import discard, stored
from loansentry.llm.textarrays import U64, mix, signed

# Members of a bucket that one task compares with as many others.
BLOCK = 256
APART = np.arange(2)
# So many times as many are compared by hints, unless their contents are longer than this together
WIDE, VOLUME = 16, 1 << 26
# Pairs that are formed at a time.
PAIRS = 1 << 20
# Pairs whose contents are compared before those that are connected by now are left out
STEP = 1 << 14
# Clusters of an item that its pairs are looked up in; a pair that shares none of them may be compared more than once
CLUSTERS = 64


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Whether every item has one parent at most and no parent has a parent."""
    nodes = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        links.select(F.col("b"), F.lit(0), F.lit(1))
    )
    seen = nodes.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    links: columns a and b (long), in any order and repeated or not. Returns (id, component)
    for every item that isn't the smallest of its component; all others are their own component.

    Alternating stars (Kiveris et al., "Connected components in MapReduce and beyond"): each
    round hangs the neighbours of every item on its smallest one. Rounds grow with the logarithm
    of the graph's size, and each is two shuffled joins with aggregates that combine before
    the shuffle, so an item with millions of links is no group in one task.
    """
    links = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while not _is_forest_of_stars(links):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        links = stored(small.where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def whole_blocks(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows of batches sorted by `columns`, such that no block of equal values is cut, and where each block ends, for each of its rows."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = np.stack([table[c].to_numpy() for c in columns])
        starts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1])
        rest = table.slice(starts[-1])
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), np.repeat(starts[1:], np.diff(starts))
    if rest is not None and len(rest):
        yield rest, np.full(len(rest), len(rest))


def pairs_within(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of one block, a bounded number at a time; ends as `whole_blocks` gives them."""
    after = np.concatenate([[0], np.cumsum(ends - np.arange(len(ends)) - 1)])
    start = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(after, after[start] + PAIRS, side="right")) - 1)
        i = np.repeat(np.arange(start, stop), np.diff(after[start : stop + 1]))
        yield i, np.arange(len(i)) - (after[i] - after[start]) + i + 1
        start = stop


def _spanning(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers of links between groups a and b that connect what all of them connect."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for i, (p, q) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        p, q = top(p), top(q)
        if p != q:
            parent[p] = q
            kept.append(i)
    return np.array(kept, dtype=np.int64)


def _joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each row the first row that it is connected with, once rows i are connected with rows j; root: the same before."""
    root = root.copy()
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def linked_groups(
    members: DataFrame,
    sketch: list[str],
    plausible: Callable[[str, str], Column],
    contents: Callable[[DataFrame], DataFrame],
    linked: Callable[[Sequence[bytes], Sequence[bytes], np.ndarray, np.ndarray], np.ndarray] | None = None,
    same: Callable[[Sequence[bytes], np.ndarray, np.ndarray], np.ndarray] | None = None,
    hints: DataFrame | None = None,
    alike: Callable[[Sequence[bytes], np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Components of items with confirmed links, where linked items share at least one bucket.

    members: (bucket, id, *sketch), bucket and id long. plausible(p, q): a cheap test on the sketch
    columns with prefixes p and q that no true link fails. contents: gives (id, content) for (id), content
    binary. linked: for two lists of contents and their components, which pairs are links, as a matrix. Of the
    links of an item to one component it need show one only, and none within a component. same, in its place: the
    test for any pairs, given by their numbers in a list of contents; with it, pairs of many buckets are compared together.
    It needs hints, short contents (id, content) of all items, and alike, a test on them that links pass: contents
    are fetched only for members that have somebody alike in their bucket, and the first sketch column is their length.

    First each bucket's members are compared with its smallest one only, which joins most copies in linear
    work. A bucket whose members then still belong to several components is compared in full, in blocks of
    bounded size, so that no link is lost. A block reports a spanning forest of its links, never all pairs.
    With hints, blocks fall apart into clusters of members that are alike, and a pair of many clusters is compared in the first of them.
    """
    members = stored(members, "buckets")
    hubs = members.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a != last").select("bucket", "a")
    hubs = hubs.join(members.select("bucket", F.col("id").alias("a"), *[F.col(c).alias(f"a_{c}") for c in sketch]), ["bucket", "a"])
    near = members.select("bucket", F.col("id").alias("b"), *[F.col(c).alias(f"b_{c}") for c in sketch]).join(hubs, "bucket")
    pairs = stored(near.where((F.col("a") != F.col("b")) & plausible("a_", "b_")).select("a", "b").distinct(), "candidates")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if same is not None:
                good = same([*batch["x"].to_pylist(), *batch["y"].to_pylist()], np.arange(len(batch)), np.arange(len(batch)) + len(batch))
            else:
                good = [bool(linked([x.as_py()], [y.as_py()], APART[:1], APART[1:])[0, 0]) for x, y in zip(batch["x"], batch["y"], strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    content = stored(contents(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()), "contents")
    both = pairs.join(content.select(F.col("id").alias("a"), F.col("content").alias("x")), "a")
    both = both.join(content.select(F.col("id").alias("b"), F.col("content").alias("y")), "b")
    links = stored(both.select("a", "b", "x", "y").mapInArrow(confirm, "a long, b long"), "links")
    discard(content)
    groups = components(links)

    labelled = members.select("bucket", "id", F.col(sketch[0]).alias("length")).join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = F.count("*").alias("n"), F.sum("length").alias("volume")
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), *sizes)
    blocks = F.col("n") / BLOCK if same is None else F.greatest(F.col("n") / (WIDE * BLOCK), F.least(F.col("volume") / VOLUME, F.col("n") / BLOCK))
    parts = F.ceil(blocks).cast("int").alias("parts")
    mixed = stored(labelled.drop("length").join(mixed.where("low != high and n > 2").select("bucket", parts), "bucket"), "mixed")
    if mixed.isEmpty():
        return groups

    def forest(block: pa.Table) -> pa.Table:
        ids, labels, part = (block[c].to_numpy() for c in ("id", "component", "part"))
        left, right = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
        parent = {int(x): int(x) for x in labels}
        rows = []
        if len(parent) > 1:
            values = block["content"].to_pylist()
            found = linked([values[i] for i in left], [values[i] for i in right], labels[left], labels[right])
            for i, j in zip(*np.nonzero(found & (labels[left][:, None] != labels[right])), strict=True):
                p, q = int(labels[left[i]]), int(labels[right[j]])
                while parent[p] != p:
                    p = parent[p]
                while parent[q] != q:
                    q = parent[q]
                if p != q:
                    parent[p] = q
                    rows.append((ids[left[i]], ids[right[j]]))
        a, b = zip(*rows, strict=True) if rows else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    def clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members that are alike, directly or not, named by a hash of their ids; of no interest are pairs within a component or, in a block of two parts, a part."""
        for rows, ends in whole_blocks(batches, "bucket", "low", "high"):
            labels, part, crossed, ids = (rows[c].to_numpy() for c in ("component", "part", "crossed", "id"))
            side = np.where(crossed, 1 + (part == rows["high"].to_numpy()), 0)
            hints, root, kept = rows["content"].to_pylist(), np.arange(len(ends)), np.zeros(len(ends), dtype=bool)
            for i, j in pairs_within(ends):
                apart = (labels[i] != labels[j]) & ((side[i] == 0) | (side[i] != side[j]))
                i, j = i[apart], j[apart]
                found = alike(hints, i, j)
                i, j = i[found], j[found]
                kept[i] = kept[j] = True
                root = _joined(root, i, j)
            names = np.zeros(len(ends), dtype=U64)
            np.bitwise_xor.at(names, root[kept], mix(ids[kept].astype(U64)))
            yield pa.RecordBatch.from_arrays([signed(names[root[kept]]), pa.array(ids[kept]), pa.array(labels[kept])], names=["cluster", "id", "component"])

    def earlier(lists: pa.ChunkedArray, clusters: np.ndarray) -> np.ndarray:
        """(rows, most) clusters of each row's item that come before the row's own, and a number of its own for each gap."""
        lists = lists.combine_chunks()
        sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        row = np.repeat(np.arange(len(sizes)), sizes)
        column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        before = values < clusters[row]
        row, column, values = row[before], column[before], values[before]
        _, numbers = np.unique(values, return_inverse=True)
        out = np.repeat(-1 - np.arange(len(sizes), dtype=np.int32)[:, None], column.max(initial=-1) + 1, axis=1)
        out[row, column] = numbers
        return out

    def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ends in whole_blocks(batches, "cluster"):
            ids, values, before = rows["id"].to_numpy(), rows["content"].to_pylist(), earlier(rows["clusters"], rows["cluster"].to_numpy())
            _, first, which = np.unique(rows["component"].to_numpy(), return_index=True, return_inverse=True)
            root = first[which]
            for i, j in pairs_within(ends):
                apart = root[i] != root[j]
                i, j = i[apart], j[apart]
                found = alike(values, i, j)
                i, j = i[found], j[found]
                for at in range(0, len(i), STEP):
                    p, q = i[at : at + STEP], j[at : at + STEP]
                    fresh = root[p] != root[q]
                    for column in before.T:
                        fresh[fresh] = (before[q[fresh]] != column[p[fresh], None]).all(axis=1)
                    p, q = p[fresh], q[fresh]
                    found = same(values, p, q)
                    p, q = p[found], q[found]
                    kept = _spanning(root[p], root[q])
                    root = _joined(root, p, q)
                    yield pa.RecordBatch.from_pydict({"a": pa.array(ids[p[kept]]), "b": pa.array(ids[q[kept]])})

    # Each part of a bucket meets each other part, and itself, in a block of its own.
    spread = mixed.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    spread = spread.select("bucket", "id", "component", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    if same is None:
        content = stored(contents(mixed.select("id").distinct()), "contents")
        more = spread.join(content, "id").groupBy("bucket", "low", "high").applyInArrow(forest, "a long, b long")
    else:
        in_blocks = lambda rows, *columns: rows.repartition(*columns).sortWithinPartitions(*columns)
        spread = spread.withColumn("crossed", F.col("low") < F.col("high"))
        spread = in_blocks(spread.join(hints, "id"), "bucket", "low", "high").mapInArrow(clusters, "cluster long, id long, component long")
        spread = stored(spread.distinct(), "clusters")
        lists = spread.groupBy("id").agg(F.slice(F.sort_array(F.collect_set("cluster")), 1, CLUSTERS).alias("clusters"))
        content = stored(contents(lists.select("id")).join(lists, "id"), "contents")
        more = in_blocks(spread.join(content, "id"), "cluster").mapInArrow(forests, "a long, b long")
    more = stored(more, "links")
    discard(content)
    return groups if more.isEmpty() else components(links.unionAll(more))
