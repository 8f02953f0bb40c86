"""Repeated content across documents: who has it first, and rewriting the texts of the others."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def later_owners(items: DataFrame) -> DataFrame:
    """(key, doc_id): the rows of `items` whose key a document with a smaller doc_id has too.

    The smallest owner of a key comes from an aggregate that combines before the shuffle, and the join
    back is one whose large partitions adaptive execution splits, so a key may belong to any share of
    the documents.
    """
    owners = items.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    return items.join(owners.select("key", "low"), "key").where("doc_id > low").select("key", "doc_id")


def repeated_elsewhere(items: DataFrame) -> DataFrame:
    """(doc_id, keys): as `later_owners`, with one list a document, of its own keys at most."""
    return later_owners(items).groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def rewritten(docs: DataFrame, hits: DataFrame, rewrite: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], counts: list[str]) -> DataFrame:
    """`docs` with the texts that `rewrite` gives, and its counts as further long columns.

    rewrite gets batches of (text, hit, rest), where hit is the document's row of `hits` or null and
    rest must be handed through, and returns (rest, text, *counts). All other columns of `docs` stay;
    one that is named like a count is replaced by it.
    """
    others = [c for c in docs.columns if c != "text"]
    left = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.struct(*others).alias("rest"))
    right = hits.select(F.col("doc_id").alias("id"), F.struct(*[c for c in hits.columns if c != "doc_id"]).alias("hit"))
    both = left.join(right, "id", "left").select("text", "hit", "rest")
    schema = f"rest {both.schema['rest'].dataType.simpleString()}, text string, " + ", ".join(f"{c} long" for c in counts)
    out = both.mapInArrow(rewrite, schema)
    kept = [F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns if c not in counts]
    return out.select(*kept, *counts)


def owned(lists: pa.Array, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each key of each segment, whether that segment's list of longs (or null) has it."""
    found = np.zeros(len(keys), dtype=bool)
    for i in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)):
        own = slice(starts[i], starts[i + 1])
        found[own] = np.isin(keys[own].view(np.int64), lists[int(i)].values.to_numpy())
    return found
