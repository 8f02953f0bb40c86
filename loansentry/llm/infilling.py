"""Fill-in-the-middle: reorder documents so that a left-to-right model learns to complete gaps.

A text is cut at two line ends drawn by hash. To find them without reading the text line by line, a Fenwick
tree holds how many line ends and code points each block of the text has: a descent by powers of two finds the
block of a cut, and only that block is searched for the exact place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loansentry.llm.tables import documents
from loansentry.llm.textarrays import slices

BLOCK = 4096


@dataclass(frozen=True)
class Sentinels:
    """The marks before the three parts of a text.

    No mark may begin anywhere inside a mark but at its start; else text beside a mark could be mistaken for one.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        marks = self.all()
        if len(set(marks)) < 3 or any(not m or other[0] in m[1:] for m in marks for other in marks):
            raise ValueError(f"marks {marks} can't be told apart from the text beside them")

    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


class BlockTree:
    """A Fenwick tree over fixed blocks of a text: line ends and code points of each."""

    def __init__(self, text: bytes):
        self.data = np.frombuffer(text, dtype=np.uint8)
        starts = np.arange(0, len(self.data), BLOCK)
        # (blocks, 2) running totals, from which every node of the tree follows at once
        total = np.zeros((len(starts) + 1, 2), dtype=np.int64)
        if len(starts):
            np.cumsum(np.add.reduceat(self.data == 10, starts, dtype=np.int64), out=total[1:, 0])
            np.cumsum(np.add.reduceat(self.first_bytes(self.data), starts, dtype=np.int64), out=total[1:, 1])
        node = np.arange(len(total))
        self.tree = total - total[node & (node - 1)]
        self.n_units = int(total[-1, 0]) + bool(text and text[-1] != 10)
        self.n_chars = int(total[-1, 1])

    @staticmethod
    def first_bytes(data: np.ndarray) -> np.ndarray:
        """Which bytes begin a code point."""
        return (data & 0xC0) != 0x80

    def end_of(self, units: int) -> tuple[int, int]:
        """Bytes and code points from the start of the text to the end of its first `units` lines."""
        if units <= 0:
            return 0, 0
        if units >= self.n_units:
            return len(self.data), self.n_chars
        block = chars = 0
        step = 1 << (len(self.tree).bit_length() - 1)
        while step:
            if block + step < len(self.tree) and self.tree[block + step, 0] < units:
                block += step
                units -= int(self.tree[block, 0])
                chars += int(self.tree[block, 1])
            step >>= 1
        start = block * BLOCK
        end = start + int(np.flatnonzero(self.data[start : start + BLOCK] == 10)[units - 1]) + 1
        return end, chars + int(self.first_bytes(self.data[start:end]).sum())


def _rearranged(text: str, draws: tuple[int, int, int, int], share: int, spm_share: int, marks: Sentinels) -> tuple:
    """(units, form, prefix_chars, middle_chars, output) of one text."""
    raw = text.encode()
    tree = BlockTree(raw)
    if not text or draws[2] % 100 >= share or any(m in text for m in marks.all()):
        return tree.n_units, "plain", None, None, text
    first, second = sorted(d % (tree.n_units + 1) for d in draws[:2])
    (a, chars_a), (b, chars_b) = tree.end_of(first), tree.end_of(second)
    prefix, middle, suffix = raw[:a].decode(), raw[a:b].decode(), raw[b:].decode()
    if draws[3] % 100 < spm_share:
        form, output = "spm", f"{marks.suffix}{suffix}{marks.prefix}{prefix}{marks.middle}{middle}"
    else:
        form, output = "psm", f"{marks.prefix}{prefix}{marks.suffix}{suffix}{marks.middle}{middle}"
    return tree.n_units, form, chars_a, chars_b - chars_a, output


def fill_in_middle(docs: DataFrame, seed: int = 7, share: int = 100, spm_share: int = 50, marks: Sentinels = Sentinels()) -> DataFrame:
    """One row for each row of docs (doc_id, text): doc_id, n, form, prefix_chars, middle_chars, output.

    n is the number of lines. share percent of the texts are rearranged (form psm or, spm_share percent of them, spm
    with the suffix first); the others stay plain, as do empty texts and texts that hold a mark. Draws depend on seed and doc_id alone, so
    repeated rows give equal rows. A null text counts as empty, a null doc_id draws as an empty one. Other columns
    of docs are left out; an empty table gives an empty result.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, limit=1 << 22):
            drawn = zip(*(piece[f"draw{k}"].to_pylist() for k in range(4)), strict=True)
            made = [_rearranged(t.as_py() or "", d, share, spm_share, marks) for t, d in zip(piece["text"], drawn, strict=True)]
            n, form, prefix, middle, output = zip(*made, strict=True)
            columns = [piece["doc_id"], pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text"), *draws).mapInArrow(
        apply, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column, marks: Sentinels = Sentinels()) -> Column:
    """The text from which an output was made."""
    # Nothing stands before the first mark
    parts = F.split(output, "|".join(f"\\Q{m}\\E" for m in marks.all()))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was rearranged, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(documents(spark, tables_dir))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
