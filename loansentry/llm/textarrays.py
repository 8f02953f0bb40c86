"""Words, lines and shingles of many texts at once, as NumPy arrays over their UTF-8 bytes.

Tasks receive Arrow batches. `slices` cuts them into pieces of a quarter megabyte of text,
so that the arrays derived from a piece fit the processor's cache whatever the batch size; one text longer
than that makes a piece of its own. All hashes are 64 bits and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
U64 = np.uint64
# An odd multiplier has an inverse modulo 2**64, which turns prefix sums into hashes of any span.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def seeds(n: int, seed: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=U64) * U64(BASE) + U64(seed))


BYTE_VALUES = seeds(256, 1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FOLDED_BYTE_VALUES = BYTE_VALUES[LOWER]
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full((1 << bits) + 1, BASE, dtype=U64), np.full((1 << bits) + 1, BASE_INVERSE, dtype=U64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=U64), np.cumprod(down, dtype=U64)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that the texts of each piece have about `limit` bytes at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """What `span_hashes` needs of a sequence of hash values."""
    up, _ = _powers(max(22, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span of the sequence; equal spans have equal hashes wherever they stand."""
    _, down = _powers(max(22, (len(sums) - 1).bit_length()))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


class Texts:
    """The texts of one piece as a single byte array; a newline follows each text.

    `bounds[i]` is where text i starts and `bounds[i + 1] - 1` where its closing newline is.
    A null text counts as empty.
    """

    def __init__(self, column: pa.Array, folded: bool = False, values: np.ndarray | None = None):
        """folded: hash A-Z as a-z. values: what each byte counts as in hashes, if neither will do."""
        joined = pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_binary()), b""), pa.scalar(b"\n", pa.large_binary()), pa.scalar(b"", pa.large_binary()))
        _, offsets, data = joined.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[joined.offset : joined.offset + len(joined) + 1]
        self.data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]
        self.values = values if values is not None else FOLDED_BYTE_VALUES if folded else BYTE_VALUES
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each span of bytes."""
        if self._sums is None:
            self._sums = prefix_sums(self.values[self.data])
        return span_hashes(self._sums, starts, ends)

    def window_hashes(self, length: int) -> np.ndarray:
        """The hash of the `length` bytes from each position on; cheaper than `hashes`, with other values."""
        sums = prefix_sums(self.values[self.data])
        _, down = _powers(max(22, len(self.data).bit_length()))
        out = sums[length:] - sums[:-length]
        out *= down[: len(out)]
        out ^= out >> U64(32)
        out *= U64(0x94D049BB133111EB)
        out ^= out >> U64(29)
        return out

    def words(self, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and for each text the number of its first word (one more entry at the end).

        between: which bytes, \\n among them, aren't part of a word.
        """
        gap = between[self.data]
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        if len(gap) and not gap[0]:
            edges = np.concatenate([[0], edges])
        starts = edges[0::2]
        return starts, edges[1::2], np.searchsorted(starts, self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all lines (split at \\n), and for each text the number of its first line."""
        ends = np.flatnonzero(self.data == 10)
        starts = np.concatenate([[0], ends[:-1] + 1])
        return starts, ends, np.searchsorted(starts, self.bounds)


def runs(hashes: np.ndarray, first: np.ndarray, n: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive items of a text, and for each text the number of its first run.

    `first` is as from `Texts.words`. A text with fewer than n items, but at least one, has a
    single run of all its items if `short`, else none.
    """
    counts = np.diff(first)
    sizes = np.where(counts >= n, counts - n + 1, (counts > 0).astype(counts.dtype) * short)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], sizes)
    last = np.repeat(first[1:], sizes)
    out = np.zeros(len(at), dtype=U64)
    for k, factor in enumerate(seeds(n, 7) | U64(1)):
        inside = at + k < last
        out += np.where(inside, hashes[np.minimum(at + k, len(hashes) - 1)], U64(k)) * factor if len(hashes) else U64(0)
    return mix(out), starts


def distinct(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each segment in ascending order, and the segments' new starts."""
    segment = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.lexsort((values, segment))
    values, segment = values[order], segment[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (segment[1:] != segment[:-1])
    return values[new], np.searchsorted(segment[new], np.arange(len(starts)))


def later_copies(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each value, whether an equal one stands before it in its segment."""
    segment = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.lexsort((values, segment))
    again = np.zeros(len(values), dtype=bool)
    again[order[1:]] = (values[order[1:]] == values[order[:-1]]) & (segment[order[1:]] == segment[order[:-1]])
    return again


def remaining(texts: Texts, removed_starts: np.ndarray, removed_ends: np.ndarray, column: pa.Array) -> pa.Array:
    """The texts without the given spans of bytes, which lie in order and apart; null texts stay null."""
    change = np.zeros(len(texts.data) + 1, dtype=np.int8)
    change[removed_starts] += 1
    change[removed_ends] -= 1
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    keep[texts.bounds[1:] - 1] = False
    offsets = np.concatenate([[0], np.cumsum(keep)])[texts.bounds]
    out = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(texts.data[keep])).cast(pa.string())
    return pc.if_else(column.is_valid(), out, pa.scalar(None, pa.string()))


def spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans of bytes, in order, none empty and none touching the next, as binary values."""
    change = np.zeros(len(texts.data) + 1, dtype=np.int8)
    change[starts] = 1
    change[ends] = -1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[inside])]).cast(pa.binary())


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as the signed longs that Spark has."""
    return pa.array(values.view(np.int64))


def repeated(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each value, whether its segment has it twice or more; the first of them counts too."""
    segment = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.lexsort((values, segment))
    same = (values[order[1:]] == values[order[:-1]]) & (segment[order[1:]] == segment[order[:-1]])
    again = np.zeros(len(values), dtype=bool)
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each segment, as longs."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[starts])
