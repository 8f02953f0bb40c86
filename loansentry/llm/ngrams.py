"""Hashed character n-grams of texts, for linear classifiers."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from loansentry.llm.textarrays import slices

ROWS_AT_ONCE = 512


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def ngram_counts(texts: list[str | None], buckets_log2: int, sizes: tuple[int, ...], letters_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """(texts, buckets) counts as float32, and how many letters each text has.

    letters_only: lower-case the texts and read every run of other characters as a single space.
    """
    texts = [(t or "") for t in texts]
    joined = "\n".join(t.lower() if letters_only else t for t in texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.array([len(t.lower()) if letters_only else len(t) for t in texts]) + 1
    row = np.repeat(np.arange(len(texts), dtype=np.int64), lengths)
    letter = _letters()[codes]
    n_letters = np.bincount(row[letter], minlength=len(texts))
    if letters_only:
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        codes, row = np.where(letter, codes, np.uint32(32))[keep], row[keep]
    out = np.zeros(len(texts) << buckets_log2, dtype=np.int64)
    mixed = np.zeros(len(codes), dtype=np.uint32)
    for n in range(1, max(sizes) + 1):
        last = len(codes) - n + 1
        if last <= 0:
            break
        mixed = (mixed[:last] + codes[n - 1 :] + np.uint32(n)) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        if n in sizes:
            inside = row[:last] == row[n - 1 :]
            bucket = (mixed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - buckets_log2)
            out += np.bincount(((row[:last] << buckets_log2) + bucket)[inside], minlength=len(out))
    return out.reshape(len(texts), -1).astype(np.float32), n_letters


def small_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of bounded text and of few enough rows for one dense matrix."""
    for piece in slices(batches):
        for start in range(0, len(piece), ROWS_AT_ONCE):
            yield piece.slice(start, ROWS_AT_ONCE)
