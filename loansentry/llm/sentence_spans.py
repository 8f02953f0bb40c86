"""Substring deduplication over sliding spans of sentences and of words.

Every run of consecutive sentences is hashed and looked up among all documents. A sentence goes
when any run that covers it stands earlier: in a document with a smaller doc_id, or before it in
its own document. So does every word in a run of 50 words that stands earlier, however its sentences are cut.
What remains keeps its order and spacing.

Of the runs of words only those are looked up that can recur: each is represented by the least hash of the shorter
runs in it, and equal runs have equal representatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loansentry.llm.repeats import owned, repeated_elsewhere, rewritten
from loansentry.llm.tables import documents, stored
from loansentry.llm.textarrays import SPACE, U64, Texts, distinct, later_copies, prefix_sums, remaining, runs, signed, slices, span_hashes

SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?"))
# Full stops, exclamation and question marks of other scripts: their last three bytes, or two
OTHER_ENDS = [int.from_bytes(c.encode(), "big") for c in "\u3002\uff01\uff1f\uff0e\uff61\u0964\u0965\u1362\u104b"]
OTHER_SHORT_ENDS = [int.from_bytes(c.encode(), "big") for c in "\u06d4\u061f\u0589"]
# First bytes of Chinese and Japanese characters and full-width forms, which have no spaces between words
WIDE = np.isin(np.arange(256), [*range(0xE3, 0xEA), 0xEF])
PASSAGE = 50
PART = 25


def words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As `Texts.words`, with each Chinese or Japanese character as a word of its own."""
    starts, ends, first = texts.words()
    wide = np.flatnonzero(WIDE[texts.data])
    if not len(wide):
        return starts, ends, first
    after = wide + 3
    cuts = np.union1d(wide, after[~SPACE[texts.data[after]]])
    starts, ends = np.union1d(starts, cuts), np.union1d(ends, cuts[~SPACE[texts.data[cuts - 1]] & (cuts > 0)])
    return starts, ends, np.searchsorted(starts, texts.bounds)


class Sentences:
    """The words and sentences of some texts.

    A sentence ends with a word that ends in a full stop, '!' or '?', or at the end of a line. `first` has for each
    text the number of its first sentence, `opening` for each sentence that of its first word (one more entry at the end of both).
    """

    def __init__(self, column: pa.Array):
        self.texts = Texts(column, folded=True)
        self.starts, self.ends, self.first_word = words(self.texts)
        self.sums = prefix_sums(self.texts.hashes(self.starts, self.ends))
        data, ends = self.texts.data, self.ends
        closing = SENTENCE_ENDS[data[ends - 1]]
        short = data[np.maximum(ends - 2, 0)].astype(np.int64) << 8 | data[ends - 1]
        closing |= np.isin(short, OTHER_SHORT_ENDS) | np.isin(data[np.maximum(ends - 3, 0)].astype(np.int64) << 16 | short, OTHER_ENDS)
        lines = np.concatenate([[0], np.cumsum(data == 10)])
        closing[:-1] |= lines[self.starts[1:]] > lines[ends[:-1]]
        closing[-1:] = True
        self.opening = np.concatenate([[0], np.flatnonzero(closing) + 1])
        self.hashes = span_hashes(self.sums, self.opening[:-1], self.opening[1:])
        self.first = np.searchsorted(self.opening, self.first_word)

    def passages(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For every run of PASSAGE words its first word, hash and representative, and for each text the number of its first run."""
        sizes = np.maximum(np.diff(self.first_word) - PASSAGE + 1, 0)
        runs_from = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(runs_from[-1]) + np.repeat(self.first_word[:-1] - runs_from[:-1], sizes)
        if not len(at):
            return at, at.astype(U64), at.astype(U64), runs_from
        parts = np.arange(len(self.starts) - PART + 1)
        least = np.lib.stride_tricks.sliding_window_view(span_hashes(self.sums, parts, parts + PART), PASSAGE - PART + 1).min(axis=1)
        return at, span_hashes(self.sums, at, at + PASSAGE), least[at], runs_from


def without_repeated_spans(docs: DataFrame, run: int = 3) -> DataFrame:
    """`docs` with repeated sentences removed from text, and n_sentences and n_removed (long).

    run: how many consecutive sentences must recur; a document with fewer must recur as a whole. n_removed counts
    sentences of which no word is left. Null, empty and blank texts come back as they are. Words are compared with A-Z as a-z, spacing not at all.
    Exactly repeated rows come back alike, as one document. Rows without a doc_id lose only what they
    repeat themselves.
    """

    def owners(keys: np.ndarray, starts: np.ndarray, piece: pa.RecordBatch) -> pa.RecordBatch:
        keys, starts = distinct(keys, starts)
        return pa.RecordBatch.from_pydict({"key": signed(keys), "doc_id": piece["doc_id"].take(pa.array(np.repeat(np.arange(len(piece)), np.diff(starts))))})

    def representatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            _, _, least, runs_from = Sentences(piece["text"]).passages()
            yield owners(least, runs_from, piece)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            found = Sentences(piece["text"])
            yield owners(*runs(found.hashes, found.first, run), piece)
            if piece["shared"].null_count < len(piece):
                _, keys, least, runs_from = found.passages()
                known = owned(piece["shared"], least, runs_from)
                yield owners(keys[known], np.concatenate([[0], np.cumsum(known)])[runs_from], piece)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            found, hits = Sentences(piece["text"]), piece["hit"].field(0)
            texts, first, n_words = found.texts, found.first, len(found.starts)
            keys, runs_from = runs(found.hashes, first, run)
            repeated = later_copies(keys, runs_from) | owned(hits, keys, runs_from)
            at = (np.arange(len(keys)) + np.repeat(first[:-1] - runs_from[:-1], np.diff(runs_from)))[repeated]
            last = np.minimum(at + run, np.repeat(first[1:], np.diff(runs_from))[repeated])
            passages, keys, _, runs_from = found.passages()
            passages = passages[later_copies(keys, runs_from) | owned(hits, keys, runs_from)]
            opened = np.bincount(np.concatenate([found.opening[at], passages]), minlength=n_words + 1)
            closed = np.bincount(np.concatenate([found.opening[last], passages + PASSAGE]), minlength=n_words + 1)
            gone = np.cumsum(opened - closed)[:n_words] > 0
            # A word's spacing goes with it.
            until = np.minimum(np.append(found.starts[1:], len(texts.data)), np.repeat(texts.bounds[1:] - 1, np.diff(found.first_word)))
            total = np.concatenate([[0], np.cumsum(gone)])[found.opening]
            whole = np.concatenate([[0], np.cumsum(np.diff(total) == np.diff(found.opening))])
            yield pa.RecordBatch.from_pydict({
                "rest": piece["rest"],
                "text": remaining(texts, found.starts[gone], until[gone], piece["text"]),
                "n_sentences": np.diff(first).astype(np.int64),
                "n_removed": np.diff(whole[first]).astype(np.int64),
            })

    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    parts = stored(named.mapInArrow(representatives, "key long, doc_id long"), "passage-parts")
    several = parts.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key")
    shared = parts.join(several, "key").groupBy("doc_id").agg(F.collect_set("key").alias("shared"))
    items = named.join(shared, "doc_id", "left").mapInArrow(spans, "key long, doc_id long")
    hits = stored(repeated_elsewhere(stored(items, "span-keys")), "repeated-spans")
    return rewritten(docs, hits, remove, ["n_sentences", "n_removed"])


def documents_without_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table without runs of three sentences or 50 words that an earlier place has too."""
    return without_repeated_spans(documents(spark, tables_dir)).select("doc_id", "text", "n_sentences", "n_removed")
