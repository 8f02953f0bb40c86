"""A quality classifier learnt from trusted positives and unlabelled text.

Only documents marked good count as labelled; a random sample of all documents stands for the rest. With the
class prior p, the risk of a scorer is p * R+(positives) + max(0, R-(unlabelled) - p * R-(positives)): the second
part estimates the risk on bad documents without having any, and is kept from going below zero (Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator").
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loansentry.llm.ngrams import ngram_counts, small_pieces
from loansentry.llm.tables import documents, row_digest
from loansentry.llm.textarrays import Texts, later_copies, sums

BUCKETS_LOG2 = 11
SIZES = (1, 2)
SIGNS = 10
EDGES = np.array([0.0, 0.01, 0.02, 0.04, 0.08, 0.12, 0.18, 0.25, 0.35, 0.5, 0.7, 0.9])


@dataclass
class Model:
    weights: np.ndarray
    bias: float


def _is(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


UPPER, DIGIT = _is(bytes(range(65, 91))), _is(b"0123456789")
SYMBOL = _is(b"#*$%&|<>{}[]=+~^_\\/@")
MARK = _is(b"!?;:()\"'-")


def features(column: pa.Array) -> np.ndarray:
    """(texts, features): character n-grams as they stand, and shares of a text in steps.

    The shares are of capitals, digits, symbols, marks, line breaks, repeated words, words equal to the one
    before, and repeated lines, with the text's length in words.
    """
    texts = Texts(column)
    starts, ends, first = texts.words()
    line_starts, line_ends, first_line = texts.lines()
    words = texts.hashes(starts, ends)
    n_bytes, n_words, n_lines = (np.maximum(np.diff(x), 1) for x in (texts.bounds, first, first_line))
    same = np.zeros(len(words), dtype=bool)
    same[1:] = words[1:] == words[:-1]
    shares = [sums(kind[texts.data], texts.bounds) / n_bytes for kind in (UPPER, DIGIT, SYMBOL, MARK, _is(b"\n"))]
    shares += [sums(x, first) / n_words for x in (later_copies(words, first), same)]
    shares.append(sums(later_copies(texts.hashes(line_starts, line_ends), first_line), first_line) / n_lines)
    shares.append(np.minimum(np.log2(1 + np.diff(first)) / 16, 1))
    shares.append(np.minimum(n_bytes / n_words / 20, 1))
    steps = np.concatenate([(s[:, None] > EDGES).astype(np.float32) for s in shares], axis=1)
    counts = np.sqrt(ngram_counts(column.to_pylist(), BUCKETS_LOG2, SIZES, False)[0])
    counts /= np.maximum(np.sqrt((counts * counts).sum(axis=1, keepdims=True)), 1e-9)
    return np.concatenate([steps / np.float32(np.sqrt(SIGNS)), counts], axis=1)


def _minimise_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int, rate: float, l2: float) -> Model:
    """Full-batch Adam on the non-negative risk with the logistic loss."""
    x = np.concatenate([positive, unlabelled])
    w, m, v, b = np.zeros(x.shape[1], np.float32), 0.0, 0.0, np.zeros(3)
    n, k = len(unlabelled), len(positive)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ w + b[0], -30, 30)))
        bad = np.logaddexp(0, np.log(np.maximum(p, 1e-12) / np.maximum(1 - p, 1e-12)))
        rest = bad[k:].mean() - prior * bad[:k].mean()
        away = np.concatenate([-prior * p[:k] / k, p[k:] / n])
        toward = np.concatenate([-prior * (1 - p[:k]) / k, np.zeros(n)])
        # Where the estimated risk on bad documents is below zero, the step undoes that first.
        g = toward + away if rest >= 0 else -away
        gw = (g.astype(np.float32) @ x) + np.float32(l2) * w
        m, v = 0.9 * m + 0.1 * gw, 0.999 * v + 0.001 * gw * gw
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        gb = g.sum()
        b[1], b[2] = 0.9 * b[1] + 0.1 * gb, 0.999 * b[2] + 0.001 * gb * gb
        b[0] -= rate * (b[1] / (1 - 0.9**step)) / (np.sqrt(b[2] / (1 - 0.999**step)) + 1e-8)
    return Model(w.astype(np.float32), float(b[0]))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 2500, steps: int = 300, rate: float = 0.05, l2: float = 1e-5) -> Model | None:
    """A model from docs (doc_id, text) and labels (doc_id, quality); null without positives.

    rows bounds either sample, of positives and of unlabelled documents (about; they are drawn by hash). The
    class prior is the share of positives among all labels.
    """
    labels = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    n = labels.agg(F.count("*").alias("all"), F.count_if(F.col("quality") == 1).alias("good")).first()
    if not n.good:
        return None
    prior = min(n.good / n.all, 0.98)
    draw = lambda seed, *columns: F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 30)) / float(1 << 30)
    trusted = labels.where((F.col("quality") == 1) & (draw(1, "doc_id") < rows / n.good)).select("doc_id")
    total = docs.count()
    good = docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left_semi").select("text", F.lit(True).alias("good"))
    web = docs.where(draw(2, row_digest("doc_id", "text")) < rows / max(total, 1)).select("text", F.lit(False).alias("good"))

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches):
            yield pa.RecordBatch.from_pydict({"good": piece["good"], "x": pa.array([r.astype(np.float16).tobytes() for r in features(piece["text"])], pa.binary())})

    table = good.unionAll(web).mapInArrow(rows_of, "good boolean, x binary").toArrow().sort_by([("good", "ascending"), ("x", "ascending")])
    x = np.stack([np.frombuffer(r.as_buffer(), np.float16).astype(np.float32) for r in table["x"]])
    marked = table["good"].to_numpy()
    if marked.all() or not marked.any():
        return None
    return _minimise_risk(x[marked], x[~marked], prior, steps, rate, l2)


def scores(docs: DataFrame, model: Model | None, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) for each row of docs (doc_id, text): the probability of good quality.

    Null and empty texts are scored as a text without characters. Without a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for piece in small_pieces(batches):
            z = features(piece["text"]) @ model.weights + model.bias if model else np.zeros(len(piece))
            yield pa.RecordBatch.from_pydict({"doc_id": piece["doc_id"], "score": 1 / (1 + np.exp(-np.clip(z.astype(np.float64), -30, 30)))})

    out = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, "doc_id long, score double")
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents; the labels of a fifth of them are held out from training."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    return scores(docs, fit(docs, labels)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
