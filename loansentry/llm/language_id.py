"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all training documents. The weights are fitted on a bounded sample of
each language with follow-the-regularised-leader, whose L1 penalty leaves most weights at zero and whose L2
penalty holds the others down. A temperature fitted on sample rows that training didn't see makes the scores honest.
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

BUCKETS_LOG2 = 14
SIZES = (1, 2, 3)
UNDETERMINED = "und"


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.sqrt(counts) * idf
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-9)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int, l1: float, l2: float, alpha: float = 0.5, beta: float = 1.0) -> np.ndarray:
    """Weights (buckets + 1, classes); the last row is the bias. rows: bucket numbers and values."""
    z = np.zeros(((1 << BUCKETS_LOG2) + 1, classes))
    n = np.zeros_like(z)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        small = np.abs(z[at]) <= l1
        return np.where(small, 0.0, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(1)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            error = _softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / alpha * w
            n[at] = more
    return weights(slice(None))


def fit(docs: DataFrame, rows_per_language: int = 600, epochs: int = 4, l1: float = 0.02, l2: float = 0.01) -> Model | None:
    """A model from docs (doc_id, text, lang); null if no row has both a text and a language.

    rows_per_language bounds the sample that the weights are fitted on (about; it is drawn by hash).
    """
    docs = docs.where("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    languages = sorted(sizes)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKETS_LOG2, dtype=np.int64)
        for piece in small_pieces(batches):
            total += (ngram_counts(piece["text"].to_pylist(), BUCKETS_LOG2, SIZES, True)[0] > 0).sum(axis=0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": total[some]})

    seen = np.zeros(1 << BUCKETS_LOG2)
    for r in docs.select("text").mapInArrow(frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        seen[r.bucket] = r.n
    idf = (np.log((1 + sum(sizes.values())) / (1 + seen)) + 0.1).astype(np.float32)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches):
            counts, letters = ngram_counts(piece["text"].to_pylist(), BUCKETS_LOG2, SIZES, True)
            x = _tfidf(counts, idf)
            at = [np.flatnonzero(r).astype(np.int32) for r in x]
            out = {"lang": piece["lang"], "at": pa.array([a.tobytes() for a in at]), "x": pa.array([r[a].tobytes() for r, a in zip(x, at, strict=True)])}
            yield pa.RecordBatch.from_pydict(out).filter(pa.array(letters > 0))

    draw = F.pmod(row_digest("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, rows_per_language / n)])
    sample = docs.where(draw < F.element_at(wanted, F.col("lang"))).select("lang", "text")
    table = sample.mapInArrow(features, "lang string, at binary, x binary").toArrow().to_pylist()
    table.sort(key=lambda r: (r["lang"], r["at"], r["x"]))
    rows = [(np.append(np.frombuffer(r["at"], np.int32), 1 << BUCKETS_LOG2), np.append(np.frombuffer(r["x"], np.float32), 1.0)) for r in table]
    labels = np.array([languages.index(r["lang"]) for r in table], dtype=np.int64)
    tuning = np.arange(len(rows)) % 5 == 4
    trained = _follow_the_leader([r for r, t in zip(rows, tuning, strict=True) if not t], labels[~tuning], len(languages), epochs, l1, l2)
    temperature = 1.0
    if tuning.any():
        z = np.stack([x @ trained[at] for (at, x), t in zip(rows, tuning, strict=True) if t])
        scales = np.geomspace(0.05, 20, 61)
        losses = [-np.log(_softmax(z / t)[np.arange(len(z)), labels[tuning]] + 1e-12).mean() for t in scales]
        temperature = float(scales[int(np.argmin(losses))])
    return Model(languages, idf, trained[:-1].astype(np.float32), trained[-1], temperature)


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of docs (doc_id, text).

    score is the calibrated probability of lang_pred. A text that is null or has no letter is
    undetermined with score 0, and so is every text if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for piece in small_pieces(batches):
            counts, letters = ngram_counts(piece["text"].to_pylist(), BUCKETS_LOG2, SIZES, True)
            best, score, names = np.zeros(len(piece), dtype=int), np.zeros(len(piece)), [UNDETERMINED]
            if model:
                p = _softmax((_tfidf(counts, model.idf) @ model.weights + model.bias) / model.temperature)
                best, names = np.where(letters > 0, p.argmax(axis=1), len(model.languages)), [*model.languages, UNDETERMINED]
                score = np.where(letters > 0, p.max(axis=1), 0.0)
            yield pa.RecordBatch.from_pydict({"doc_id": piece["doc_id"], "lang_pred": np.array(names, dtype=object)[best], "score": score})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return predict(docs, fit(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
