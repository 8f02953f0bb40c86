"""Quality rules from tokenizer fertility.

A public vocabulary was fitted to clean text, so broken text shows in how it is cut: symbols and capitals
give few characters per token, characters outside the vocabulary fall back to bytes, and repetition
lowers the entropy of the tokens. Bands for each language say what is accepted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loansentry.llm.tables import documents
from loansentry.llm.textarrays import SPACE, Texts, later_copies, repeated, runs, slices, sums

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class Band:
    """What is accepted; entropy in bits per token."""

    chars_per_token: tuple[float, float]
    most_byte_fallback: float
    least_entropy: float


# For a vocabulary of 32,000 pieces, mostly English. The lower bounds stand just below nearly all clean
# text of a language; ordinary prose lies well above them, at 3 to 5 characters per token.
BANDS = {
    "en": Band((2.40, 8.0), 0.10, 5.45),
    "de": Band((2.40, 8.0), 0.10, 5.45),
    "fr": Band((2.17, 8.0), 0.10, 5.45),
    "es": Band((2.11, 8.0), 0.10, 5.45),
}
# Other or unknown languages: other scripts have few characters per token and may lack pieces of their own.
OTHER = Band((0.25, 12.0), 1.0, 4.5)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "byte_fallback", "token_entropy"]


def _token_measures(encoded: list[list[int]], is_byte: np.ndarray, n_chars: np.ndarray) -> np.ndarray:
    out = np.zeros((3, len(encoded)))
    for i, ids in enumerate(encoded):
        if ids:
            counts = np.bincount(ids, minlength=len(is_byte))
            some = counts[counts > 0] / len(ids)
            out[:, i] = n_chars[i] / len(ids), counts[is_byte].sum() / len(ids), -(some * np.log2(some)).sum()
    return out


def fertility_rules(docs: DataFrame, model_file: str, bands: dict[str, Band] | None = None, other: Band = OTHER, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of `docs` (doc_id, text, lang): doc_id, the counts and measures, base_failed and kept.

    carried: columns of `docs` to hand through in a struct named `row`.

    model_file: a SentencePiece model with byte fallback, at the same path on every executor.
    base_failed: fewer than 50 words, or over half of them in three-word windows that the text repeats.
    kept: not base_failed, and all three measures lie in the band of the document's language. Null,
    empty and blank texts have zeros throughout and aren't kept.
    """
    bands = BANDS if bands is None else bands

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
        for piece in slices(batches):
            texts = Texts(piece["text"])
            starts, ends, first = texts.words()
            line_starts, line_ends, first_line = texts.lines()
            some = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
            lines = texts.hashes(line_starts, line_ends)
            windows, window_from = runs(texts.hashes(starts, ends), first, 3, short=False)
            sizes = np.diff(window_from)
            at = (np.arange(len(windows)) + np.repeat(first[:-1] - window_from[:-1], sizes))[repeated(windows, window_from)]
            covered = np.zeros(len(starts) + 3, dtype=bool)
            for k in range(3):
                covered[at + k] = True
            # Bytes that don't continue a character
            heads = (texts.data & 0xC0) != 0x80
            encoded = model.encode([t or "" for t in piece["text"].to_pylist()], num_threads=1)
            chars = sums(heads, texts.bounds) - 1
            measures = _token_measures(encoded, is_byte, chars)
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece["doc_id"],
                "lang": piece["lang"],
                "n_words": np.diff(first).astype(np.int64),
                "word_chars": sums(heads & ~SPACE[texts.data], texts.bounds),
                "n_symbols": sums(SYMBOLS[texts.data], texts.bounds),
                "n_dup_lines": sums(later_copies(lines, first_line) & some, first_line),
                "n_repeat_words": sums(covered[: len(starts)], first),
                **dict(zip(MEASURES, measures, strict=True)),
                **({"row": piece["row"]} if carried else {}),
            })

    schema = "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS) + ", " + ", ".join(f"{c} double" for c in MEASURES)
    row = [F.struct(*carried).alias("row")] if carried else []
    given = docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string").alias("lang"), *row)
    if carried:
        schema += f", row {given.schema['row'].dataType.simpleString()}"
    found = given.mapInArrow(measure, schema)

    def accepted(band: Band) -> F.Column:
        return F.col("chars_per_token").between(*band.chars_per_token) & (F.col("byte_fallback") <= band.most_byte_fallback) & (F.col("token_entropy") >= band.least_entropy)

    verdict = accepted(other)
    for lang, band in bands.items():
        verdict = F.when(F.col("lang").eqNullSafe(lang), accepted(band)).otherwise(verdict)
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", *COUNTS, base.alias("base_failed"), (~base & verdict).alias("kept"), *MEASURES, *["row"] * bool(carried))


def good_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """The rows of `docs` that the rules keep, with all their columns."""
    return fertility_rules(docs, model_file, carried=tuple(docs.columns)).where("kept").select("row.*")


def vocabulary(folder: str | None = None) -> str:
    """The SentencePiece model in a folder of public vocabularies, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules over the documents table."""
    return fertility_rules(documents(spark, tables_dir), vocabulary())
