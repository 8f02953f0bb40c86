"""Fill-in-the-middle against a plain reading of its rules, and back again."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from loansentry.llm import infilling

# Made up for the test: line ends of every kind, marks in the text, long lines and many blocks
TEXTS = [
    None, "", "\n", "\n\n\n", "a", "a\n", "a\nb", "é\U0001f600\r\nzwei\n\n drei <", "<\nP>\n<S", "has <P> in it\nb", "x\n<M>",
    "ä" * 5000 + "\n" + "b" * 4095 + "\n\n" + "c" * 4096, "\n".join(f"line {i} ß" for i in range(9000)), "\n" * 10000, "w " * 40000,
]


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(h % (len(units) + 1) for h in (h1, h2))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 50 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, len(units), form, len(prefix), len(middle), output


def test_rearranged_texts_follow_the_rules_and_can_be_restored(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS * 8)]
    rows += [rows[7], (None, "a\nb\nc", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)
    made = infilling.fill_in_middle(docs).withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in made))) == sorted(repr(expected(i, t)) for i, t, _ in rows)
    texts = {i: t or "" for i, t, _ in rows if i is not None}
    assert all(r.back == texts[r.doc_id] for r in made if r.doc_id is not None)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.limit(0)).isEmpty()


def test_shares_and_marks(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    marks = infilling.Sentinels("[pre]", "{suf}", "(mid)")
    made = infilling.fill_in_middle(docs, seed=1, share=80, spm_share=25, marks=marks)
    forms = {r.form: r["count"] for r in made.groupBy("form").count().collect()}
    assert abs(forms["plain"] - 400) < 80 and abs(forms["spm"] - 400) < 80
    assert made.where(infilling.restored(F.col("output"), F.col("form"), marks) != "a\nb\nc").isEmpty()
    with pytest.raises(ValueError):
        infilling.Sentinels("<P>", "<P<", "<M>")


def test_document_table(spark, scratch):
    spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in infilling.document_infilling(spark, scratch).collect()}
    for i, t in enumerate(TEXTS):
        want = expected(i, t)
        assert tuple(found[i])[:5] == want[:5]
        assert found[i].output_sha256 == hashlib.sha256(want[5].encode()).hexdigest()
        assert found[i].restored_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
