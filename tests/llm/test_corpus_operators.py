"""Corpus operators against brute force, exact round trips or held-out accuracy, on small invented rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loansentry.llm import archives, decontamination, grouping, language_id, minhash, mixing, quality_classifier, quality_rules, sentence_spans, suffixes

SCHEMA = "doc_id long, text string, lang string, source string, low int, key string"
VOCABULARY = {
    "en": "the loan was paid back before winter and nobody asked why it had taken so long".split(),
    "de": "der kredit wurde vor dem winter bezahlt und niemand fragte warum es so lange dauerte".split(),
}


def sentence(draw: random.Random, lang: str = "en") -> str:
    return " ".join(draw.choice(VOCABULARY[lang]) + str(draw.randrange(30)) for _ in range(12)) + "."


def rows() -> list[tuple]:
    """Documents with shared passages, near copies, repeated rows, nulls and odd texts."""
    draw = random.Random(5)
    shared = " ".join(sentence(draw) for _ in range(5))
    texts: list[str | None] = []
    for i in range(24):
        own = "\n".join(" ".join(sentence(draw) for _ in range(3)) for _ in range(4))
        texts.append(f"{own}\n{shared}\n{sentence(draw)}" if i % 3 == 0 else own)
    texts += [texts[1], texts[2].replace("the", "any", 1), texts[2] + " At the end.", None, "", " \n\t ", "Word", "É " * 3000, texts[0] * 40]
    out = [(i, t, "en", f"s{i % 4}", i, "k") for i, t in enumerate(texts)]
    return [*out, out[3], (None, texts[4], None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]


def known() -> dict[int, str | None]:
    return {r[0]: r[1] for r in rows() if r[0] is not None}


def test_near_duplicates_are_those_of_all_pairs(docs):
    sets = {}
    for i, text in known().items():
        w = folded(text)
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = minhash.near_duplicates(docs, words=3, percent=85).collect()
    assert len(found) == len(rows())
    for r in found:
        assert r.component_id == (None if r.doc_id is None else group[r.doc_id])
        assert r.kept == (r.doc_id is None or r.doc_id == r.component_id)
        assert r.doc_id is None or r.n_shingles == len(sets[r.doc_id])


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("loansentry.llm.grouping.BLOCK", 4)
    draw = random.Random(3)
    text = [f"w{k}" for k in range(120)]
    chain = []
    for i in range(30):  # each a small step from the one before, the ends far apart
        text[(i * 7) % 120] = f"x{draw.randrange(10**6)}"
        chain.append((i, " ".join(text)))
    found = minhash.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string"), words=3, percent=85)
    assert {r.component_id for r in found.collect()} == {0}


@pytest.mark.parametrize(("length", "crowd"), [(50, suffixes.CROWD), (50, 0), (71, 2)])
def test_strings_of_earlier_documents_are_removed(docs, monkeypatch, length, crowd):
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    seen: set[bytes] = set()
    expected = {}
    for i, text in sorted(known().items()):
        data = (text or "").encode()
        strings = [data[k : k + length] for k in range(len(data) - length + 1)]
        gone = bytearray(len(data))
        for k, s in enumerate(strings):
            if s in seen:
                gone[k : k + length] = b"\1" * length
        seen.update(strings)
        expected[i] = bytes(c for c, g in zip(data, gone, strict=True) if not g)
    for r in suffixes.without_repeated_strings(docs, length).collect():
        if r.doc_id is not None:
            assert bytes(r.kept) == expected[r.doc_id]
            assert r.n_bytes - sum(s.end - s.start for s in r.removed) == len(r.kept)


def test_suffix_arrays_are_sorted():
    draw = random.Random(1)
    for _ in range(500):
        text = [draw.randrange(1, 2 + draw.choice([1, 2, 9])) for _ in range(draw.randrange(50))] + [0]
        assert suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_sentence_runs_leave_all_but_the_first(docs):
    found = {r.doc_id: r for r in sentence_spans.without_repeated_spans(docs).collect()}
    assert sentence_spans.without_repeated_spans(docs).columns == [*docs.columns, "n_sentences", "n_removed"]
    texts, passage = known(), words(known()[0])[-72:-12]
    for i in range(3, 24, 3):
        assert " ".join(passage) in " ".join(words(texts[i])) and " ".join(passage) not in " ".join(words(found[i].text))
    assert found[0].text == texts[0] and found[4].text == texts[4] and found[24].text == ""
    assert found[27].text is None and found[29].text == texts[29]


def test_repeated_passages_go_however_they_are_punctuated(spark):
    draw = random.Random(9)
    make = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    passage, short, chinese = make(51), make(8) + ". " + make(7) + ".", "".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(60))
    hindi = " ".join(make(4) + "\u0964" for _ in range(3))
    texts = [f"{make(20)} {passage} {make(9)}", f"own start {passage} own end", short, short, f"{chinese}\u3002", f"\u4e00{chinese}\u4e8c", f"{make(3)}. {hindi} {make(5)}", f"Own. {hindi} End."]
    found = {r.doc_id: r.text for r in sentence_spans.without_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i] for i in (0, 2, 4, 6)] == texts[::2]
    assert [found[i] for i in (1, 3, 5, 7)] == ["own start own end", "", "\u4e00\u4e8c", "Own. End."]


@pytest.mark.parametrize("wide", [1, 16])
def test_large_buckets_are_compared_in_full_and_each_pair_once(spark, monkeypatch, wide):
    monkeypatch.setattr(grouping, "BLOCK", 4)
    monkeypatch.setattr(grouping, "WIDE", wide)
    counts, stored, compared = [], grouping.stored, spark.sparkContext.accumulator(0)

    def counted(df, name):
        table = stored(df, name)
        counts.append(table.count())
        return table

    def same(values, left, right):
        compared.add(len(left))
        return np.array([int(values[i]) // 20 == int(values[j]) // 20 == 1 for i, j in zip(left, right, strict=True)], dtype=bool)

    monkeypatch.setattr(grouping, "stored", counted)
    alike = lambda values, left, right: np.array([int(values[i]) // 10 == int(values[j]) // 10 or int(values[j]) > 19 < int(values[i]) for i, j in zip(left, right, strict=True)], dtype=bool)
    members = spark.range(40).selectExpr("explode(array(1L, 2L, 3L)) AS bucket", "id", "1L AS size").where("id < 37 + bucket")
    texts = spark.range(40).selectExpr("id", "CAST(CAST(id AS STRING) AS BINARY) AS content")
    found = grouping.linked_groups(members, ["size"], lambda p, q: F.lit(True), lambda ids: texts.join(ids, "id", "left_semi"), same=same, hints=texts, alike=alike)
    assert {(r.id, r.component) for r in found.distinct().collect()} == {(i, 20) for i in range(21, 40)}
    if wide > 1:
        # Of the first 20 items none are linked, so all their pairs that are alike are compared, beside those with the smallest item
        assert max(counts) <= 120 and 39 + 90 + 19 <= compared.value <= 39 + 90 + 190


def test_contained_items_are_those_of_all_pairs(spark, docs):
    texts = known()
    items = [(1, " ".join(words(texts[5])[20:55])), (2, " ".join(words(texts[0])[-70:-20])), (3, "not in any of these texts at all"), (4, None), (5, "Word"), (2, " ".join(words(texts[0])[-70:-20]))]
    runs = lambda t: {tuple(w[k : k + 5]) for w in [folded(t)] for k in range(max(1, len(w) - 4)) if w}
    expected = {(d, i) for d, t in texts.items() for i, x in items if runs(x) and 100 * len(runs(x) & runs(t)) >= 80 * len(runs(x))}
    found = decontamination.contained_items(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect() if r.doc_id is not None} == expected
    assert decontamination.contained_items(docs, spark.createDataFrame([], "item_id int, text string")).isEmpty()


def test_rule_counts_are_those_of_the_text(spark):
    text = "a b c a b c\nsame line\nsame line\n\n\n é# <x>"
    df = spark.createDataFrame([(1, text, "en"), (2, None, None)], "doc_id long, text string, lang string")
    one, none = quality_rules.fertility_rules(df, quality_rules.vocabulary()).orderBy("doc_id").collect()
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (12, 27, 3, 1, 6)
    assert (none.n_words, none.kept, none.base_failed) == (0, False, True) and one.base_failed


def test_a_mix_keeps_to_its_weights_and_passes_shortages_to_siblings(spark):
    rows = [(i, "w " * 10, s) for i, s in enumerate(["a"] * 400 + ["b"] * 400 + ["c"] * 20 + [None] * 10)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    levels = {"half": F.when(F.col("source") == "a", F.lit("one")).otherwise(F.lit("two")), "source": F.col("source")}
    mix = mixing.mixed_to_weights(df, levels, {}, share=0.5, max_epochs=2, seed=1)
    taken = {r.source: r["count"] for r in mix.groupBy("source").count().collect()}
    # 415 documents' worth: half each; within the second half c and null give all they have twice, b the rest.
    assert taken[None] == 20 and taken["c"] == 40 and taken["a"] == 207 and taken["b"] in (146, 147)
    again = mixing.mixed_to_weights(df.repartition(7), levels, {}, share=0.5, max_epochs=2, seed=1)
    assert sorted(map(str, mix.collect())) == sorted(map(str, again.collect()))
    assert mixing.mixed_to_weights(df.limit(0), levels, {}).isEmpty()


def test_languages_of_unseen_texts(spark):
    draw = random.Random(4)
    make = lambda n: [(i, " ".join(sentence(draw, lang) for _ in range(3)), lang) for i in range(n) for lang in VOCABULARY]
    schema = "doc_id long, text string, lang string"
    model = language_id.fit(spark.createDataFrame(make(60), schema))
    unseen = spark.createDataFrame([(i, t, lang) for i, (_, t, lang) in enumerate([*make(20), (0, None, "und"), (0, "12 34", "und"), (0, "\U0001f600 \U0001f680", "und")])], schema)
    found = {r.doc_id: r for r in language_id.predict(unseen, model).collect()}
    assert all(found[r.doc_id].lang_pred == r.lang and 0 <= found[r.doc_id].score <= 1 for r in unseen.collect())
    assert language_id.fit(unseen.limit(0)) is None


def test_quality_from_positives_and_unlabelled_text(spark):
    draw = random.Random(6)
    good = lambda: " ".join(sentence(draw) for _ in range(4))
    rows = [(i, good() if i % 4 else good().upper().replace(" ", "!! "), int(i % 4 > 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.fit(df, df.where("doc_id < 300").select("doc_id", "quality"))
    held = quality_classifier.scores(df.where("doc_id >= 300"), model).join(df, "doc_id").collect()
    assert min(r.score for r in held if r.quality) > max(r.score for r in held if not r.quality)
    assert quality_classifier.scores(df.limit(1).withColumn("text", F.lit(None).cast("string")), model).first().score is not None


def test_archives_come_back_as_they_were(spark, scratch):
    # Made up for the test: two versions of the legacy format, one record of each with the same payload
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    same, other = http + b"<p>a\r\n\r\nb\xff</p>", http
    one = b"1 0 X\nURL IP-address Archive-date Content-type Archive-length\n"
    two = b"2 0 X\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    os.makedirs(f"{scratch}/arc")
    with open(f"{scratch}/arc/1.arc", "wb") as f:
        f.write(b"filedesc://1 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(one), one))
        f.write(b"http://a/1 1.2.3.4 20010203040506 text/html %d\n%s\n" % (len(same), same))
        f.write(b"dns:a 1.2.3.4 20010203040506 text/dns 3\nxyz\n")
    with open(f"{scratch}/arc/2.arc", "wb") as f:
        f.write(b"filedesc://2 0.0.0.0 20010203040506 text/plain 200 - - 0 2 %d\n%s\n" % (len(two), two))
        f.write(b"http://a/2 1.2.3.4 20010203040507 text/html 200 - - 0 2 %d\n%s\n" % (len(same), same))
        f.write(b"http://a/3 1.2.3.4 20010203040507 text/html 200 - - 0 2 %d\n%s\n" % (len(other), other))
    archives.write_warc(archives.read_arc(spark, f"{scratch}/arc"), f"{scratch}/warc", F.regexp_extract("target_uri", r"(\d)$", 1).try_cast("long"))
    found = {r.target_uri: r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert {u: r.record_type for u, r in found.items()} == {"http://a/1": "revisit", "http://a/2": "response", "http://a/3": "response", "dns:a": "resource"}
    assert bytes(found["http://a/2"].block) == same and bytes(found["http://a/1"].block) == http and bytes(found["dns:a"].block) == b"xyz"
    assert found["http://a/1"].refers_to == found["http://a/2"].record_id and found["http://a/1"].payload_bytes == len(same) - len(http)
    assert found["http://a/1"].warc_date == "2001-02-03T04:05:06Z"
