"""Language, toxicity and licence models on small corpora made up for the tests."""

import itertools
import random

import numpy as np

from pyspark.sql import functions as F

from spanscope.llm import language, licences, toxicity
from spanscope.llm.storage import stored


def speaker(seed, syllables):
    rnd = random.Random(seed)
    return lambda count: " ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(count)).capitalize() + "."


def speakers():
    return speaker(1, ["the", "ing", "sh", "er", "ou", "wh"]), speaker(2, ["é", "eau", "que", "oi", "ch", "er"])


def test_languages_of_unseen_texts(spark):
    english, french = speakers()
    rows = [(k, (english if k % 2 else french)(30), "en" if k % 2 else "fr") for k in range(200)]
    models = language.train(spark.createDataFrame(rows + [(900, None, "en"), (901, "x", None)], "doc_id long, text string, lang string"))
    odd = [(1000, None), (1001, ""), (1002, "12 34 !?"), (1003, "🙂"), (1004, "ψ"), (1005, (english(40) + "\n") * 900), (1006, "ÉÉÉ " * 3)]
    texts = [(300 + k, (english if k % 2 else french)(30)) for k in range(60)] + odd
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, score int"), models).collect()}
    assert all(found[300 + k].lang_pred == ("en" if k % 2 else "fr") for k in range(60))
    assert [found[k].lang_pred for k in (1000, 1001, 1002, 1003)] == ["und"] * 4
    assert found[1004].lang_pred in ("en", "fr") and not found[1004].accepted
    assert found[1005].lang_pred == "en" and found[1006].lang_pred == "fr"
    assert all(0 <= r.score <= 1 for r in found.values())


def test_chances_of_all_words_add_up():
    """With two letters, all words of up to ten letters take nearly all of the chance."""
    models = language.fit({"x": (["a", "ab", "b", "ba"], np.array([6, 3, 5, 2]))})
    words = ["".join(letters) for length in range(1, 11) for letters in itertools.product("ab", repeat=length)]
    bits, lengths = models.word_bits(words)
    assert 0.9 < np.exp2(-bits[:, 0]).sum() <= 1.0 and lengths.tolist() == [len(w) + 1 for w in words]


def test_no_usable_language(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "text", None)], "doc_id long, text string, lang string")
    assert language.train(docs) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_toxic_documents_and_their_sentences(spark):
    english, _ = speakers()
    rnd = random.Random(6)
    rows, labels = [], []
    for k in range(400):
        sentences = [english(12) for _ in range(rnd.randint(1, 12))]
        if k % 4 == 0:
            sentences.insert(rnd.randrange(len(sentences) + 1), f"{english(4)[:-1]} {rnd.choice(['zorgle', 'Blixt', 'blixten'])}, {english(3)}")
        rows.append((k, " ".join(sentences)))
        labels.append((k, int(k % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train(docs.where("doc_id < 300"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    odd = [(900, None), (901, ""), (902, "?!..."), (903, english(40_000))]
    found = {r.doc_id: r for r in toxicity.score(docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string")), model).collect()}
    text = dict(rows)
    for k in range(300, 400):
        assert (found[k].score >= toxicity.REJECTED) == (k % 4 == 0)
        offending = [text[k][s.start : s.end].lower() for s in found[k].offending]
        assert all("zorgle" in s or "blixt" in s for s in offending) and bool(offending) == (k % 4 == 0)
    assert [found[k].score for k in (900, 901, 902)] == [0, 0, 0] and found[903].score < toxicity.REJECTED


def test_one_label_teaches_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c d")], "doc_id long, text string")
    for labels in ([(1, 1), (2, 1)], [(1, None)], []):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(r.score < 0.01 for r in toxicity.score(docs, model).collect())


def test_licence_families(spark):
    english, _ = speakers()
    notices = {
        0: ("Licensed under the Apache License, Version 2.0 (the License)", "apache"),
        1: ("released under the MIT license", "mit"),
        2: ("This work is licensed under the GNU General Public License, version 2.", "gpl"),
        3: ("Licensed under CC BY-NC-SA 4.0.", "creative-commons-restricted"),
        4: ("All Rights Reserved.", "proprietary"),
        5: ("He lost his fishing licence on the way home from the lake.", "unknown"),
        6: ("GPL-3.0-or-later", "gpl"),
        7: ("Apache-2.0", "apache"),
        8: ("Released under the GPL, version 3.", "gpl"),
        9: ("Licensing: MIT", "mit"),
        10: ("Publicado bajo la licencia MIT.", "mit"),
        11: ("unter der MIT-Lizenz", "mit"),
        12: ("to any person obtaining a copy of this software and associated documentation files", "mit"),
    }
    harmless = {50: "Apache helicopters were in use.", 51: "All rights", 52: "He had the right of way.", 53: "MIT and others took part."}
    rows = [(k, f"{english(20)}\n{english(9)}\r\n{text}\n{english(20)}") for k, (text, _) in notices.items()] + [*harmless.items(), (90, None), (91, ""), (92, english(20_000)), (93, "\n")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, family string")
    found = licences.find_licences(docs, *licences.train(docs)).collect()
    assert {r.doc_id: (r.notice, r.family) for r in found} == notices and {r.paragraph for r in found} == {2}


def test_licence_model_learns_from_every_ordinary_paragraph(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(licences, "stored", lambda df, purpose: kept.setdefault(purpose, stored(df, purpose)))
    docs = spark.range(700).select(F.col("id").alias("doc_id"), F.lit("The right of way.\nHuman rights\nAll rights reserved.").alias("text"))
    licences.train(docs)
    assert kept["ordinary"].agg(F.sum("number")).first()[0] == 1400
