"""Toxicity lexicon: folding, exception phrases and held-out accuracy."""

import time

import numpy as np

from feedlens.llm.frames import in_fold, read_table
from feedlens.llm.toxicity import Lexicon, folded, learn, toxicity_scores


def test_disguised_words_are_found():
    # Insults are made up of harmless stand-ins here: "trash" and "clown".
    lexicon = Lexicon({folded("trash").strip(): 5.0, folded("clown").strip(): 5.0}, 1.0, -2.0)
    for text in ("TRASH", "7r4sh!", "trаsh", "ｔｒａｓｈ", "you c1own", "trashy", "😀trash", "。trash", "tràsh", "tra\u0301sh", "ｃ１own"):
        assert lexicon.score(text) > 0.5, text
    for text in ("", None, "a trash can", "trash-can", "class clown", "entrash", "fine words"):
        assert lexicon.score(text) < 0.5, text
    assert lexicon.score("a trash can of trash") > 0.5
    assert lexicon.score("clown" + " word" * 20_000) < lexicon.score("clown")


def test_matches_are_those_outside_every_phrase():
    lexicon = Lexicon({"trash": 1.0, "can": 1.0, "scum": 1.0})
    text = folded("trash can trash scum pond scum line can soap scum trash bags trash can can " * 40)
    found, spared = [], []
    for words, spans in ((lexicon.weights, found), (map(folded, lexicon.exceptions), spared)):
        for word in words:
            word = " " + word.strip()
            spans += [(at, at + len(word), word.strip()) for at in range(len(text)) if text.startswith(word, at)]
    plain = [word for a, b, word in found if not any(c <= a and b <= d for c, d, _ in spared)]
    assert sorted(lexicon.matches(text)) == sorted(plain) and plain
    started = time.perf_counter()
    lexicon.matches(folded("trash can " * 200_000))
    assert time.perf_counter() - started < 20


def test_odd_rows(spark, sf001):
    documents, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    docs = spark.createDataFrame([(1, None, 0.5), (1, None, 0.5), (None, "", 0.5)], "doc_id long, text string, score double")
    rows = toxicity_scores(docs, documents, labels).collect()
    assert len(rows) == 3 and all(r.predicted == 0 and 0 <= r.score < 0.3 for r in rows)
    assert toxicity_scores(docs.limit(0), documents, labels).count() == 0


def test_held_out_rows(spark, sf001):
    documents, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    found = toxicity_scores(documents, documents, labels)
    assert found.count() == documents.count()
    rows = found.join(labels.where(in_fold("doc_id", (4, 2))).where("toxic is not null"), "doc_id").toPandas()
    assert (rows.predicted == rows.toxic).mean() > 0.95
    assert rows[rows.toxic == 1].predicted.mean() > 0.8


def test_nothing_to_learn():
    assert learn(["fine words"], np.zeros(1)).weights == {} and learn([], np.zeros(0)).score("x") < 0.9
