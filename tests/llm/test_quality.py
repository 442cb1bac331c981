"""Quality network and rules: held-out accuracy, counts by plain Python, odd rows."""

import re
from collections import Counter

import pytest

from feedlens.llm.byte_convolution import fit_classifier, good_documents, quality_scores
from feedlens.llm.frames import in_fold, read_table
from feedlens.llm.quality_rules import fit_rules, passing_documents, rule_verdicts

ODD = [(1, None), (2, ""), (3, "\n \n"), (4, "é # $ one\n\n one\none"), (5, "a b c d e f g h " * 5 + "end"), (6, "word " * 40_000),
       (6, "word " * 40_000), (None, "no id"), (7, "same line here\n" * 30)]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")


def odd_frame(spark):
    return spark.createDataFrame([(*r, "x") for r in ODD], "doc_id long, text string, score string")


def held_out(labels, found, column):
    joined = found.join(labels.where(in_fold("doc_id", (5, 0))).where("quality is not null"), "doc_id").toPandas()
    right = joined[column].astype(int) == joined["quality"]
    return right.mean(), right[joined.quality == 1].mean()


def test_network_on_held_out_rows(spark, tables):
    documents, labels = tables
    classifier = fit_classifier(documents, labels)
    found = quality_scores(documents, classifier)
    accuracy, kept = held_out(labels, found, "predicted")
    assert accuracy > 0.9 and kept > 0.95
    odd = quality_scores(odd_frame(spark), classifier).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert good_documents(odd_frame(spark), classifier).columns == ["doc_id", "text", "score"]


def test_rules_on_held_out_rows(spark, tables):
    documents, labels = tables
    model = fit_rules(documents, labels)
    found = rule_verdicts(documents, model)
    accuracy, kept = held_out(labels, found.where("n_words >= 20"), "kept")
    assert accuracy > 0.95 and kept > 0.95
    assert passing_documents(documents, model).count() == found.where("kept").count()


def test_counts(spark):
    found = sorted(rule_verdicts(odd_frame(spark), None).collect(), key=lambda r: str(r.doc_id))
    for row, (_, text) in zip(found, sorted(ODD, key=lambda r: str(r[0]))):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if seen[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_no_labels(spark, tables):
    documents, labels = tables
    assert {r.score for r in quality_scores(odd_frame(spark), fit_classifier(documents, labels.limit(0))).collect()} == {0.5}
    assert fit_rules(documents, labels.limit(0)) is None
