"""Classes and links of near-equal texts against a brute-force comparison."""

import random

import pytest

from feedlens.llm import jaccard_join
from feedlens.llm.jaccard_join import linked_classes, one_of_each_class

SCHEMA = "doc_id long, text string, lang string, path string"


def made_up_rows():
    """Invented texts: copies, near copies, a shared passage, short, empty and null texts."""
    rng = random.Random(1)
    def words(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage, base = words(40), words(120)
    texts = [" ".join(words(60) + passage) for _ in range(70)]
    for _ in range(90):
        changed = list(base)
        for _ in range(rng.randrange(4)):
            changed[rng.randrange(120)] = "new"
        texts.append(" ".join(changed))
    texts += [" ".join(base)] * 20 + ["", None, " \n", "one two", "one two", "one  two", "word " * 3000]
    rows = [(k, text, "en", "x") for k, text in enumerate(texts)]
    return rows + [rows[3], (None, "text of a row without id that is long enough", None, None)]


def shingles(text):
    words = (text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    texts = sorted({text or "" for _, text, *_ in rows})
    sets = [shingles(t) for t in texts]
    links = {t: set() for t in texts}
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and shared >= 0.8 * len(sets[a] | sets[b]):
                links[texts[a]].add(texts[b])
                links[texts[b]].add(texts[a])
    ids = {t: min((i for i, x, *_ in rows if (x or "") == t and i is not None), default=None) for t in texts}
    classes = {}
    for text in texts:
        seen, todo = {text}, [text]
        while todo:
            for other in links[todo.pop()] - seen:
                seen.add(other)
                todo.append(other)
        classes[text] = min((ids[t] for t in seen if ids[t] is not None), default=None)
    return sorted(((i, classes[t or ""], len(links[t or ""])) for i, t, *_ in rows), key=str)


@pytest.mark.parametrize("block", [1024, 25])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block)
    rows = made_up_rows()
    found = linked_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.class_id, r.n_links) for r in found), key=str) == expected(rows)


def test_one_row_of_each_class_stays(spark):
    rows = made_up_rows()
    kept = one_of_each_class(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "path"]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted({c for _, c, _ in expected(rows)}, key=str)


def test_empty_table(spark):
    assert linked_classes(spark.createDataFrame([], SCHEMA)).count() == 0
