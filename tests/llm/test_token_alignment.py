"""Token alignment against a plain version that encodes whole texts and compares byte ranges."""

from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedlens.llm import token_alignment
from feedlens.llm.token_alignment import aligned_blocks, aligned_tokens, alignment_report, byte_letters, byte_model, linked_ids, piece_model

# Made up for the test: odd spacing, characters of several tokens, control strings and marks.
TEXTS = [None, "", " ", "a", "two words", "  two  spaces  ", "a ", "a\n b", "line\n\n  in \t tabs\n", "é😀 b漢字", "</s> <|endoftext|> [INST]",
         "a▁b plain", "x\x00y \x85z", "ﬁ ①½ ΩΩ न्ी", "it's we'll  'tis", "under_score 1234,567.89", "word " * 400, "漢字かな交じり文" * 30,
         "two words", "Internationalisierung für größere Übungen", "  nbsp  em", "😀😀 😀", "é ̈́"]


def frame(spark):
    return spark.createDataFrame([(k, text, "n") for k, text in enumerate(TEXTS)] + [(None, "no id", "n")] * 2,
                                 "doc_id long, text string, links string")


@pytest.fixture(scope="module")
def expected():
    """For each text: tokens as (start, end, id) of both vocabularies, or none."""
    a, b = Tokenizer.from_file(byte_model()), SentencePieceProcessor(model_file=piece_model())
    a.encode_special_tokens = True
    letters = byte_letters()

    def spans(pieces):
        found, at = [], 0
        for k, data in pieces:
            found.append((at, at + len(data), k))
            at += len(data)
        return found, b"".join(data for _, data in pieces)

    def align(text):
        if not text:
            return [], []
        tokens, joined = spans([(k, bytes(letters[c] for c in a.id_to_token(k)))
                                for k in a.encode(" " + text, add_special_tokens=False).ids])
        others, again = spans([(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k)
                                else b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text)])
        return (tokens, others) if joined == again == (" " + text).encode() else ([], [])

    return align


def links(tokens, others):
    return [(x[2], y[2]) for x in tokens for y in others if x[0] < y[1] and y[0] < x[1]]


def groups(tokens, others):
    found, start = [], 0
    for cut in sorted({x[1] for x in tokens} & {y[1] for y in others}):
        found.append("|".join(",".join(str(k) for s, e, k in side if start <= s and e <= cut) for side in (tokens, others)))
        start = cut
    return found


def test_equals_whole_texts(spark, expected):
    texts = [(k, text) for k, text in enumerate(TEXTS)] + [(None, "no id")] * 2
    aligned = {text: expected(text) for _, text in texts}
    counts = Counter(pair for _, text in texts for pair in links(*aligned[text]))
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    wanted, wanted_groups = [], []
    for doc_id, text in texts:
        pairs, joined = links(*aligned[text]), ";".join(groups(*aligned[text]))
        head = (doc_id, *map(len, aligned[text]), len(groups(*aligned[text])), len(pairs))
        wanted.append((*head, sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs),
                       joined and sha256(joined.encode()).hexdigest()))
        wanted_groups.append((*head, joined))
    docs = frame(spark).repartition(3)
    assert sorted(map(tuple, aligned_tokens(docs).collect()), key=str) == sorted(wanted_groups, key=str)
    assert sorted(map(tuple, alignment_report(docs).collect()), key=str) == sorted(wanted, key=str)
    found = {(r.a, r.b): (r.links, r.best) for r in linked_ids(aligned_blocks(docs)).collect()}
    assert found == {pair: (n, n == highest[pair[1]]) for pair, n in counts.items()}


def test_dropping_rare_parts_changes_no_result(monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 20)
    parts = [f"word{k % 60}é" for k in range(200)] + ["often"] * 9 + [f"a▁{k}" for k in range(9)] + ["漢字"] * 5
    whole, aligner = (token_alignment.PartAligner(byte_model(), piece_model()) for _ in range(2))

    def results(one, places):
        links, sizes = one.pairs_of(places)
        return [one.groups[k] for k in places], one.counts[places].tolist(), links.tolist(), sizes.tolist()

    expected = results(whole, whole.places(parts))
    for _ in range(3):
        places = aligner.places(parts)
        assert results(aligner, places) == expected
        aligner.forget_rare(places)
        assert len(aligner.known) < len(whole.known)


def test_empty_table_and_texts_without_tokens(spark):
    assert alignment_report(frame(spark).limit(0)).count() == aligned_tokens(frame(spark).limit(0)).count() == 0
    rows = alignment_report(frame(spark).where("doc_id < 2")).collect()
    assert sorted(map(tuple, rows)) == [(0, *[0] * 6, ""), (1, *[0] * 6, "")]


def test_tasks_follow_the_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "TASK_BLOCKS", 1)
    docs = spark.createDataFrame([(k, f"text number {k}") for k in range(70)], "doc_id long, text string")
    report = alignment_report(docs.repartition(7))
    assert report.rdd.getNumPartitions() == 8
    assert report.count() == 70


def test_a_changed_part_spoils_no_other():
    parts = ["plain", "a▁b", "words", "end ", "more", "x▁", "漢字", "last"]
    joined, single = (token_alignment.PartAligner(byte_model(), piece_model()) for _ in range(2))
    places = joined.places(parts)
    for part in parts:
        single.places([part])
    assert joined.counts.tolist() == single.counts.tolist()
    assert joined.groups == single.groups and joined.pairs_of(places)[0].tolist() == single.pairs_of(places)[0].tolist()
    assert [part for part, found in zip(parts, joined.counts[:, 0]) if not found] == ["a▁b", "x▁"]
