"""Rearranged texts against a plain string version."""

import re
from hashlib import sha256

from zstandard import ZstdDecompressor

from feedlens.llm.fill_middle import fill_in_middle, framed_texts, plain_texts, planned_cuts, text_digests

# Made up for the test: marks inside texts, unended and empty lines, characters of one to four bytes.
TEXTS = [None, "", "\n", "one line", "a\nb\nc\n", "a\n\n\nb", "é😀\nß" * 300, "has <S> inside\nand more\n", "x" * 500,
         "<P\n<\n<S\n>M>\n" * 20, "\r\n\ttabs\r\n", "word " * 50 + "\n" + "漢字\n" * 99]


def frame(spark):
    rows = [(k, text, "n") for k, text in enumerate(TEXTS * 8)]
    return spark.createDataFrame([*rows, *rows[:20], (None, "no id\nat all", "n")], "doc_id long, text string, form string")


def expected(doc_id, text):
    """Form, lengths and output by plain string work."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    first, second = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:second], lines[second:]))
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_strings_at_any_frame_size(spark):
    docs = frame(spark)
    for size in (1, 7, 64, 1 << 16):
        filled = fill_in_middle(planned_cuts(framed_texts(docs, frame_bytes=size)), frame_bytes=size)
        rows = text_digests(filled).collect()
        assert len(rows) == docs.count()
        for row in rows:
            text = "no id\nat all" if row.doc_id is None else TEXTS[row.doc_id % len(TEXTS)]
            n, form, prefix, middle, output = expected(row.doc_id, text)
            assert tuple(row) == (row.doc_id, n, form, prefix, middle, sha256(output.encode()).hexdigest(),
                                  sha256((text or "").encode()).hexdigest())


def test_texts_and_originals_come_back(spark):
    filled = fill_in_middle(planned_cuts(framed_texts(frame(spark), frame_bytes=16)), frame_bytes=16)
    for row in plain_texts(filled).collect():
        text = "no id\nat all" if row.doc_id is None else TEXTS[row.doc_id % len(TEXTS)]
        assert (row.form, row.text, row.restored) == (*expected(row.doc_id, text)[1::3], text or "")
    # The frames of a text, end to end, are one compressed file.
    frames = filled.where("doc_id = 11").first().frames
    whole = ZstdDecompressor().stream_reader(b"".join(f.data for f in frames), read_across_frames=True).read()
    assert whole.decode() == expected(11, TEXTS[11])[4]


def test_rate_and_empty_table(spark):
    framed = framed_texts(frame(spark))
    assert {row.form for row in planned_cuts(framed, rate=0).collect()} == {"plain"}
    assert {row.form for row in planned_cuts(framed, suffix_first=100).collect()} == {"plain", "spm"}
    assert text_digests(fill_in_middle(planned_cuts(framed_texts(frame(spark).limit(0))))).count() == 0
