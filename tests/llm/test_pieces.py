"""Token counts and dropout segmentations against the SentencePiece library."""

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from feedlens.llm.pieces import DropoutEncoder, piece_model, safe_parts, token_counts, varied_pieces

TEXTS = ["", " ", "  two  spaces  ", "a ", "</s> <s> [INST]", "line\n\n break\t", "é ﬁ ① 😀😀", "x" * 5000, "1234 5,678.90",
         "a▁b ▁ c", "Ünïcödé wörds and plain ones", "word " * 3000, None]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=piece_model())


def frame(spark):
    return spark.createDataFrame([(k, t, "n") for k, t in enumerate(TEXTS)] * 2, "doc_id long, text string, n_tokens string")


def test_counts_equal_the_library(spark, library):
    for row in token_counts(frame(spark), limit=100).collect():
        text = TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
        assert row.over_limit == (row.n_tokens > 100)


def test_without_dropout_pieces_equal_the_library(library):
    encoder = DropoutEncoder(piece_model(), 0.0, 1)
    for text in filter(None, TEXTS):
        if "▁" not in text:
            parts = safe_parts(text)
            ids = np.frombuffer(b"".join(encoder.encode_parts(parts, [0] * len(parts))), np.int32)
            assert ids.tolist() == library.encode(text)


def test_dropout_is_lossless_varied_and_repeatable(spark, library):
    first = {r.doc_id: r for r in varied_pieces(frame(spark), dropout=0.3).collect()}
    again = {r.doc_id: r for r in varied_pieces(frame(spark).repartition(3), dropout=0.3).collect()}
    assert first == again and all(r.lossless for r in first.values())
    assert any(r.token_ids != library.encode(TEXTS[k] or "") for k, r in first.items())
    plain = first[10]
    assert library.decode(plain.token_ids) == TEXTS[10]
    same = spark.createDataFrame([(k, "internationally understandable sentences", "") for k in range(40)],
                                 "doc_id long, text string, x string")
    assert len({tuple(r.token_ids) for r in varied_pieces(same, dropout=0.3).collect()}) > 1


def test_every_occurrence_has_its_own_draws(spark, library):
    text = " ".join(["understandable"] * 4000)
    docs = spark.createDataFrame([(1, text, 0), (1, text, 1), (2, text, 0)], "doc_id long, text string, copy int")
    rows = varied_pieces(docs, copy="copy").collect()
    assert len({tuple(r.token_ids) for r in rows}) == 3 and all(r.lossless for r in rows)
    encoder = DropoutEncoder(piece_model(), 0.1, 1)
    (whole,), (merges,) = encoder.whole_parts(["understandable"])
    found = encoder.encode_parts(["understandable"] * 20000, range(20000))
    assert len(set(found)) > 20
    # A word stays whole if none of its merges is skipped, or if other merges lead to the same pieces.
    first = encoder.waits(np.arange(20000, dtype=np.uint64))
    assert all(ids == whole for ids, wait in zip(found, first) if wait >= merges)
    assert abs((first >= merges).mean() - 0.9 ** merges) < 0.02


def test_empty_table(spark):
    assert varied_pieces(frame(spark).limit(0)).count() == token_counts(frame(spark).limit(0)).count() == 0
