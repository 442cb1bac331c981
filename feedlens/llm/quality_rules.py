"""Quality rules: counts that any good text keeps to, and a linear model with fixed thresholds.

The model is a logistic regression on hashed n-grams: single words, differences of
neighbouring words and runs of four bytes.  A text's features are the shares of its n-grams in
each hash bucket, so its score is a mean of learned weights and needs no feature table.  A
second fit on rows set aside turns scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.llm.frames import byte_slices, labelled_texts, text_bytes
from feedlens.llm.words import Words, find_words, mixed, windows

BUCKETS = 1 << 16
KINDS = 3
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
#: A text fails the base rules below this many words, or if more than this percentage of its
#: words stands in repeated windows of eight words.
FEWEST_WORDS, MOST_REPEATED, WINDOW = 20, 30, 8
#: A text that passes the base rules is kept from this probability of good quality.
KEPT_FROM = 0.3


def features(data: np.ndarray, offsets: np.ndarray, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """(row, bucket) of every n-gram, one pair of arrays for each kind."""
    bits = np.uint64(48)
    single = words.row, (words.hash >> bits).astype(np.int64)
    # Equal neighbours have difference 0, so repetition of any word is one feature.
    inside = np.flatnonzero(words.row[1:] == words.row[:-1])
    double = words.row[inside], (mixed(words.hash[inside + 1] - words.hash[inside]) >> bits).astype(np.int64)
    wide = data.astype(np.uint32)
    runs = (wide[3:] | wide[2:-1] << 8 | wide[1:-2] << 16 | wide[:-3] << 24) if len(data) > 3 else wide[:0]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = np.flatnonzero(row[3:] == row[:-3])
    chars = row[inside], (runs[inside] * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)
    return [single, double, chars]


@dataclass
class NgramModel:
    """Weights by kind and bucket, with the line that calibrates their mean."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def raw(self, found: list[tuple[np.ndarray, np.ndarray]], rows: int) -> np.ndarray:
        """Sum over kinds of each text's mean weight."""
        total = np.zeros(rows)
        for weights, (row, bucket) in zip(self.weights, found):
            total += np.bincount(row, weights[bucket], rows) / np.maximum(np.bincount(row, minlength=rows), 1)
        return total

    def probability(self, found: list[tuple[np.ndarray, np.ndarray]], rows: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(found, rows) + self.intercept, -50, 50)))


def fit(texts: list[str], labels: np.ndarray, steps: int = 120, rate: float = 2.0) -> NgramModel:
    """Fit weights on four fifths of the texts and calibrate on the rest."""
    column = pa.array(texts, pa.large_string())
    kinds: list[list] = [[] for _ in range(KINDS)]
    first = 0
    for part in byte_slices([pa.RecordBatch.from_arrays([column], names=["text"])]):
        data, offsets = text_bytes(part.column("text"))
        for kind, (row, bucket) in zip(kinds, features(data, offsets, find_words(data, offsets))):
            pair, count = np.unique((row + first) * BUCKETS + bucket, return_counts=True)
            kind.append(((pair // BUCKETS).astype(np.int32), (pair % BUCKETS).astype(np.int32), count.astype(np.float32)))
        first += part.num_rows
    rows = len(texts)
    shares = []
    for kind in kinds:
        row, bucket, count = (np.concatenate(x) for x in zip(*kind))
        kind.clear()
        count /= np.maximum(np.bincount(row, count, rows), 1)[row].astype(np.float32)
        shares.append((row, bucket, count))
    learn = np.arange(rows) % 5 != 0
    weights, moved = np.zeros((KINDS, BUCKETS)), np.zeros((KINDS, BUCKETS))
    bias = 0.0

    def summed() -> np.ndarray:
        return sum(np.bincount(row, w[bucket] * share, rows) for w, (row, bucket, share) in zip(weights, shares))

    for _ in range(steps):
        error = np.where(learn, 1 / (1 + np.exp(-np.clip(summed() + bias, -50, 50))) - labels, 0)
        bias -= 0.5 * error.sum() / learn.sum()
        for w, m, (row, bucket, share) in zip(weights, moved, shares):
            gradient = np.bincount(bucket, error[row] * share, BUCKETS)
            m += gradient ** 2
            w -= rate * gradient / (np.sqrt(m) + 1e-3)
    model = NgramModel(weights)
    score, own = summed()[~learn], labels[~learn]
    # Targets slightly inside 0 and 1 keep the calibrated line finite when classes separate.
    good, poor = (own > 0.5).sum(), (own < 0.5).sum()
    goal = np.where(own > 0.5, (good + 1) / (good + 2), 1 / (poor + 2))
    scale = score.std() or 1.0
    line = np.array([1.0, bias])
    design = np.stack((score / scale, np.ones(len(score))), axis=1)
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(design @ line, -50, 50)))
        curve = (design * (guess * (1 - guess))[:, None]).T @ design + 1e-3 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, design.T @ (guess - goal)), -2, 2)
    model.slope, model.intercept = float(line[0] / scale), float(line[1])
    return model


def counts(data: np.ndarray, offsets: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """Base counts of each text: words, their characters, symbols, repeated lines and words."""
    rows = len(offsets) - 1
    # Every code point has one byte that does not continue another.
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    n_words = np.bincount(words.row, minlength=rows)
    out = {"n_words": n_words,
           "word_chars": np.bincount(words.row, starts[words.end] - starts[words.start], rows).astype(np.int64)}
    symbols = np.concatenate(([0], np.cumsum(_SYMBOL[data])))
    out["n_symbols"] = symbols[offsets[1:]] - symbols[offsets[:-1]]

    # Equal (row, window) pairs mark all their words.
    first, window = windows(words, WINDOW)
    row = words.row[first]
    order = np.lexsort((window, row))
    same = (window[order][1:] == window[order][:-1]) & (row[order][1:] == row[order][:-1])
    again = np.zeros(len(order), dtype=bool)
    again[1:] |= same
    again[:-1] |= same
    cover = np.zeros(len(words.row) + WINDOW + 1, dtype=np.int64)
    begins = first[order[again]]
    np.add.at(cover, begins, 1)
    np.add.at(cover, begins + WINDOW, -1)
    out["n_repeat_words"] = np.bincount(words.row, np.cumsum(cover)[:len(words.row)] > 0, rows).astype(np.int64)
    return out


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_rules(documents: DataFrame, labels: DataFrame, fold: tuple[int, int] = (5, 0),
              max_training_rows: int = 3000) -> NgramModel | None:
    """Learn from at most ``max_training_rows`` rows of ``labels`` (doc_id, quality).

    Their texts come from ``documents``; rows in the held-out ``fold`` are never learned from.  None if
    there are too few labels of either kind; then only the base rules decide.
    """
    texts, known = labelled_texts(documents, labels, "quality", fold, max_training_rows)
    return fit(texts, known) if min(known.sum(), (1 - known).sum()) >= 10 else None


def judged(batch: pa.RecordBatch, model: NgramModel | None) -> dict[str, np.ndarray]:
    """Counts, base_failed, score and kept for each row's text."""
    data, offsets = text_bytes(batch.column("text"))
    words = find_words(data, offsets)
    found = counts(data, offsets, words)
    found["n_dup_lines"] = np.array([repeated_lines(t or "") for t in batch.column("text").to_pylist()], np.int64)
    found["base_failed"] = ((found["n_words"] < FEWEST_WORDS)
                            | (100 * found["n_repeat_words"] > MOST_REPEATED * found["n_words"]))
    found["score"] = (model.probability(features(data, offsets, words), batch.num_rows) if model
                      else np.ones(batch.num_rows))
    found["kept"] = ~found["base_failed"] & (found["score"] >= KEPT_FROM)
    return found


def rule_verdicts(docs: DataFrame, model: NgramModel | None) -> DataFrame:
    """Counts and the verdict for every whole text of ``docs``.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    score (calibrated probability of good quality), kept.  A null text is empty: it has no words
    and fails.  Repeated rows are judged each.  An empty table gives an empty result.
    """
    names = [*COUNTS, "base_failed", "score", "kept"]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            found = judged(batch, model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(found[n]) for n in names)],
                                             names=["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(
        judge, "doc_id long, " + ", ".join(f"{n} long" for n in COUNTS) + ", base_failed boolean, score double, kept boolean")


def passing_documents(docs: DataFrame, model: NgramModel | None) -> DataFrame:
    """Rows of ``docs``, with all columns, that the rules keep."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            yield batch.filter(pa.array(judged(batch, model)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
