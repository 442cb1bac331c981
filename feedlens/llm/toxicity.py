"""Toxicity: a weighted lexicon, matched in one pass over disguised spellings.

Text is folded first: letters of other scripts that look like Latin ones, full-width
letters and digits put for letters become plain letters, and anything else that is no letter
separates words.  The lexicon holds beginnings of words with a weight each, learned from
labelled texts.  An Aho-Corasick automaton finds all of them at once.  Matches inside an exception
phrase don't count.  The weighted sum is normalised by the text's length and turned into
a probability.
"""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import byte_slices, in_fold, labelled_texts

#: Characters that look like the Latin letter under them.
LOOKS = "абвгеіјкморсѕтухԁһɡαβεικνορτυχ"
LATIN = "a6breijkmopcstyxdhgabeiknoptux"
#: Letters that digits stand for.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "6": "b", "7": "t", "8": "b", "9": "g"}
#: Harmless phrases that hold a word of abuse.
EXCEPTIONS = ("idiot proof", "trash can", "trash bin", "trash bag", "trash collection", "class clown",
              "clown fish", "sore loser", "pond scum", "soap scum", "scum line")
STEM = (4, 10)


class Folding(dict):
    """Translation of lower-case characters to plain letters, and of all that is no letter to spaces.

    Accents are dropped, and letters and digits of other widths and styles count as the plain
    ones.  Characters are looked up once, when a text first holds them.
    """

    def __missing__(self, code: int) -> str:
        char = chr(code)
        # Korean syllables would fall apart into their letters.
        parts = char if "\uac00" <= char <= "\ud7a3" else unicodedata.normalize("NFKD", char).lower()
        self[code] = "".join(self.plain(part) for part in parts if not unicodedata.combining(part))
        return self[code]

    @staticmethod
    def plain(char: str) -> str:
        char = LETTERS.get(char, char)
        char = DIGITS.get(char, char)
        # "l" and "i" are written for each other, as "1" is for both.
        return "i" if char == "l" else char if char.isalpha() else " "


LETTERS = dict(zip(LOOKS, LATIN))
FOLDING = Folding()


def folded(text: str) -> str:
    """``text`` with a space in front, words in plain letters, anything else as spaces."""
    return " " + text.lower().translate(FOLDING)


@dataclass
class Lexicon:
    """Weight of each word beginning, and the line that makes a probability."""

    weights: dict[str, float]
    slope: float = 1.0
    intercept: float = 0.0
    exceptions: tuple[str, ...] = EXCEPTIONS
    automaton: ahocorasick.Automaton = field(init=False, repr=False)

    def __post_init__(self):
        self.automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            self.automaton.add_word(folded(phrase), (len(phrase) + 1, None))
        for stem in self.weights:
            if " " + stem not in self.automaton:
                self.automaton.add_word(" " + stem, (len(stem) + 1, stem))
        self.automaton.make_automaton()

    def matches(self, text: str) -> list[str]:
        """Lexicon entries found in a folded text, outside exception phrases."""
        found, spared = [], []
        for end, (length, stem) in self.automaton.iter(text):
            span = end - length + 1, end
            spared.append(span) if stem is None else found.append((span, stem))
        spared.sort()
        starts, reach = [a for a, _ in spared], [-1, *accumulate((b for _, b in spared), max)]
        # A phrase that starts no later than the match and ends no earlier holds it.
        return [stem for (start, end), stem in found if reach[bisect_right(starts, start)] < end]

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        plain = folded(text or "")
        total = sum(map(self.weights.__getitem__, self.matches(plain)))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * total / _length(plain) + self.intercept))))


def _length(text: str) -> float:
    """What a text's sum is divided by: grows slowly, so one insult still counts in a long text."""
    return (1 + len(text) / 1000) ** 0.5


def learn(texts: list[str], labels: np.ndarray, size: int = 400, steps: int = 400) -> Lexicon:
    """Choose and weigh word beginnings that tell toxic texts from others.

    Candidates are ranked by how much more often toxic texts hold them; the weights are then
    fitted together, as a logistic regression on the normalised counts.
    """
    plain = [folded(text) for text in texts]
    toxic, clean = Counter(), Counter()
    for text, label in zip(plain, labels):
        stems = {word[:n] for word in set(text.split()) for n in range(STEM[0], min(len(word), STEM[1]) + 1)}
        (toxic if label else clean).update(stems)
    n_toxic, n_clean = max(labels.sum(), 1), max((1 - labels).sum(), 1)
    gain = {stem: n * math.log((n / n_toxic) / ((clean[stem] + 0.5) / n_clean))
            for stem, n in toxic.items() if n >= max(3, 0.02 * n_toxic) and n / n_toxic > 4 * (clean[stem] + 0.5) / n_clean}
    # Beginnings of the same words say the same; the longest stands for them.
    chosen: dict[tuple, str] = {}
    for stem in sorted(gain, key=lambda s: (-gain[s], -len(s), s)):
        chosen.setdefault((stem[:STEM[0]], toxic[stem], clean[stem]), stem)
    stems = list(chosen.values())[:size]
    lexicon = Lexicon(dict.fromkeys(stems, 1.0))
    place = {stem: k for k, stem in enumerate(stems)}
    counts = np.zeros((len(texts), len(stems) + 1))
    for row, text in enumerate(plain):
        for stem in lexicon.matches(text):
            counts[row, place[stem]] += 1
        counts[row] /= _length(text)
    counts[:, -1] = 1
    weights, moved = np.zeros(len(stems) + 1), np.zeros(len(stems) + 1)
    weights[-1] = math.log(n_toxic / n_clean)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(counts @ weights, -50, 50))) - labels
        gradient = counts.T @ error + 0.05 * weights * (np.arange(len(weights)) < len(stems))
        moved += gradient ** 2
        weights -= 0.3 * gradient / (np.sqrt(moved) + 1e-6)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return Lexicon({stem: float(w) for stem, w in zip(stems, weights) if w > 0}, 1.0, float(weights[-1]))


def toxicity_scores(docs: DataFrame, documents: DataFrame, labels: DataFrame, fold: tuple[int, int] = (4, 2),
                    threshold: float = 0.3, max_training_rows: int = 6000) -> DataFrame:
    """Score every whole text of ``docs``: doc_id, held_out, score, predicted.

    The lexicon is learned from at most ``max_training_rows`` rows of ``labels`` (doc_id, toxic)
    whose texts are in ``documents``, never from those in the held-out ``fold``.  Only texts are
    scored, no other column.  A null text is empty.  Repeated rows are scored each.  An empty table
    gives an empty result.  Without toxic labels the lexicon is empty.
    """
    texts, known = labelled_texts(documents, labels, "toxic", fold, max_training_rows)
    lexicon = learn(texts, known)
    weights, slope, intercept = lexicon.weights, lexicon.slope, lexicon.intercept

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lexicon(weights, slope, intercept)
        for batch in byte_slices(batches):
            found = [own.score(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"),
                                              pa.array(found, pa.float64())], names=["doc_id", "held_out", "score"])

    return (docs.select("doc_id", "text", in_fold("doc_id", fold).alias("held_out"))
            .mapInArrow(score, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
