"""Quality classifier: a small convolutional network over the bytes of a text.

Every text, whole, is read in overlapping chunks of 16 bytes, 8 apart.  A byte is seen as a
learned vector, along with marks that tell whether it equals the byte some places before,
which shows repetition in any language.  Learned filters score each chunk; each filter
keeps its highest score over the text, and one logistic unit combines them into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import byte_slices, in_fold, labelled_texts, text_bytes

STRIDE = 8
#: Distances at which a byte is compared with an earlier one.
LAGS = tuple(range(2, 14))


@dataclass
class Network:
    """Weights: byte vectors, filters for both halves of a chunk, and the combining unit."""

    byte: np.ndarray
    left: np.ndarray
    right: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability for each text of a batch."""
        _, highest, _ = self.pooled(*blocks(data, offsets))
        return 1 / (1 + np.exp(-(highest @ self.out + self.out_bias[0])))

    def pooled(self, symbols: np.ndarray, equal: np.ndarray, starts: np.ndarray):
        """Features of all blocks, and each text's highest filter scores."""
        seen = np.concatenate((self.byte.take(symbols, axis=0).reshape(len(symbols), -1), equal), axis=1)
        chunk = seen[:-1] @ self.left + seen[1:] @ self.right + self.bias
        # The last block of a text is padding, so no chunk reaches into the next text.
        chunk[starts[1:-1] - 1] = -1e9
        highest = np.maximum(np.maximum.reduceat(chunk, starts[:-1], axis=0), 0)
        return seen, highest, chunk


def blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into blocks of ``STRIDE`` bytes: symbols, repetition marks, first blocks.

    Symbol 256 fills up the last bytes and one closing block of each text.
    """
    sizes = np.diff(offsets)
    starts = np.concatenate(([0], np.cumsum(-(-sizes // STRIDE) + 1 + (sizes == 0))))
    symbols = np.full(starts[-1] * STRIDE, 256, dtype=np.int16)
    symbols[np.arange(len(data)) + np.repeat(starts[:-1] * STRIDE - offsets[:-1], sizes)] = data
    equal = np.zeros((starts[-1], len(LAGS)), dtype=np.float32)
    for k, lag in enumerate(LAGS):
        same = np.zeros(len(symbols), dtype=np.uint8)
        same[lag:] = (symbols[lag:] == symbols[:-lag]) & (symbols[lag:] != 256)
        # Adds up the eight bytes of each block in one multiplication.
        equal[:, k] = (same.view(np.uint64) * np.uint64(0x0101010101010101)) >> np.uint64(56)
    equal /= STRIDE
    return symbols.reshape(-1, STRIDE), equal, starts


def train(texts: list[str], labels: np.ndarray, filters: int = 24, width: int = 6, epochs: int = 14,
          batch: int = 32, rate: float = 0.01, seed: int = 4) -> Network:
    """Fit the network on whole texts by stochastic gradient steps (Adam).

    Both labels weigh the same in total at first order: the rarer one counts up to three times.
    Gradients only flow through the chunk that gave each filter its highest score.
    """
    rng = np.random.default_rng(seed)
    inner = STRIDE * width + len(LAGS)
    net = Network(*(x.astype(np.float32) for x in (
        rng.normal(0, 0.5, (257, width)), rng.normal(0, 0.15, (inner, filters)), rng.normal(0, 0.15, (inner, filters)),
        np.zeros(filters), rng.normal(0, 0.3, filters), np.zeros(1))))
    weights = [getattr(net, name) for name in Network.__dataclass_fields__]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    raw = [text.encode() for text in texts]
    share = labels.mean() if len(labels) else 0.5
    weight = np.where(labels > 0.5, min(3.0, 0.5 / max(share, 1e-3)), min(3.0, 0.5 / max(1 - share, 1e-3)))
    for epoch in range(epochs):
        order = rng.permutation(len(raw))
        for begin in range(0, len(raw), batch):
            rows = order[begin:begin + batch]
            offsets = np.cumsum([0, *(len(raw[k]) for k in rows)])
            symbols, equal, starts = blocks(np.frombuffer(b"".join(raw[k] for k in rows), np.uint8), offsets)
            seen, highest, chunk = net.pooled(symbols, equal, starts)
            guess = 1 / (1 + np.exp(-(highest @ net.out + net.out_bias[0])))
            error = ((guess - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
            best = np.stack([chunk[a:b].argmax(axis=0) + a for a, b in zip(starts[:-1], np.append(starts[1:-1], len(chunk)))])
            flow = error[:, None] * net.out * (highest > 0)
            left, right = seen[best], seen[best + 1]
            to_bytes = np.zeros_like(net.byte)
            for at, half in ((best, net.left), (best + 1, net.right)):
                back = (flow[:, :, None] * half[:-len(LAGS)].T).reshape(-1, net.byte.shape[1])
                np.add.at(to_bytes, symbols[at].ravel(), back)
            gradients = (to_bytes, np.einsum("dk,dki->ik", flow, left), np.einsum("dk,dki->ik", flow, right),
                         flow.sum(axis=0), error @ highest, error.sum(keepdims=True))
            step += 1
            pace = rate * (1 - epoch / epochs)
            for w, g, m, v in zip(weights, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    return net


@dataclass
class Classifier:
    """A trained network, or none where there was nothing to learn, and its threshold."""

    net: Network | None
    threshold: float

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Probability of good quality for each row's text."""
        if self.net is None:
            return np.full(batch.num_rows, 0.5)
        return self.net.scores(*text_bytes(batch.column("text"))).astype(np.float64)


def fit_classifier(documents: DataFrame, labels: DataFrame, fold: tuple[int, int] = (5, 0),
                   threshold: float = 0.3, max_training_rows: int = 3000) -> Classifier:
    """Learn from at most ``max_training_rows`` rows of ``labels`` (doc_id, quality).

    Their texts come from ``documents``.  Rows in the held-out ``fold`` (modulus and remainder of
    the id's crc32) are never learned from.  Without labels of both kinds every score is 0.5.
    """
    texts, known = labelled_texts(documents, labels, "quality", fold, max_training_rows)
    return Classifier(train(texts, known) if len(set(known)) > 1 else None, threshold)


def quality_scores(docs: DataFrame, classifier: Classifier, fold: tuple[int, int] = (5, 0)) -> DataFrame:
    """Score every whole text of ``docs``: doc_id, held_out, score, predicted.

    Only texts are scored, no other column.  Null texts are empty and get a score like any
    other; repeated rows are scored each.  An empty table gives an empty result.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(classifier.scores(batch))],
                names=["doc_id", "held_out", "score"])

    return (docs.select("doc_id", "text", in_fold("doc_id", fold).alias("held_out"))
            .mapInArrow(score, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= classifier.threshold).cast("int")))


def good_documents(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Rows of ``docs``, with all columns, whose score reaches the threshold."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            yield batch.filter(pa.array(classifier.scores(batch) >= classifier.threshold))

    return docs.mapInArrow(keep, docs.schema)
