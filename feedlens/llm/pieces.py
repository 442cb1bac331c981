"""Token counts and varied segmentations with a SentencePiece vocabulary.

In a BPE vocabulary of this kind, the mark for a space only begins a piece.  A text can
therefore be cut before any space that follows another character: the parts, encoded on
their own, give the same pieces as the whole.  Most parts are common words, so the pieces of each,
with no merge skipped, are found once and remembered.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedlens.llm.frames import byte_slices
from feedlens.llm.words import mixed

SPACE = "▁"
#: Parts that a worker remembers before it starts afresh.
REMEMBERED = 400_000
#: Step from one draw of a key to the next.
NEXT = np.uint64(0x9E3779B97F4A7C15)
_CUT = re.compile(f"(?<=[^ {SPACE}]) ")


def piece_model(path: str | None = None) -> str:
    """Path of the vocabulary: ``path``, or the BPE model in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def safe_parts(text: str) -> list[str]:
    """``text`` cut at its safe boundaries; the space at each cut is left out."""
    if "  " in text or SPACE in text or text.startswith(" "):
        return _CUT.split(text)
    return text.split(" ")


def token_counts(docs: DataFrame, model: str | None = None, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (n_tokens > ``limit``) of every text.

    Counts are those of the SentencePiece library for the whole text, without begin or end
    tokens; strings such as ``</s>`` are ordinary text.  A null text is empty and has no
    tokens.  Other columns are ignored.
    """
    path = piece_model(model)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SentencePieceProcessor(model_file=path)
        # A part that follows a cut keeps its space even if nothing else is left of it.
        known = {"": 1}
        for batch in byte_slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            parts = [safe_parts(text) for text in texts]
            if len(known) > REMEMBERED:
                known = {"": 1}
            new = list(set(chain.from_iterable(parts)).difference(known))
            known.update(zip(new, map(len, encoder.encode(new, num_threads=1))))
            counts = [sum(map(known.__getitem__, some)) if text else 0 for text, some in zip(texts, parts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return (docs.select("doc_id", "text", size).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


class DropoutEncoder:
    """BPE in which each candidate merge is skipped with probability ``dropout``.

    Candidates wait in an agenda, best piece first, then leftmost.  Each part has a key of its
    own; key and seed give the number of candidates that merge before one is skipped, then
    the number before the next, and so on, so the same key always gives the same pieces.
    Without dropout the pieces are those of the library.  Short parts are worked on
    together, as rows of a matrix; long ones each have a heap.
    """

    #: Longest part, in code points, that joins a matrix.
    SHORT = 40

    def __init__(self, path: str, dropout: float, seed: int):
        model = SentencePieceProcessor(model_file=path)
        self.size = model.vocab_size()
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        others = {k for k in range(self.size) if model.is_control(k) or model.is_unknown(k)}
        pieces = {model.id_to_piece(k): k for k in range(self.size) if k not in others.union(byte_ids)}
        self.bytes = [b""] * self.size
        #: Merges that make each piece out of its characters.
        self.merges = np.zeros(self.size, dtype=np.int64)
        for piece, k in pieces.items():
            self.bytes[k] = piece.replace(SPACE, " ").encode()
            self.merges[k] = len(piece) - 1
        for value, k in enumerate(byte_ids):
            self.bytes[k] = bytes([value])
        self.byte_ids = byte_ids
        # First symbols: characters of the vocabulary, then single bytes.  Larger numbers stand
        # for characters that are written as several bytes; these never merge, and neither
        # does a space mark that stands in the text itself.
        self.first = np.arange(0x110000, dtype=np.int64) + self.size
        self.first[:128] = byte_ids[:128]
        for piece, k in pieces.items():
            if len(piece) == 1:
                self.first[ord(piece)] = k
        self.first[ord(" ")], self.first[ord(SPACE)] = pieces[SPACE], ord(SPACE) + self.size
        merges = sorted((pieces[p[:c]] << 32 | pieces[p[c:]], k) for p, k in pieces.items()
                        for c in range(1, len(p)) if p[:c] in pieces and p[c:] in pieces)
        self.pairs, self.merged = (np.array(x, dtype=np.int64) for x in zip(*merges))
        self.by_pair = dict(merges)
        # Agenda order of each piece: its place by falling score.
        score = np.array([model.get_score(k) for k in range(self.size)])
        self.order = np.empty(self.size, dtype=np.int64)
        self.order[np.argsort(-score, kind="stable")] = np.arange(self.size)
        self.of_order = np.argsort(self.order)
        with np.errstate(divide="ignore"):
            self.scale = 1 / np.log1p(-np.float64(dropout))
        self.seed = np.uint64(seed)

    def waits(self, keys: np.ndarray) -> np.ndarray:
        """Candidates that merge before the next one is skipped: a geometric draw for each key."""
        uniform = ((mixed(keys + self.seed) >> np.uint64(12)) + 0.5) * 2.0 ** -52
        return np.floor(np.log(uniform) * self.scale)

    def whole_parts(self, parts: list[str]) -> tuple[list[bytes], list[int]]:
        """Ids of each part with no merge skipped, and the number of merges."""
        if not parts:
            return [], []
        found = self._encode(parts, np.zeros(len(parts), dtype=np.uint64), np.full(len(parts), np.inf))
        starts = np.cumsum([0, *map(len, found)])[:-1] // 4
        return found, np.add.reduceat(self.merges[np.frombuffer(b"".join(found), np.int32)], starts).tolist()

    def encode_parts(self, parts: list[str], keys: Iterable[int]) -> list[bytes]:
        """Ids of each part of a text, as 32-bit integers; each part gets a leading space."""
        keys = np.array(keys, dtype=np.uint64)
        return self._encode(parts, keys, self.waits(keys))

    def _encode(self, parts: list[str], keys: np.ndarray, waits: np.ndarray) -> list[bytes]:
        out: list[bytes] = [b""] * len(parts)
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        order = np.argsort(lengths, kind="stable")
        short = int(np.searchsorted(lengths[order], self.SHORT, side="right"))
        for start in range(0, short, 4096):
            rows = order[start:min(short, start + 4096)]
            width = int(lengths[rows[-1]]) + 1
            places = rows.tolist()
            text = "".join([(" " + parts[k]).ljust(width, "\0") for k in places])
            codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).reshape(len(rows), width)
            inside = np.arange(width) <= lengths[rows, None]
            found = self._merge_rows(np.where(inside, self.first[codes], -1), keys[rows], waits[rows])
            for k, ids in zip(places, found):
                out[k] = ids
        for k in order[short:]:
            out[k] = self._merge_long(" " + parts[k], keys[k:k + 1], waits[k])
        return out

    def _found(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Agenda order of the piece that two symbols merge into; the vocabulary size if none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.order[self.merged[at]], self.size)

    def _merge_rows(self, symbols: np.ndarray, keys: np.ndarray, waits: np.ndarray) -> list[bytes]:
        count, width = symbols.shape
        agenda = np.full((count, width), self.size)
        agenda[:, :-1] = self._found(symbols[:, :-1], symbols[:, 1:])
        live, columns = np.arange(count), np.arange(width)
        while len(live):
            best = np.argmin(agenda[live], axis=1)
            order = agenda[live, best]
            there = order < self.size
            live, best, order = live[there], best[there], order[there]
            piece = self.of_order[order]
            skip = waits[live] == 0
            waits[live] -= 1
            skipping = live[skip]
            agenda[skipping, best[skip]] = self.size
            keys[skipping] += NEXT
            waits[skipping] = self.waits(keys[skipping])
            row, at, piece = live[~skip], best[~skip], piece[~skip]
            if not len(row):
                continue
            # Close the gap that the right-hand symbol leaves.
            take = np.minimum(columns + (columns > at[:, None]), width - 1)
            for table, end in ((symbols, -1), (agenda, self.size)):
                closed = np.take_along_axis(table[row], take, axis=1)
                closed[:, -1] = end
                table[row] = closed
            symbols[row, at] = piece
            after = np.where(at + 1 < width, symbols[row, np.minimum(at + 1, width - 1)], -1)
            agenda[row, at] = self._found(piece, after)
            inner = at > 0
            agenda[row[inner], at[inner] - 1] = self._found(symbols[row[inner], at[inner] - 1], piece[inner])
        ids = symbols.astype(np.int32)
        ends = (symbols >= 0).sum(axis=1)
        whole = (symbols < self.size).all(axis=1)
        return [ids[k, :ends[k]].tobytes() if whole[k] else self._written(symbols[k, :ends[k]].tolist())
                for k in range(count)]

    def _written(self, symbols: list[int]) -> bytes:
        """Symbols as ids, with characters outside the vocabulary as bytes."""
        ids = chain.from_iterable([k] if k < self.size else (self.byte_ids[b] for b in chr(k - self.size).encode())
                                  for k in symbols)
        return np.fromiter(ids, dtype=np.int32).tobytes()

    def _merge_long(self, part: str, key: np.ndarray, wait: float) -> bytes:
        codes = np.frombuffer(part.encode("utf-32-le"), dtype=np.uint32)
        symbols: list[int] = self.first[codes].tolist()
        count = len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))

        def candidate(left: int, right: int):
            piece = self.by_pair.get(symbols[left] << 32 | symbols[right])
            return piece is not None and (int(self.order[piece]), left, right, symbols[left], symbols[right], piece)

        agenda = [found for k in range(count - 1) if (found := candidate(k, k + 1))]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, first, second, piece = heapq.heappop(agenda)
            if symbols[left] != first or symbols[right] != second or after[left] != right:
                continue
            if wait == 0:
                key = key + NEXT
                wait = self.waits(key)[0]
                continue
            wait -= 1
            symbols[left], symbols[right] = piece, -1
            after[left] = after[right]
            if after[left] < count:
                before[after[left]] = left
            for one, other in ((left, after[left]), (before[left], left)):
                if one >= 0 and other < count and (found := candidate(one, other)):
                    heapq.heappush(agenda, found)
        return self._written([k for k in symbols if k >= 0])

    def decode(self, ids: Iterable[int]) -> bytes:
        """UTF-8 text of the ids, without the space that encoding puts in front."""
        return b"".join(map(self.bytes.__getitem__, ids))[1:]


@lru_cache(maxsize=2)
def dropout_encoder(path: str, dropout: float, seed: int) -> DropoutEncoder:
    """The encoder for these settings; a worker keeps it over its tasks."""
    return DropoutEncoder(path, dropout, seed)


def varied_pieces(docs: DataFrame, model: str | None = None, dropout: float = 0.1, seed: int = 1,
                  copy: str | None = None) -> DataFrame:
    """Segment every text with merge dropout and decode it again.

    Columns: doc_id, token_ids, n_tokens, lossless (decoding gives back the text's bytes).
    Every occurrence of a word has its own draws, from a keyed hash of the document, its copy
    and the word's position; a rerun gives the same ids.  ``copy`` names the column that tells
    copies of a document apart; without it, equal rows get equal ids.  Null and empty texts have
    no tokens.  Other columns are ignored.
    """
    path = piece_model(model)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = dropout_encoder(path, dropout, seed)
        known: dict[str, bytes] = {}
        merges: dict[str, int] = {}
        for batch in byte_slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            split = [safe_parts(text) if text else [] for text in texts]
            counts = np.array(list(map(len, split)), dtype=np.int64)
            stops = np.cumsum(counts)
            parts = list(chain.from_iterable(split))
            if len(known) > REMEMBERED:
                known, merges = {}, {}
            new = list(set(parts).difference(known))
            for memory, found in zip((known, merges), encoder.whole_parts(new)):
                memory.update(zip(new, found))
            pieces = list(map(known.__getitem__, parts))
            needed = np.fromiter(map(merges.__getitem__, parts), dtype=np.int64, count=len(parts))
            place = np.arange(len(parts)) - np.repeat(stops - counts, counts)
            own = batch.column("key").to_numpy().view(np.uint64)
            keys = mixed(np.repeat(own, counts) + place.astype(np.uint64))
            # What is remembered holds only where no merge is skipped.
            varied = np.flatnonzero(encoder.waits(keys) < needed)
            for k, found in zip(varied.tolist(), encoder.encode_parts([parts[k] for k in varied.tolist()], keys[varied])):
                pieces[k] = found
            ids = [np.frombuffer(b"".join(pieces[stop - count:stop]), dtype=np.int32)
                   for stop, count in zip(stops.tolist(), counts.tolist())]
            same = [encoder.decode(found.tolist()) == text.encode() for found, text in zip(ids, texts)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                 pa.array(np.diff(ends)), pa.array(same)], names=["doc_id", "token_ids", "n_tokens", "lossless"])

    key = F.xxhash64("doc_id", "text", F.col(copy) if copy else F.lit(0)).alias("key")
    return docs.select("doc_id", "text", key).mapInArrow(
        encode, "doc_id long, token_ids array<int>, n_tokens int, lossless boolean")
