"""Fill-in-the-middle training texts, built from seekable compressed frames.

A text is kept as zstandard frames that can each be read alone, with running totals of bytes,
characters and line feeds after each.  A cut after a number of lines is found in the totals, so only
the frames that hold a cut are unpacked; all others move to their new place as they are.  The
frames of a text, put end to end, are an ordinary zstandard file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from feedlens.llm.frames import byte_slices

#: Marks put before the prefix, the suffix and the middle of a rearranged text.
MARKS = ("<P>", "<S>", "<M>")
#: Text bytes in one frame.
FRAME_BYTES = 64 << 10
#: Spark type of a framed text; the counts are totals up to the end of each frame.
FRAMES = "array<struct<data: binary, bytes: bigint, chars: bigint, lines: bigint>>"

_FRAMES_ARROW = pa.struct([("data", pa.binary()), ("bytes", pa.int64()), ("chars", pa.int64()), ("lines", pa.int64())])


class FrameWriter:
    """Collects a text piece by piece as compressed frames."""

    def __init__(self, packer: ZstdCompressor, frame_bytes: int):
        self.packer, self.frame_bytes = packer, frame_bytes
        self.frames: list[dict] = []
        self.bytes = self.chars = self.lines = 0
        self.waiting: list[bytes] = []
        self.size = 0

    def write(self, piece: bytes) -> None:
        """Add text; a piece must not end within a character."""
        self.waiting.append(piece)
        self.size += len(piece)
        if self.size >= self.frame_bytes:
            self.flush()

    def copy(self, data: bytes, size: int, chars: int, lines: int) -> None:
        """Add a frame that is already compressed."""
        self.flush()
        self.bytes, self.chars, self.lines = self.bytes + size, self.chars + chars, self.lines + lines
        self.frames.append({"data": data, "bytes": self.bytes, "chars": self.chars, "lines": self.lines})

    def flush(self) -> None:
        """End the frame at hand."""
        text = b"".join(self.waiting)
        self.waiting, self.size = [], 0
        if text:
            self.copy(self.packer.compress(text), len(text), len(str(text, "utf-8")), text.count(b"\n"))


class FrameReader:
    """Reads any part of a framed text; one unpacked frame is held at a time."""

    def __init__(self, unpacker: ZstdDecompressor, frames: list[dict]):
        self.unpacker, self.frames = unpacker, frames
        self.held = (-1, b"")

    def start(self, k: int, total: str) -> int:
        """Bytes, characters or lines before frame ``k``."""
        return self.frames[k - 1][total] if k else 0

    def frame(self, k: int) -> bytes:
        """Text of frame ``k``."""
        if self.held[0] != k:
            self.held = (k, self.unpacker.decompress(self.frames[k]["data"]))
        return self.held[1]

    def after_lines(self, count: int) -> tuple[int, int]:
        """Place just after ``count`` lines, as (frame, byte in it); past the last one, the end."""
        if not count:
            return 0, 0
        for k, frame in enumerate(self.frames):
            if frame["lines"] >= count:
                text, at = self.frame(k), 0
                for _ in range(count - self.start(k, "lines")):
                    at = text.index(b"\n", at) + 1
                return k, at
        return len(self.frames), 0

    def chars_before(self, place: tuple[int, int]) -> int:
        """Characters in front of a place."""
        k, at = place
        return self.start(k, "chars") + (len(str(self.frame(k)[:at], "utf-8")) if at else 0)

    def move(self, first: tuple[int, int], last: tuple[int, int], writer: FrameWriter) -> None:
        """Write the text between two places; frames that lie whole between them stay packed."""
        (k, at), (end, stop) = first, last
        while k < end:
            if at:
                writer.write(self.frame(k)[at:])
            else:
                writer.copy(self.frames[k]["data"], *(self.frames[k][t] - self.start(k, t) for t in ("bytes", "chars", "lines")))
            k, at = k + 1, 0
        if stop > at:
            writer.write(self.frame(k)[at:stop])

    def stream(self, start: int = 0, stop: int | None = None) -> Iterator[bytes]:
        """The bytes from ``start`` to ``stop``, frame by frame."""
        for k, frame in enumerate(self.frames):
            before = self.start(k, "bytes")
            if frame["bytes"] > start and (stop is None or before < stop):
                yield self.frame(k)[max(start - before, 0):None if stop is None else stop - before]

    def find(self, mark: bytes, start: int) -> int:
        """Byte at which ``mark`` first stands from ``start`` on; it may lie across frames."""
        tail, at = b"", start
        for piece in self.stream(start):
            found = (tail + piece).find(mark)
            if found >= 0:
                return at - len(tail) + found
            at += len(piece)
            tail = (tail + piece)[1 - len(mark):]
        raise ValueError("a mark is missing in a rearranged text")

    def restored(self, form: str, marks: tuple[str, str, str]) -> Iterator[bytes]:
        """The original text of a rearranged one, piece by piece."""
        if form == "plain":
            yield from self.stream()
            return
        head, tail, last = (mark.encode() for mark in marks)
        if form == "spm":
            head, tail = tail, head
        second = self.find(tail, len(head))
        third = self.find(last, second + len(tail))
        parts = [(len(head), second), (second + len(tail), third)]
        yield from self.stream(*parts[form == "spm"])
        yield from self.stream(third + len(last))
        yield from self.stream(*parts[form == "psm"])


def _column(texts: list[list[dict]]) -> pa.Array:
    return pa.array(texts, pa.list_(_FRAMES_ARROW))


def framed_texts(docs: DataFrame, marks: tuple[str, str, str] = MARKS, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Store every text as compressed frames: doc_id, n_lines, marked, frames.

    ``n_lines`` counts lines with their line feed, and an unended last one.  ``marked`` says that the text
    holds one of ``marks`` itself.  Null and empty texts have no lines and no frames.  Each
    row is stored on its own, repeated ones too; other columns are ignored.
    """

    def store(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = ZstdCompressor(level=1)
        for batch in byte_slices(batches):
            found = []
            for value in batch.column("text").cast(pa.large_binary()):
                text = memoryview(value.as_buffer() or b"")
                writer, start = FrameWriter(packer, frame_bytes), 0
                while start < len(text):
                    stop = min(start + frame_bytes, len(text))
                    # A character is never cut: step over bytes that continue one.
                    while stop < len(text) and text[stop] & 0xC0 == 0x80:
                        stop += 1
                    writer.write(bytes(text[start:stop]))
                    start = stop
                writer.flush()
                found.append(writer.frames)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("open_line"), batch.column("marked"), _column(found)],
                names=["doc_id", "open_line", "marked", "frames"])

    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for mark in marks:
        marked = marked | text.contains(mark)
    open_line = ((text != "") & ~text.endswith("\n")).cast("long")
    framed = docs.select(F.col("doc_id").cast("long"), "text", open_line.alias("open_line"), marked.alias("marked")).mapInArrow(
        store, f"doc_id long, open_line long, marked boolean, frames {FRAMES}")
    lines = F.coalesce(F.try_element_at("frames", F.lit(-1))["lines"], F.lit(0)) + F.col("open_line")
    return framed.select("doc_id", lines.alias("n_lines"), "marked", "frames")


def planned_cuts(framed: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Choose where each framed text is cut and how it is put together.

    Adds ``first`` and ``second`` (lines before each cut) and ``form``: ``plain`` leaves the text as it is, ``psm``
    gives prefix, suffix, middle, and ``spm`` suffix, prefix, middle.  ``rate`` percent of the texts are
    rearranged, ``suffix_first`` percent of them as spm.  Draws depend on seed and doc_id
    alone (null: empty), so reruns agree.  Empty texts and those that hold a mark stay plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    cuts = [draws[k] % (F.col("n_lines") + 1) for k in (0, 1)]
    form = (F.when((F.col("n_lines") == 0) | F.col("marked") | (draws[2] % 100 >= rate), "plain")
            .when(draws[3] % 100 < suffix_first, "spm").otherwise("psm"))
    return (framed.withColumn("digest", digest)
            .withColumns({"first": F.least(*cuts), "second": F.greatest(*cuts), "form": form}).drop("digest"))


def fill_in_middle(planned: DataFrame, marks: tuple[str, str, str] = MARKS, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Put every text together in its planned form: doc_id, n_lines, form, prefix_chars, middle_chars, frames.

    ``frames`` is the new text, framed like the old one.  The lengths are null for plain texts.
    """
    prefix_mark, suffix_mark, middle_mark = (mark.encode() for mark in marks)

    def arrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, unpacker = ZstdCompressor(level=1), ZstdDecompressor()
        for batch in batches:
            lengths, texts = [], []
            for row in batch.select(["first", "second", "form", "frames"]).to_pylist():
                if row["form"] == "plain":
                    lengths.append((None, None))
                    texts.append(row["frames"])
                    continue
                text, writer = FrameReader(unpacker, row["frames"]), FrameWriter(packer, frame_bytes)
                first, second = text.after_lines(row["first"]), text.after_lines(row["second"])
                before = text.chars_before(first)
                lengths.append((before, text.chars_before(second) - before))
                parts = [(prefix_mark, (0, 0), first), (suffix_mark, second, (len(text.frames), 0))]
                for mark, start, stop in [*(parts if row["form"] == "psm" else parts[::-1]), (middle_mark, first, second)]:
                    writer.write(mark)
                    text.move(start, stop, writer)
                writer.flush()
                texts.append(writer.frames)
            prefix, middle = zip(*lengths) if lengths else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_lines"), batch.column("form"), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), _column(texts)],
                names=["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "frames"])

    return planned.select("doc_id", "n_lines", "first", "second", "form", "frames").mapInArrow(
        arrange, f"doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, frames {FRAMES}")


def plain_texts(filled: DataFrame, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Unpack rearranged texts: doc_id, form, text, and ``restored``, the original rebuilt from text and form."""

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = ZstdDecompressor()
        for batch in batches:
            readers = [FrameReader(unpacker, frames) for frames in batch.column("frames").to_pylist()]
            texts = [b"".join(reader.stream()).decode() for reader in readers]
            restored = [b"".join(reader.restored(form, marks)).decode()
                        for reader, form in zip(readers, batch.column("form").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("form"), pa.array(texts, pa.string()),
                                              pa.array(restored, pa.string())], names=["doc_id", "form", "text", "restored"])

    return filled.select("doc_id", "form", "frames").mapInArrow(
        unpack, "doc_id long, form string, text string, restored string")


def text_digests(filled: DataFrame, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """SHA-256 of every rearranged text and of the original rebuilt from it, in place of ``frames``.

    Frames are unpacked in text order, one at a time, so no text is ever whole in memory.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = ZstdDecompressor()
        for batch in batches:
            outputs, originals = [], []
            for frames, form in zip(batch.column("frames").to_pylist(), batch.column("form").to_pylist()):
                reader = FrameReader(unpacker, frames)
                for pieces, digests in ((reader.stream(), outputs), (reader.restored(form, marks), originals)):
                    state = sha256()
                    for piece in pieces:
                        state.update(piece)
                    digests.append(state.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(outputs, pa.string()), pa.array(originals, pa.string())],
                names=[*names, "output_sha256", "restored_sha256"])

    names = ["doc_id", "n_lines", "form", "prefix_chars", "middle_chars"]
    return filled.select(*names, "frames").mapInArrow(
        digest, "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, "
                "output_sha256 string, restored_sha256 string")
