"""Fill-in-the-middle training texts from texts stored as compressed frames.

A text is stored as independent zstandard frames of whole lines, each with the
number of lines and characters up to its end. To cut the text at given lines,
only the frames that hold a cut are decompressed; all others move to their new
place as they are. The frames of an output, joined, are one zstandard stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from reelframe.llm.segments import characters
from reelframe.llm.tables import corpus_table
from reelframe.operators.materialize import materialize

SEED = 7
# Bytes after which a frame ends at the next line end; a longer line stays whole.
FRAME_BYTES = 1 << 18
# Shares of texts, in percent, that are transformed, and of those with the suffix first.
INFILL_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

FRAMES = pa.list_(pa.struct([("lines", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))
STORE_SCHEMA = (
    "doc_id long, n long, has_marks boolean, frames array<struct<lines: long, chars: long, data: binary>>"
)
OUTPUT_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
DIGEST_SCHEMA = (
    "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
)


def _lines(text: bytes) -> int:
    return text.count(b"\n") + (text[-1:] not in (b"", b"\n"))


def _line_end(text: bytes, line: int) -> int:
    """Position behind the given number of lines."""
    if line == 0:
        return 0
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A)
    return int(ends[line - 1]) + 1 if line <= len(ends) else len(text)


def frames_of(text: bytes, compressor: zstandard.ZstdCompressor, frame_bytes: int = FRAME_BYTES) -> list[dict]:
    """The text as frames with cumulative line and character counts."""
    frames: list[dict] = []
    start = lines = chars = 0
    while start < len(text):
        end = len(text)
        if end - start > frame_bytes:
            end = text.find(b"\n", start + frame_bytes) + 1 or end
        piece = text[start:end]
        lines += _lines(piece)
        chars += characters(piece)
        frames.append({"lines": lines, "chars": chars, "data": compressor.compress(piece)})
        start = end
    return frames


def store_frames(documents: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Every text as frames, with its number of lines and whether it holds a marker."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for batch in batches:
            marked, frames = [], []
            for value in batch.column("text"):
                text = (value.as_py() or "").encode()
                marked.append(any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)))
                frames.append(frames_of(text, compressor, frame_bytes))
            n = [f[-1]["lines"] if f else 0 for f in frames]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(marked, pa.bool_()), pa.array(frames, FRAMES)],
                ["doc_id", "n", "has_marks", "frames"],
            )

    return documents.select("doc_id", "text").mapInArrow(store, STORE_SCHEMA)


class Frames:
    """Access to the lines of one stored text."""

    def __init__(self, frames: list[dict]):
        self.frames = frames
        self.compressor = zstandard.ZstdCompressor()
        self.decompressor = zstandard.ZstdDecompressor()

    def section(self, first: int, last: int) -> tuple[list[bytes], int]:
        """Frames and characters of the lines from ``first`` to before ``last``."""
        parts, chars = [], 0
        line = char = 0
        for frame in self.frames:
            begin, end = max(first, line), min(last, frame["lines"])
            if begin < end:
                if end - begin == frame["lines"] - line:
                    parts.append(frame["data"])
                    chars += frame["chars"] - char
                else:
                    text = self.decompressor.decompress(frame["data"])
                    text = text[_line_end(text, begin - line):_line_end(text, end - line)]
                    parts.append(self.compressor.compress(text))
                    chars += characters(text)
            line, char = frame["lines"], frame["chars"]
        return parts, chars


def _draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def fill_in_middle(
    store: DataFrame,
    seed: int = SEED,
    infill_percent: int = INFILL_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Move the middle of each stored text to its end, behind markers.

    Two cuts between lines, the choice to transform and the order of prefix and
    suffix depend on the document's id and ``seed`` alone. ``form`` is ``psm``,
    ``spm`` (suffix first) or ``plain`` (text as it was: empty, holding a marker,
    or not chosen). ``output`` holds the frames of the new text in order.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        marks = {mark: compressor.compress(mark) for mark in (PREFIX, SUFFIX, MIDDLE)}
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                n, frames = row["n"], row["frames"]
                first, second, chosen, order = _draws(row["doc_id"], seed)
                if n == 0 or row["has_marks"] or chosen % 100 >= infill_percent:
                    rows.append((row["doc_id"], n, "plain", None, None, [f["data"] for f in frames]))
                    continue
                low, high = sorted((first % (n + 1), second % (n + 1)))
                text = Frames(frames)
                prefix, prefix_chars = text.section(0, low)
                middle, middle_chars = text.section(low, high)
                suffix, _ = text.section(high, n)
                prefix, suffix = [marks[PREFIX], *prefix], [marks[SUFFIX], *suffix]
                spm = order % 100 < suffix_first_percent
                output = (suffix + prefix if spm else prefix + suffix) + [marks[MIDDLE], *middle]
                rows.append((row["doc_id"], n, "spm" if spm else "psm", prefix_chars, middle_chars, output))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return store.mapInArrow(transform, OUTPUT_SCHEMA)


def original_order(output: list[bytes], form: str) -> Iterator[bytes]:
    """The text that an output was made from, frame by frame.

    One pass finds the markers, a second one reads the sections in their old
    order, so no more than one frame is held at a time. A marker never spans
    two frames, since frames end with a line or a section.
    """
    read = zstandard.ZstdDecompressor().decompress
    if form == "plain":
        yield from map(read, output)
        return
    expected = [PREFIX, SUFFIX, MIDDLE] if form == "psm" else [SUFFIX, PREFIX, MIDDLE]
    sections: dict[bytes, list[tuple[int, int, int]]] = {}
    current = None
    for i, frame in enumerate(output):
        text, start = read(frame), 0
        while expected and (at := text.find(expected[0], start)) >= 0:
            if current is not None:
                sections[current].append((i, start, at))
            current = expected.pop(0)
            sections[current] = []
            start = at + len(current)
        sections[current].append((i, start, len(text)))
    for mark in (PREFIX, MIDDLE, SUFFIX):
        for i, start, end in sections[mark]:
            if start < end:
                yield read(output[i])[start:end]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        written, restored = [], []
        for form, output in zip(batch.column("form").to_pylist(), batch.column("output")):
            frames = output.as_py()
            digest = hashlib.sha256()
            for frame in frames:
                digest.update(read(frame))
            written.append(digest.hexdigest())
            digest = hashlib.sha256()
            for piece in original_order(frames, form):
                digest.update(piece)
            restored.append(digest.hexdigest())
        kept = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array(written, pa.string()), pa.array(restored, pa.string())],
            [*kept, "output_sha256", "restored_sha256"],
        )


def run_fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form, section lengths and digests of every document's infilling text, to
    check a training set against its source.

    A null text is empty; a null id draws as an empty one; repeated rows give
    equal rows; an empty table gives none.
    """
    store = materialize(store_frames(corpus_table(spark, source_dir, "documents")), "text-frames")
    return fill_in_middle(store).mapInArrow(_digests, DIGEST_SCHEMA)
