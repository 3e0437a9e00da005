"""Packing tokenized documents into training sequences of a fixed length.

Documents are cut only if they are longer than a sequence. The pieces are packed
in rounds: every task packs its own pieces, each into the fullest sequence that
still has room for it, longest first. Nearly full sequences are final. The others
become the pieces of the next round, in fewer tasks, until one task has packed
all that is left or a round hardly saves any sequence. No task holds more than a
fixed number of pieces at a time.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.segments import segments
from reelframe.llm.tables import corpus_table
from reelframe.operators.materialize import materialize

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
TOKENIZER = "word_bpe_49k.json"
# Most pieces that a task packs together.
PACK_PIECES = 100_000
# A sequence with at most this many free places is final.
NEARLY_FULL = 8
# A round that saves less than this share of sequences is the last one.
MIN_SAVING = 0.002
# Words whose tokens a Python worker remembers.
CACHED_WORDS = 800_000
# Rows and token bytes after which a task hands on its pieces.
BATCH_BYTES = 32 << 20

PIECE_SCHEMA = "doc_id long, piece int, start long, length int, ids binary"
BIN_SCHEMA = "used int, items array<long>, offsets array<int>"

# Places inside a word where it can be cut without changing its tokens: before
# ASCII punctuation that follows a letter or digit.
_CUT = re.compile(r"(?<=[0-9A-Za-zÀ-ÖØ-öø-ÿ])(?=[!-/:-@\[-`{-~])")
# Words that normalisation and splitting leave as they are.
_PLAIN = re.compile(r"[a-zß-öø-ÿ]+")


class WordTokens:
    """Token ids of texts under a byte-level tokenizer that lower-cases and drops
    white space, looked up word by word; ids are little-endian unsigned 32-bit values."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_symbols = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        cut, other = {}, set()
        for word in words:
            text = word.decode()
            # a word that may hold a special token stays whole
            parts = cut[word] = [text] if "<|" in text else _CUT.split(text)
            for i, part in enumerate(parts):
                lower = part.lower()
                if not _PLAIN.fullmatch(lower):
                    if part not in self.parts:
                        other.add(part)
                    continue
                parts[i] = lower
                if lower not in self.parts:
                    tokens = self.model.tokenize(lower.translate(self.byte_symbols))
                    self.parts[lower] = array("I", [t.id for t in tokens]).tobytes()
        rest = list(other)
        for part, encoded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.parts[part] = array("I", encoded.ids).tobytes()
        for word, parts in cut.items():
            self.words[word] = self.parts[parts[0]] if len(parts) == 1 else b"".join([self.parts[part] for part in parts])

    def ids(self, text: bytes) -> Iterator[bytes]:
        """The ids of a text, segment by segment."""
        for segment in segments(text):
            words = segment.split()
            unseen = set(words).difference(self.words)
            if len(self.words) + len(unseen) > CACHED_WORDS:
                self.words.clear()
                self.parts.clear()
                unseen = set(words)
            if unseen:
                self._learn(unseen)
            yield b"".join(map(self.words.__getitem__, words))


_loaded: dict[str, WordTokens] = {}


def token_pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's token ids, ended by ``END_TOKEN`` and cut into pieces of at
    most ``size``: (doc_id, piece, start, length, ids).

    ``tokenizer`` is the path of a file for ``WordTokens``, which is sent to the
    executors. A null text has the end token only.
    """
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    width = 4 * size

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _loaded.get(tokenizer)
        if tokens is None:
            tokens = _loaded[tokenizer] = WordTokens(definition.value)
        rows, held = [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids"]
            )

        for batch in batches:
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                piece, waiting = 0, b""
                for ids in tokens.ids((value.as_py() or "").encode()):
                    waiting += ids
                    full = len(waiting) // width * width
                    for at in range(0, full, width):
                        rows.append((doc_id, piece, piece * size, size, waiting[at:at + width]))
                        piece += 1
                    held += full
                    waiting = waiting[full:]
                waiting += array("I", [END_TOKEN]).tobytes()
                rows.append((doc_id, piece, piece * size, len(waiting) // 4, waiting))
                held += len(waiting)
                if held > BATCH_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Pack lengths into bins of ``size``: the longest first, each into the bin
    with the least room that takes it. Returns the positions in each bin."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r: some bin has r free places
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(i)
        else:
            room, chosen = size, len(bins)
            bins.append([i])
        left = room - lengths[i]
        if left:
            with_room.setdefault(left, []).append(chosen)
            rooms |= 1 << left
    return bins


def _pack_round(size: int, most: int):
    """Pack the rows of a task, at most ``most`` at a time."""

    def packed(used: list[int], items: list[list[int]], offsets: list[list[int]]) -> pa.RecordBatch:
        rows = []
        for members in best_fit(used, size):
            filled, inside, places = 0, [], []
            for i in members:
                inside += items[i]
                places += [filled + at for at in offsets[i]]
                filled += used[i]
            rows.append((filled, inside, places))
        types = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["used", "items", "offsets"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: tuple[list, list, list] = ([], [], [])
        for batch in batches:
            for column, values in zip(columns, batch.columns):
                column += values.to_pylist()
            while len(columns[0]) >= most:
                yield packed(*(column[:most] for column in columns))
                columns = tuple(column[most:] for column in columns)
        if columns[0]:
            yield packed(*columns)

    return pack


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, most: int = PACK_PIECES) -> DataFrame:
    """Sequence and place of every piece: (item, sequence_id, offset).

    ``pieces`` has a unique long ``item`` and its ``length``, at most ``size``;
    it must be a written table, as it is read several times. A sequence is named
    by one of its pieces.
    """
    full = pieces.where(F.col("length") == size).select("item", F.col("item").alias("sequence_id"), F.lit(0).alias("offset"))
    waiting = pieces.where(F.col("length") < size).select(
        F.col("length").cast("int").alias("used"), F.array("item").alias("items"), F.array(F.lit(0)).alias("offsets")
    )
    count = waiting.count()
    final = []
    tasks = None  # the first round packs the tasks as they are read
    last = False
    while not last:
        bins = materialize(waiting.mapInArrow(_pack_round(size, most), BIN_SCHEMA), "packed")
        done = F.col("used") >= size - NEARLY_FULL
        total, rest = bins.agg(F.count("*"), F.count(F.when(~done, 1))).first()
        last = rest == 0 or tasks == 1 or (tasks is not None and count - total < MIN_SAVING * count)
        final.append(bins if last else bins.where(done))
        tasks = max(-(-rest // most), 1)
        waiting, count = bins.where(~done).coalesce(tasks), rest
    placed = final[0]
    for bins in final[1:]:
        placed = placed.unionAll(bins)
    members = placed.select(
        F.col("items")[0].alias("sequence_id"), F.explode(F.arrays_zip("items", "offsets")).alias("m")
    )
    return members.select(F.col("m.items").alias("item"), "sequence_id", F.col("m.offsets").alias("offset")).unionAll(full)


def sequences(pieces: DataFrame, placement: DataFrame) -> DataFrame:
    """The packed token ids of every sequence: (sequence_id, ids)."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.reduce(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return pieces.select("item", "ids").join(placement, "item").groupBy("sequence_id").agg(joined.alias("ids"))


def run_sequence_packing(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Sequence and place of every piece of every document, with a checksum of its
    token ids, to lay out training batches with little padding.

    ``tokenizer`` defaults to a file in the folder that the environment variable
    TOKENIZER_DIR names. A null or empty text is one piece with the end token;
    repeated rows are packed each; an empty table gives no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = token_pieces(corpus_table(spark, source_dir, "documents"), tokenizer)
    described = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("item"), "doc_id", "piece", "start",
            F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        ),
        "token-pieces",
    )
    placement = pack_pieces(described.select("item", "length"))
    return described.join(placement, "item").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", F.col("offset").cast("long").alias("offset")
    )
