"""Sequence packing: token ids as the tokenizer gives them, every piece placed
once without overlap, and few sequences."""

from __future__ import annotations

import os
import random
from array import array

from reelframe.llm import packing

# made-up texts for the test: contractions, accents, special tokens, odd spaces
TEXTS = [
    None, "", "  ", "It's don't rock'n'roll, (word)!? 3,14 x²=y", "É combining é, É! Å≠", "<|endoftext|>a<|endoftext|>",
    "a b c\x1cd\x85e", "日本語、テスト。 ΟΔΥΣΣΕΥΣ, ΣΑΣ", "İstanbul İ! ﬁn ½ €,5", "long " * 9000, "x" * 3000,
]


def test_token_ids_equal_whole_text_encoding(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    pieces: dict[int, list] = {}
    for row in packing.token_pieces(documents, path).collect():
        pieces.setdefault(row["doc_id"], []).append(row)
    for doc_id, text in enumerate(TEXTS):
        rows = sorted(pieces[doc_id], key=lambda r: r["piece"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_TOKEN]
        assert b"".join(r["ids"] for r in rows) == array("I", ids).tobytes()
        assert [r["start"] for r in rows] == [i * packing.SEQUENCE_TOKENS for i in range(len(rows))]
        assert [r["length"] for r in rows[:-1]] == [packing.SEQUENCE_TOKENS] * (len(rows) - 1)
        assert all(len(r["ids"]) == 4 * r["length"] for r in rows)


def check_places(rows, lengths, size):
    places: dict[int, list] = {}
    for item, sequence, offset in rows:
        places.setdefault(sequence, []).append((offset, lengths[item]))
    assert sorted(r[0] for r in rows) == sorted(lengths)
    for members in places.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= size
    return len(places)


def test_rounds_place_every_piece_once_in_few_sequences(spark, tmp_path):
    chance = random.Random(5)
    lengths = {i: min(int(chance.lognormvariate(3, 1.2)) + 1, 100) for i in range(6000)}
    path = str(tmp_path / "pieces")
    spark.createDataFrame(list(lengths.items()), "item long, length int").repartition(7).write.parquet(path)
    rows = packing.pack_pieces(spark.read.parquet(path), size=100, most=300).collect()
    used = check_places(rows, lengths, 100)
    assert used <= 1.01 * sum(lengths.values()) / 100 + 1


def test_pieces_that_never_fit_together_and_none(spark, tmp_path):
    lengths = dict.fromkeys(range(500), 60) | {500: 100}
    path = str(tmp_path / "pieces")
    pieces = spark.createDataFrame(list(lengths.items()), "item long, length int")
    pieces.write.parquet(path)
    written = spark.read.parquet(path)
    assert check_places(packing.pack_pieces(written, size=100, most=50).collect(), lengths, 100) == 501
    assert packing.pack_pieces(written.where("item < 0"), size=100).count() == 0


def test_sequences_hold_their_pieces_in_order(spark):
    pieces = spark.createDataFrame([(1, b"aaaa"), (2, b"bbbb"), (3, b"cccc")], "item long, ids binary")
    placement = spark.createDataFrame([(1, 9, 1), (2, 9, 0), (3, 4, 0)], "item long, sequence_id long, offset int")
    rows = {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(pieces, placement).collect()}
    assert rows == {9: b"bbbbaaaa", 4: b"cccc"}
