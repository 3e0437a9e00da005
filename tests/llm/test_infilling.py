"""Infilling texts: equal to a direct rearrangement of the text, and reversible."""

from __future__ import annotations

import hashlib
import re

import pytest

from reelframe.llm import infilling

# made-up texts for the test: markers, line ends, accents, long lines
TEXTS = [
    None, "", "\n", "one line", "two\nlines", "end\n", "\n\nempty\n\n", "é ü\nß → x\n" * 40, "has <M> inside\nmore",
    "<P", "<\nP>\n<S", "word " * 3000 + "\n" + "tail\r\nline " * 500, "a\n" * 2000,
]


def expected(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        form, output, chars = "plain", text, (None, None)
    else:
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        form = "spm" if h[3] % 100 < 50 else "psm"
        output = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
        chars = (len(prefix), len(middle))
    sha = [hashlib.sha256(t.encode()).hexdigest() for t in (output, text)]
    return (doc_id, n, form, *chars, *sha)


@pytest.mark.parametrize("frame_bytes", [1, 64, infilling.FRAME_BYTES])
def test_outputs_equal_direct_rearrangement(spark, frame_bytes):
    rows = [(i * 31 + k, text) for i, text in enumerate(TEXTS) for k in range(6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    store = infilling.store_frames(documents, frame_bytes)
    actual = infilling.fill_in_middle(store).mapInArrow(infilling._digests, infilling.DIGEST_SCHEMA).collect()
    assert sorted(map(tuple, actual)) == sorted(expected(*row) for row in rows)


def test_share_of_plain_texts_and_null_id(spark):
    documents = spark.createDataFrame([(None, "a\nb\n"), (1, "a\nb\n"), (1, "a\nb\n")], "doc_id long, text string")
    store = infilling.store_frames(documents)
    assert {r["form"] for r in infilling.fill_in_middle(store, infill_percent=0).collect()} == {"plain"}
    assert {r["form"] for r in infilling.fill_in_middle(store, suffix_first_percent=100).collect()} == {"spm"}
    assert infilling.fill_in_middle(store.limit(0)).count() == 0
