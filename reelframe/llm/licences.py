"""Licence scans: a classifier of short passages confirmed by templates.

A logistic regression over hashed words and word pairs tells which licence
family a passage names, or that it names none. It learns from the families'
usual notices, varied a little, and from ordinary paragraphs of the corpus; its
confidence is calibrated on examples that it did not learn from. It judges short
runs of words around every licence name, across line ends, so a notice may be
wrapped, stand inside a long line or name several licences. A prediction counts
only if the words around the name also hold most of one of the family's notices.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from reelframe.llm.tables import corpus_table, row_key
from reelframe.llm.textcodes import Texts, Words, mixed, texts_in, words_of

# Usual notices of each licence family.
NOTICES = {
    "agpl": ["licensed under the GNU Affero General Public License, version 3",
             "this program is free software under the terms of the GNU Affero General Public License"],
    "apache": ["licensed under the Apache License, Version 2.0", "released under the Apache License 2.0"],
    "bsd": ["released under the BSD License", "licensed under the BSD 3-Clause License",
            "redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by": ["licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["licensed under CC BY-NC 4.0",
                 "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["licensed under CC BY-SA 4.0",
                 "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": ["this work is licensed under the GNU General Public License, version 3",
            "this program is free software under the terms of the GNU General Public License version 2"],
    "lgpl": ["licensed under the GNU Lesser General Public License, version 3"],
    "mit": ["released under the MIT License", "licensed under the MIT License",
            "permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl": ["this source code is subject to the terms of the Mozilla Public License, version 2.0"],
    "proprietary": ["all rights reserved", "copyright, all rights reserved, no part may be reproduced without permission"],
}
# Identifiers of each family in one-line SPDX notices.
SPDX = {
    "agpl": ["AGPL-3.0-only", "AGPL-3.0-or-later"], "apache": ["Apache-2.0"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "cc-by": ["CC-BY-4.0"], "cc-by-nc": ["CC-BY-NC-4.0"], "cc-by-sa": ["CC-BY-SA-4.0"],
    "gpl": ["GPL-2.0-only", "GPL-3.0-or-later"], "lgpl": ["LGPL-2.1-only", "LGPL-3.0-or-later"], "mit": ["MIT"],
    "mpl": ["MPL-2.0"], "proprietary": ["LicenseRef-Proprietary"],
}
for _family, _ids in SPDX.items():
    NOTICES[_family] += [f"SPDX-License-Identifier: {i}" for i in _ids]
FAMILIES = sorted(NOTICES)
NONE = len(FAMILIES)
# What sets each family's notices apart, in lower case without punctuation.
NAMES = {
    "agpl": r"affero\s+general\s+public|agpl\w*",
    "apache": r"apache\s+(?:software\s+)?licen[sc]e|apache\s+(?:version\s+|v\s*)?[12]",
    "bsd": r"bsd|redistribution\s+and\s+use\s+in\s+source",
    "cc-by": r"(?:cc\s+by|commons\s+attribution)(?!\s+(?:nc|nd|sa|non|no|share))",
    "cc-by-nc": r"cc\s+by\s+nc|commons\s+attribution\s+non\s*commercial",
    "cc-by-sa": r"cc\s+by\s+sa|commons\s+attribution\s+share\s*alike",
    "gpl": r"gnu\s+general\s+public|gnu\s+gpl\w*|gpl\w*",
    "lgpl": r"(?:lesser|library)\s+general\s+public|lgpl\w*",
    "mit": r"mit\s+licen[sc]ed?|(?:identifier|licen[sc]ed?|under|the)\s+mit|permission\s+is\s+hereby\s+granted",
    "mpl": r"mozilla\s+public|mpl\w*",
    "proprietary": r"rights\s+reserved|no\s+part\s+may\s+be|licenseref\s+proprietary",
}
_NAMES = [re.compile(rf"\b(?:{NAMES[f]})\b".encode()) for f in FAMILIES]

BUCKETS = 1 << 13
# Most documents, and most of their paragraphs, that teach what is no licence. They
# bound the memory of the fit; every document is scanned.
ORDINARY_ROWS = 300
ORDINARY_BYTES = 20_000
ORDINARY_PARAGRAPHS = 3000
VARIANTS = 40
MIN_PROBABILITY = 0.5
# Words in the passages around a name that the classifier judges.
PASSAGE_WORDS = (6, 12)
# Share of a notice's words that must stand around its name, in a stretch of at
# most so many times the notice's length.
MIN_CONFIRMED = 0.75
STRETCH = 1.5

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FOLDED[[b for b in range(128) if not chr(b).isalnum() and b != 10]] = 32


def _folded(texts: Texts) -> Texts:
    """The texts in lower case and without punctuation; line ends stay."""
    return Texts(_FOLDED[texts.data], texts.offsets, texts.first)


def _ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word, and of the pair that it forms with the next word of its text (else -1)."""
    at, pairs = words.windows(2)
    pair = np.full(len(words.hash), -1)
    pair[at] = (pairs % np.uint64(BUCKETS)).astype(np.int64)
    return (mixed(words.hash) % np.uint64(BUCKETS)).astype(np.int64), pair


@dataclass
class LicenceModel:
    """``weights`` (bucket, class) with one more row for the bias, and the
    ``sharpness`` that calibrates them."""

    weights: np.ndarray
    sharpness: float

    def probabilities(self, unit: np.ndarray, bucket: np.ndarray, n: int) -> np.ndarray:
        size = np.sqrt(np.maximum(np.bincount(unit, minlength=n), 1))
        logits = np.column_stack([np.bincount(unit, self.weights[bucket, c], n) for c in range(NONE + 1)])
        logits = (logits / size[:, None] + self.weights[-1]) * self.sharpness
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _features(lines: list[str]) -> np.ndarray:
    """Normalised feature matrix (with a constant) of short paragraphs."""
    texts = _folded(next(texts_in(pa.array(lines), 1 << 30)))
    words = words_of(texts)
    word, pair = _ngrams(words)
    unit, bucket = np.concatenate([words.text, words.text[pair >= 0]]), np.concatenate([word, pair[pair >= 0]])
    x = np.zeros((len(lines), BUCKETS + 1), np.float32)
    np.add.at(x, (unit, bucket), 1)
    x /= np.sqrt(np.maximum(np.bincount(unit, minlength=len(lines)), 1))[:, None]
    x[:, -1] = 1
    return x


def fit_licences(ordinary: list[str], max_ordinary: int = ORDINARY_PARAGRAPHS) -> LicenceModel:
    """Train on varied notices and on ``ordinary`` paragraphs (none of which
    should be a licence notice; those that hold one word for word are left out).
    Of more than ``max_ordinary`` paragraphs, so many are drawn at random."""
    random = np.random.default_rng(3)
    lines, label = [], []
    for family, notices in NOTICES.items():
        for notice in notices:
            for i in range(VARIANTS):
                words = [w for w in notice.split() if i == 0 or random.random() > 0.08]
                extra = [["copyright", str(1990 + i)], ["the", "authors"], []][i % 3] if i else []
                lines.append(" ".join(words + extra if i % 2 else extra + words))
                label.append(FAMILIES.index(family))
    all_notices = [n.lower() for group in NOTICES.values() for n in group]
    plain = [p for p in ordinary if p.strip() and not any(n in p.lower() for n in all_notices)]
    if len(plain) > max_ordinary:
        plain = [plain[i] for i in np.sort(random.permutation(len(plain))[:max_ordinary])]
    lines += plain or ["an ordinary line of text"]
    label = np.array(label + [NONE] * (len(lines) - len(label)))
    x = _features(lines)
    taught = random.random(len(lines)) < 0.7
    a, y = x[taught], np.eye(NONE + 1, dtype=np.float32)[label[taught]]
    weights = np.zeros((BUCKETS + 1, NONE + 1), np.float32)
    for _ in range(150):
        odds = np.exp(a @ weights)
        weights -= 2.0 * (a.T @ (odds / odds.sum(axis=1, keepdims=True) - y) / len(a) + 1e-4 * weights)
    logits, own = x[~taught] @ weights, label[~taught]

    def loss(sharpness: float) -> float:
        z = logits * sharpness
        return float((np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(own)), own]).mean())

    return LicenceModel(weights, min(np.linspace(0.5, 4, 15), key=loss))


_WORD_SETS = {f: [re.sub(r"[\W_]+", " ", n.lower()).split() for n in NOTICES[f]] for f in FAMILIES}


def _confirmed(words: list[bytes], first: int, last: int, family: str) -> bool:
    """Whether a stretch of ``words`` with the name (``first`` to ``last``) holds most of a notice."""
    for notice in _WORD_SETS[family]:
        wanted = {w.encode() for w in notice}
        length = max(int(np.ceil(STRETCH * len(notice))), last - first + 1)
        for start in range(max(last + 1 - length, 0), first + 1):
            if len(wanted.intersection(words[start:start + length])) >= MIN_CONFIRMED * len(wanted):
                return True
    return False


def _notices(texts: Texts, model: LicenceModel) -> Iterator[tuple[int, int, int]]:
    """Text, line and family of every licence name that stands in a notice."""
    folded = _folded(texts)
    data, names = folded.data.tobytes(), []
    for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
        text = data[a:b]
        names += [(a + m.start(), a + m.end(), f) for f, name in enumerate(_NAMES) for m in name.finditer(text)]
    if not names:
        return
    words = words_of(folded)
    word, pair = _ngrams(words)
    lines = np.cumsum(folded.data == 10)
    # a blank line or another text starts a new block
    new = (lines[words.start[1:]] - lines[words.end[:-1] - 1] > 1) | (words.text[1:] != words.text[:-1])
    bounds = np.concatenate([[0], np.flatnonzero(new) + 1, [len(new) + 1]])
    begin, end, family = np.array(names).T
    first, last = np.searchsorted(words.start, begin, "right") - 1, np.searchsorted(words.start, end) - 1
    block = np.searchsorted(bounds, first, "right") - 1
    low, high = bounds[block], bounds[block + 1]
    likely = np.zeros(len(names), bool)
    for length in PASSAGE_WORDS:
        for shift in range(length):
            start = np.maximum(first - shift, low)
            stop = np.minimum(np.maximum(first - shift + length, last + 1), high)
            at = start[:, None] + np.arange(int((stop - start).max()))
            inside = at < stop[:, None]
            at = np.minimum(at, len(word) - 1)
            paired = inside & (at + 1 < stop[:, None]) & (pair[at] >= 0)
            unit = np.concatenate([np.nonzero(inside)[0], np.nonzero(paired)[0]])
            odds = model.probabilities(unit, np.concatenate([word[at[inside]], pair[at[paired]]]), len(names))
            likely |= odds[np.arange(len(names)), family] >= MIN_PROBABILITY
    reach = int(STRETCH * max(len(n) for group in _WORD_SETS.values() for n in group)) + 1
    for i in np.flatnonzero(likely & (last < high)):
        left, right = max(first[i] - reach, low[i]), min(last[i] + 1 + reach, high[i])
        near = [data[a:b] for a, b in zip(words.start[left:right], words.end[left:right])]
        if _confirmed(near, first[i] - left, last[i] - left, FAMILIES[family[i]]):
            yield int(words.text[first[i]]), int(lines[begin[i]]), int(family[i])


def scan_licences(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """Add ``licences`` (sorted families that a document names) and
    ``n_notices`` (lines on which a notice names one). A null or empty text names none;
    input columns of these names are replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    plain = documents.drop("licences", "n_notices")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            found: list[set[str]] = [set() for _ in range(batch.num_rows)]
            lines: list[set[int]] = [set() for _ in range(batch.num_rows)]
            for texts in texts_in(batch.column("text")):
                for text, line, family in _notices(texts, m):
                    found[texts.first + text].add(FAMILIES[family])
                    lines[texts.first + text].add(line)
            made = [pa.array([sorted(f) for f in found], pa.list_(pa.string())), pa.array([len(n) for n in lines], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, "licences", "n_notices"])

    fields = StructType(list(plain.schema.fields)).add("licences", ArrayType(StringType())).add("n_notices", "long")
    return plain.mapInArrow(scan, fields)


def ordinary_paragraphs(documents: DataFrame, rows: int = ORDINARY_ROWS, max_bytes: int = ORDINARY_BYTES) -> list[str]:
    """Whole paragraphs of at most ``rows`` documents of up to ``max_bytes``.

    Document keys fall into ``rows`` groups, and the lowest key of each is
    chosen, so repeated rows count once. Only then are the chosen texts read:
    what reaches the driver does not grow with the number of documents.
    """
    moderate = documents.where(F.octet_length("text").between(1, max_bytes)).select(row_key().alias("_key"), "text")
    lowest = moderate.groupBy(F.pmod("_key", F.lit(rows))).agg(F.min("_key").alias("_key"))
    keys = sorted(r["_key"] for r in lowest.collect())
    chosen = moderate.where(F.col("_key").isin(keys)).groupBy("_key").agg(F.first("text").alias("text"))
    return [p for r in chosen.orderBy("_key").collect() for p in r["text"].split("\n")]


def run_licence_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence families that every document names, to leave out texts that
    may not be trained on."""
    documents = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_licences(ordinary_paragraphs(documents))
    return scan_licences(documents, model).select("doc_id", "licences", "n_notices")
