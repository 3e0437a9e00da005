"""Toxicity by a subsequence string kernel.

Two words are similar when they share subsequences of four characters, which may
have a character left out between each two; each left-out character costs
weight. So ``idxiot`` and ``i-d-i-o-t`` still resemble ``idiot``. A support
vector machine over this kernel learns from the words of labelled documents,
through a limited number of landmark words (Nyström approximation). Its decision
is linear in a word's subsequences, so scoring a corpus needs one table of
weights rather than comparisons with landmarks. A document's probability follows
from its most toxic word and from how many words are toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelframe.llm.tables import corpus_table
from reelframe.llm.textcodes import Texts, texts_in

# Labelled documents that train the model (lowest id hashes), each of at most so many bytes.
TRAINING_ROWS = 6_000
TRAINING_BYTES = 20_000
LANDMARKS = 240
TRAINING_WORDS = 12_000
GAP_WEIGHT = 0.85
RIDGE = 1e-3
# Toxic documents that must have a word, and how much likelier it must be there, to make it a positive.
MIN_TOXIC_TEXTS = 3
MIN_LIFT = 8.0
# One document in this many, by a checksum of its id, is never trained on.
FOLDS = 5
PUNCTUATION = ".,;:!?\"'()"

_SYMBOLS = 32
_OTHER = 31
_STEPS = [(steps, GAP_WEIGHT ** (sum(steps) - 3)) for steps in product((1, 2), repeat=3)]


def _symbol_table() -> np.ndarray:
    """Symbols of bytes: 0 between words, 1-26 letters of either case, 27-30
    other letters by their last byte, 31 anything else, -1 for bytes to skip."""
    table = np.full(256, _OTHER, np.int8)
    table[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
    letters = np.arange(26)
    table[ord("a") + letters] = table[ord("A") + letters] = letters + 1
    table[0x80:0xC0] = 27 + (np.arange(64) & 0x1F) % 4
    table[0xC0:] = -1
    return table


_SYMBOL = _symbol_table()


@dataclass
class WordCodes:
    """Symbols of some texts with a 0 before and after every word; ``word`` is
    each symbol's word and ``text`` each word's text."""

    symbols: np.ndarray
    word: np.ndarray
    text: np.ndarray

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Word, code and weight of all subsequences, by the places they leave out."""
        gaps = np.cumsum(self.symbols == 0)
        wide = self.symbols.astype(np.int32)
        for (a, b, c), weight in _STEPS:
            n = len(wide) - (a + b + c)
            if n <= 0:
                continue
            # a word's edge may begin or end a subsequence but not stand inside it
            whole = np.flatnonzero(gaps[a + b + c - 1:][:n] == gaps[:n])
            code = wide[whole]
            for step in (a, a + b, a + b + c):
                code = code * _SYMBOLS + wide[whole + step]
            yield self.word[whole + a], code, weight


def word_codes(texts: Texts) -> WordCodes:
    symbols = _SYMBOL[texts.data]
    joined = np.insert(symbols, texts.offsets[1:], 0)
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets) + 1)
    keep = joined >= 0
    symbols, text = joined[keep], text[keep]
    edge = symbols == 0
    # letters spelled out one by one are one word: their spaces count as inserted characters
    single = np.zeros(len(edge), bool)
    single[1:-1] = edge[:-2] & edge[2:] & ~edge[1:-1]
    spelled = np.zeros(len(edge), bool)
    spelled[1:-1] = edge[1:-1] & single[:-2] & single[2:] & (text[:-2] == text[2:])
    symbols = np.where(spelled, _OTHER, symbols)
    edge = symbols == 0
    follows = np.append(True, edge[:-1])
    keep = ~(edge & follows)
    symbols, text, edge = np.append(0, symbols[keep]), np.append(0, text[keep]), np.append(True, edge[keep])
    starts = np.append(False, edge[:-1]) & ~edge
    return WordCodes(symbols, np.maximum(np.cumsum(starts) - 1, 0), text[starts])


def _word_scores(codes: WordCodes, weights: np.ndarray) -> np.ndarray:
    """SVM decision value of every word."""
    n = len(codes.text)
    score, norm = np.zeros(n), np.zeros(n)
    for word, code, weight in codes.subsequences():
        score += weight * np.bincount(word, weights[code], n)
        norm += weight**2 * np.bincount(word, minlength=n)
    return score / np.sqrt(np.maximum(norm, 1))


def _document_features(codes: WordCodes, scores: np.ndarray, n: int) -> np.ndarray:
    """Per text: highest word score (at least -1), toxic words (log) and their share."""
    top = np.full(n, -1.0)
    np.maximum.at(top, codes.text, scores)
    count = np.bincount(codes.text, scores > 0, n)
    share = count / np.maximum(np.bincount(codes.text, minlength=n), 1)
    return np.column_stack([np.ones(n), np.minimum(top, 3.0), np.log1p(count), np.sqrt(share)])


@dataclass
class ToxicityModel:
    """``weights`` of subsequences less ``bias``, and the logistic ``blend`` of a text's features."""

    weights: np.ndarray
    bias: float
    blend: np.ndarray

    def probabilities(self, texts: Texts) -> np.ndarray:
        codes = word_codes(texts)
        features = _document_features(codes, _word_scores(codes, self.weights) - self.bias, len(texts))
        return 1 / (1 + np.exp(-features @ self.blend))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + ridge * w)
    return w


def _squared_hinge(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float) -> np.ndarray:
    """Linear SVM with squared hinge loss, labels -1 and 1, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(20):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        w = np.linalg.solve(a.T @ x[inside] + ridge * np.eye(len(w)), a.T @ y[inside])
    return w


def _kernel(codes: WordCodes, chosen: np.ndarray, landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kernel values of the chosen words with the landmark words, with the
    subsequence codes of all landmarks and each landmark's weights for them."""
    n = len(codes.text)
    parts = [(w, c, np.full(len(w), g)) for w, c, g in codes.subsequences()]
    word, code, weight = (np.concatenate(p) for p in zip(*parts))
    norm = np.sqrt(np.maximum(np.bincount(word, weight**2, n), 1))
    weight = weight / norm[word]
    slot = np.full(n, -1)
    slot[landmarks] = np.arange(len(landmarks))
    mine = slot[word] >= 0
    known, at = np.unique(code[mine], return_inverse=True)
    table = np.zeros((len(known) + 1, len(landmarks)))
    np.add.at(table, (at, slot[word[mine]]), weight[mine])
    slot[:] = -1
    slot[chosen] = np.arange(len(chosen))
    mine = slot[word] >= 0
    place = np.searchsorted(known, code[mine])
    place = np.where(known[np.minimum(place, len(known) - 1)] == code[mine], place, len(known))
    values = np.zeros((len(chosen), len(landmarks)))
    hit = place < len(known)
    rows, cols, amount = slot[word[mine]][hit], place[hit], weight[mine][hit]
    order = np.argsort(rows, kind="stable")
    for part in np.array_split(order, max(1, len(order) // 50_000)):
        if len(part):
            first = np.flatnonzero(np.append(True, np.diff(rows[part]) > 0))
            values[rows[part][first]] += np.add.reduceat(table[cols[part]] * amount[part, None], first)
    return values, known, table[:-1]


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Train on labelled texts. Without both labels every text gets the mean label."""
    blank = ToxicityModel(np.zeros(_SYMBOLS**4, np.float32), 0.0, np.zeros(4))
    share = float(np.mean(toxic)) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        blank.blend[0] = 20 * share - 10
        return blank
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for text, is_toxic in zip(texts, toxic):
        seen[is_toxic].update({w.lower().strip(PUNCTUATION) for w in (text or "").split()} - {""})
    names = sorted(seen[0].keys() | seen[1].keys())
    if not names:
        return blank
    good, bad = (np.array([count[w] for w in names], float) for count in seen)
    # a toxic document also has harmless words: positives are words of several toxic
    # documents that clean ones hardly use, all other words of clean documents negatives
    lift = (bad / toxic.sum()) / (good / (1 - toxic).sum() + 1 / len(texts))
    random = np.random.default_rng(7)
    positive = np.flatnonzero((bad >= MIN_TOXIC_TEXTS) & (lift > MIN_LIFT))
    if not len(positive):
        positive = np.flatnonzero(lift >= lift.max())
    positive = positive[np.argsort(-bad[positive], kind="stable")][:TRAINING_WORDS // 3]
    negative = np.flatnonzero(good > 0)
    negative = np.setdiff1d(negative, positive)
    negative = random.permutation(negative)[:TRAINING_WORDS]
    chosen = np.concatenate([positive, negative])
    lines = next(texts_in(pa.array([names[i] for i in chosen]), 1 << 30))
    codes = word_codes(lines)
    first = np.searchsorted(codes.text, np.arange(len(chosen)))
    usable = np.flatnonzero((np.bincount(codes.text, minlength=len(chosen)) == 1))
    first, label, cost = first[usable], np.where(usable < len(positive), 1.0, -1.0), np.concatenate(
        [bad[positive], good[negative]])[usable]
    for sign in (-1, 1):
        cost[label == sign] /= cost[label == sign].sum()
    half = LANDMARKS // 2
    marks = np.concatenate([first[:half], random.permutation(first[label < 0])[:half]])
    values, known, table = _kernel(codes, first, marks)
    between, _, _ = _kernel(codes, marks, marks)
    level, basis = np.linalg.eigh(between)
    keep = level > 1e-6 * level.max()
    to_features = basis[:, keep] / np.sqrt(level[keep])
    x = np.column_stack([values @ to_features, np.ones(len(values))])
    w = _squared_hinge(x, label, cost, RIDGE)
    weights = np.zeros(_SYMBOLS**4, np.float32)
    weights[known] = table @ (to_features @ w[:-1])
    model = ToxicityModel(weights, -float(w[-1]), np.zeros(4))
    features = []
    for part in texts_in(pa.array(texts)):
        codes = word_codes(part)
        features.append(_document_features(codes, _word_scores(codes, weights) - model.bias, len(part)))
    model.blend = _logistic(np.concatenate(features), toxic.astype(float), 1.0)
    return model


def held_out() -> Column:
    """Whether a document is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def training_texts(documents: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """At most ``TRAINING_ROWS`` labelled texts that are not held out, none
    longer than ``TRAINING_BYTES``."""
    ids = (
        labels.where(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    )
    rows = (
        documents.select("doc_id", "text").where(F.octet_length("text") <= TRAINING_BYTES)
        .join(F.broadcast(ids), "doc_id").orderBy("doc_id").select("text", "toxic").toPandas()
    )
    return rows["text"].tolist(), rows["toxic"].to_numpy(int)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) to every document, from its text alone. An empty
    or null text gets the score of a text without toxic words; an input column
    named ``score`` is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    plain = documents.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.probabilities(t) for t in texts_in(batch.column("text"))]
            made = pa.array(np.concatenate(parts) if parts else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, "score"])

    return plain.mapInArrow(score, StructType(list(plain.schema.fields)).add("score", "double"))


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learnt from labelled ones,
    to keep insults out of the training text."""
    documents = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(*training_texts(documents, corpus_table(spark, source_dir, "labels")))
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
