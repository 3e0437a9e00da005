"""Near-duplicate documents by ProbMinHash signatures.

A document is its set of five-word shingles, each weighted by how often it
occurs. Every shingle sends out arrivals of a Poisson process with its weight as
rate, each to a random place of the signature; the first arrival at a place
names it, and a shingle stops once it can no longer be first anywhere. Two
signatures then agree in as many places as the documents' probability Jaccard
similarity says. Documents that agree in a whole band of places are compared,
first by signature and then by their exact similarity.

Large groups are compared in two steps. The likeliest pairs come first and link
most of what belongs together; after that, only pairs between classes that are
still apart are left, and every likely one of these is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.tables import broadcast_if_small, corpus_table, row_key
from reelframe.llm.textcodes import Texts, mixed, texts_in, words_of
from reelframe.operators.components import connected_components
from reelframe.operators.materialize import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# 20 bands of 5 places: at similarity 0.8 a pair misses all bands once in 2,800 times.
BANDS = 20
BAND_PLACES = 5
PLACES = BANDS * BAND_PLACES
# Signature agreement from which a pair is compared exactly (four deviations below the threshold).
MIN_AGREEMENT = 0.64
# Documents of one band value that a task compares at once. The first step splits
# a larger group into parts tied together by a document that all of them hold, the
# second compares its parts with each other.
BLOCK_ROWS = 500
# Bytes of text from which a part counts as full with fewer documents.
BLOCK_BYTES = 16 << 20
# Groups up to this size have all their likely pairs compared at once, larger ones a spanning tree of the best first.
SMALL_GROUP = 12


def _shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and number of occurrences of every distinct shingle, by text
    and hash. A text of fewer words is one shingle; without words it has none."""
    words = words_of(texts)
    at, keys = words.windows(SHINGLE_WORDS)
    text = words.text[at]
    counts = np.bincount(words.text, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        first = np.searchsorted(words.text, short)
        whole = [np.bitwise_xor.reduce(mixed(words.hash[f:f + c] + np.arange(c, dtype=np.uint64)))
                 for f, c in zip(first, counts[short])]
        text, keys = np.concatenate([text, short]), np.concatenate([keys, np.array(whole, np.uint64)])
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    return text[starts], keys[starts], np.diff(np.append(starts, len(keys)))


def signatures(texts: Texts) -> np.ndarray:
    """One row of ``PLACES`` 16-bit codes per text; zeros for a text without words."""
    text, shingle, weight = _shingles(texts)
    first = np.full(len(texts) * PLACES, np.inf)
    code = np.zeros(len(first), np.uint16)
    names = (mixed(shingle) & np.uint64(0xFFFF)).astype(np.uint16)
    time = np.zeros(len(shingle))
    active = np.arange(len(shingle))
    arrival = 0
    while len(active):
        arrival += 1
        draw = mixed(shingle[active] + np.uint64(arrival * 0x9E3779B97F4A7C15 % (1 << 64)))
        time[active] -= np.log(((draw >> np.uint64(12)).astype(float) + 0.5) * 2.0**-52) / weight[active]
        place = text[active] * PLACES + (mixed(draw) % np.uint64(PLACES)).astype(np.int64)
        np.minimum.at(first, place, time[active])
        won = first[place] == time[active]
        code[place[won]] = names[active[won]]
        latest = first.reshape(-1, PLACES).max(axis=1)
        active = active[time[active] < latest[text[active]]]
    return code.reshape(-1, PLACES)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [signatures(texts) for texts in texts_in(batch.column("text"))]
        rows = np.concatenate(codes) if codes else np.zeros((0, PLACES), np.uint16)
        packed = pa.array([r.tobytes() if r.any() else None for r in rows], pa.binary())
        kept = ["doc_id", "text_key", "size"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), packed], [*kept, "signature"])


def _likely_pairs(ids: np.ndarray, codes: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of a group to compare first: all likely ones of a small group, else the best that span it."""
    n = len(ids)
    if n <= SMALL_GROUP:
        agree = (codes[:, None] == codes[None]).mean(axis=2)
        a, b = np.nonzero(np.triu(agree >= MIN_AGREEMENT, 1))
        return list(zip(ids[a].tolist(), ids[b].tolist()))
    best, nearest = np.full(n, -1.0), np.zeros(n, int)
    outside = np.ones(n, bool)
    pairs, now = [], 0
    for _ in range(n - 1):  # maximum spanning tree: each step takes in the most similar document outside
        outside[now] = False
        agree = (codes == codes[now]).mean(axis=1)
        closer = outside & (agree > best)
        best[closer], nearest[closer] = agree[closer], now
        now = int(np.argmax(np.where(outside, best, -2.0)))
        if best[now] >= MIN_AGREEMENT:
            pairs.append((int(ids[nearest[now]]), int(ids[now])))
    return pairs


def _pair_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs: set[tuple[int, int]] = set()
        for ids, signed in zip(batch.column("docs"), batch.column("signatures")):
            codes = np.frombuffer(b"".join(signed.as_py()), np.uint16).reshape(-1, PLACES)
            pairs.update((min(p), max(p)) for p in _likely_pairs(np.array(ids.as_py()), codes) if p[0] != p[1])
        a, b = zip(*pairs) if pairs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def probability_jaccard(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted sets (sorted keys, weights)."""
    keys = np.union1d(a["keys"], b["keys"])
    x, y = np.zeros(len(keys)), np.zeros(len(keys))
    x[np.searchsorted(keys, a["keys"])] = a["weights"]
    y[np.searchsorted(keys, b["keys"])] = b["weights"]
    shared = (x > 0) & (y > 0)
    ratio = x[shared] / y[shared]
    return float(sum(x[shared][ratio == r].sum() / np.maximum(x, r * y).sum() for r in np.unique(ratio)))


def _weighted_sets(column: pa.Array) -> Iterator[dict[str, np.ndarray]]:
    for texts in texts_in(column):
        text, keys, weights = _shingles(texts)
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        for i, j in zip(bounds[:-1], bounds[1:]):
            yield {"keys": keys[i:j], "weights": weights[i:j]}


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(_weighted_sets(batch.column("text_a")), _weighted_sets(batch.column("text_b")))
        similar = pa.array([probability_jaccard(a, b) >= MIN_SIMILARITY for a, b in pairs], pa.bool_())
        yield batch.select(["a", "b"]).filter(similar)


def _banded(texts: DataFrame) -> DataFrame:
    """Every text with a signature once per band, with the band's number ``nth`` and value ``band``."""
    width = 2 * BAND_PLACES
    bands = [F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)) for i in range(BANDS)]
    return texts.where("signature is not null").select("*", F.posexplode(F.array(*bands)).alias("nth", "band"))


def _shared_bands(texts: DataFrame) -> DataFrame:
    """Band values of several texts: their number ``n``, parts and the document that ties these."""
    return (
        _banded(texts).groupBy("band")
        .agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("doc", "band"), "doc"))["doc"].alias("tie"))
        .where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int"))
    )


def _candidates(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """Pairs (a, b) to compare first, of documents whose signatures share a band and agree enough."""
    members = _banded(texts).join(shared, "band").select(
        "band", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int").alias("block"), "doc"
    )
    ties = shared.where("blocks > 1").select(
        "band", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("tie").alias("doc")
    )
    groups = (
        members.unionAll(ties).join(texts.select("doc", "signature"), "doc")
        .groupBy("band", "block").agg(F.array_sort(F.collect_set(F.struct("doc", "signature"))).alias("members"))
        .where(F.size("members") > 1)
        .groupBy(F.col("members.doc").alias("docs")).agg(F.first("members.signature").alias("signatures"))
    )
    return groups.mapInArrow(_pair_groups, "a long, b long").distinct()


def _open_pairs(unit: pa.Table) -> list[tuple[int, int]]:
    """Rows (i, j) of all likely pairs between different classes, best first.

    A pair that also shares an earlier band is left to that band. A unit of two
    parts gives only pairs from one to the other; each part has its own unit.
    """
    codes = np.frombuffer(b"".join(unit["signature"].to_pylist()), np.uint16).reshape(-1, PLACES)
    owner, block = unit["class"].to_numpy(), unit["block"].to_numpy()
    nth, across = unit["nth"][0].as_py(), unit["low"][0].as_py() != unit["high"][0].as_py()
    found = []
    for i in range(len(codes) - 1):
        j = i + 1 + np.flatnonzero((owner[i + 1:] != owner[i]) & ((block[i + 1:] != block[i]) | (not across)))
        same = codes[j] == codes[i]
        agree = np.count_nonzero(same, axis=1) / PLACES
        likely = np.flatnonzero(agree >= MIN_AGREEMENT)
        earlier = same[likely].reshape(-1, BANDS, BAND_PLACES)[:, :nth].all(axis=2).any(axis=1)
        found += [(-agree[k], i, int(j[k])) for k in likely[~earlier]]
    return [(i, j) for _, i, j in sorted(found)]


def _undecided(unit: pa.Table) -> pa.Table:
    """The documents of a unit that have an open pair."""
    return unit.take(pa.array(sorted({i for pair in _open_pairs(unit) for i in pair}), pa.int64()))


def _link_classes(unit: pa.Table) -> pa.Table:
    """Compare a unit's open pairs exactly, but for those whose classes are linked by then."""
    sets = list(_weighted_sets(unit["text"]))
    docs, owner = unit["doc"].to_pylist(), unit["class"].to_pylist()
    joined = {c: c for c in owner}

    def root(c: int) -> int:
        while joined[c] != c:
            joined[c] = c = joined[joined[c]]
        return c

    links = []
    for i, j in _open_pairs(unit):
        x, y = root(owner[i]), root(owner[j])
        if x != y and probability_jaccard(sets[i], sets[j]) >= MIN_SIMILARITY:
            joined[x] = y
            links.append((docs[i], docs[j]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _units(members: DataFrame) -> DataFrame:
    """Deal the members of large groups into units (band, low, high) that a task compares at once.

    A group is cut into parts of bounded size, and every two parts form a unit,
    as does each part by itself. A class that fills parts of its own is not
    compared with itself; groups of a single class are left out.
    """
    loads = materialize(members.groupBy("band", "class").agg(F.sum(_load()).alias("_own")), "class-loads")
    groups = loads.groupBy("band").agg(
        F.count("*").alias("_classes"), F.coalesce(F.sum(F.when(F.col("_own") <= 1, F.col("_own"))), F.lit(0.0)).alias("_rest")
    )
    groups = materialize(groups.where("_classes > 1").drop("_classes"), "open-groups")
    full = materialize(loads.where("_own > 1"), "full-classes")
    part = F.when(
        F.col("_own").isNotNull(), F.xxhash64("class", F.pmod(F.xxhash64("doc"), F.ceil("_own")))
    ).otherwise(F.pmod(F.xxhash64("class"), F.greatest(F.ceil("_rest"), F.lit(1))))
    placed = (
        members.join(broadcast_if_small(groups), "band").join(broadcast_if_small(full), ["band", "class"], "left")
        .withColumn("block", part).withColumn("_whole", F.when(F.col("_own").isNotNull(), F.col("class")))
    )
    parts = materialize(placed.groupBy("band", "block").agg(F.first("_whole").alias("_whole")), "group-parts")
    low, high = (parts.select("band", F.col("block").alias(c), F.col("_whole").alias(f"_{c}")) for c in ("low", "high"))
    units = low.join(high, "band").where("low <= high and not coalesce(_low = _high, false)")
    sides = units.select("band", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    return placed.drop("_own", "_rest", "_whole").join(sides, ["band", "block"])


def _load() -> Column:
    """Share of a part that a document takes up."""
    return F.lit(1.0) / BLOCK_ROWS + F.col("size") / BLOCK_BYTES


def _links_between(documents: DataFrame, texts: DataFrame, shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Near duplicates (a, b) that link different ``classes``, among all pairs that share a band and agree enough."""
    large = materialize(shared.where(F.col("n") > min(SMALL_GROUP, BLOCK_ROWS)).select("band"), "large-groups")
    members = _banded(texts).join(broadcast_if_small(large), "band").join(classes, F.col("doc") == F.col("node"), "left")
    members = members.select("band", "nth", "doc", "size", "signature", F.coalesce("component", "doc").alias("class"))
    units = _units(materialize(members, "group-members"))
    unit = ["band", "low", "high"]
    undecided = materialize(units.groupBy(*unit).applyInArrow(_undecided, units.schema), "undecided")
    compared = _texts_of(documents, undecided.select("doc")).withColumnRenamed("doc_id", "doc")
    return undecided.join(compared, "doc").groupBy(*unit).applyInArrow(_link_classes, "a long, b long")


def _texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents in the one column of ``ids``."""
    needed = materialize(ids.toDF("doc_id").distinct(), "pair-documents")
    compared = documents.select("doc_id", "text").join(broadcast_if_small(needed), "doc_id", "left_semi")
    return materialize(compared.dropDuplicates(["doc_id"]), "pair-texts")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id): documents linked by a chain of near duplicates share
    a class, named by its lowest id.

    Equal texts are one document to all steps but the first and last. Texts
    without words (null counts as empty) are near duplicates only of equal
    texts. Rows that repeat an id share that id's class; rows without an id are
    compared only for equal text. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select(
        "doc_id", F.unhex(F.md5(text.cast("binary"))).alias("text_key"), F.octet_length(text).alias("size"), text.alias("text")
    )
    signed = materialize(
        keyed.mapInArrow(_sign, "doc_id long, text_key binary, size int, signature binary"), "signatures"
    )
    firsts = [F.first(c).alias(c) for c in ("size", "signature")]
    texts = materialize(signed.groupBy("text_key").agg(F.min("doc_id").alias("doc"), *firsts), "distinct-texts")
    known = texts.where("doc is not null")
    shared = materialize(_shared_bands(known), "shared-bands")
    pairs = materialize(_candidates(known, shared), "pairs")
    compared = _texts_of(documents, pairs.select("a").unionAll(pairs.select("b")))
    links = (
        pairs.join(compared.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(compared.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a long, b long")
    )
    classes = connected_components(links)
    more = materialize(_links_between(documents, known, shared, classes), "links-between")
    if not more.isEmpty():
        classes = connected_components(classes.toDF("a", "b").unionAll(more))
    named = texts.join(classes, F.col("doc") == F.col("node"), "left").select(
        "text_key", F.coalesce("component", "doc").alias("class_id")
    )
    return signed.select("doc_id", "text_key").join(named, "text_key").select("doc_id", "class_id")


def _told_apart(documents: DataFrame) -> DataFrame:
    """The documents with a key in ``_key`` that no other text has.

    It is the id, but for rows without an id or with one that occurs again:
    these get a key from id and text, and rows that repeat both are one row.
    """
    keyed = documents.withColumn("_key", F.col("doc_id"))
    unclear = documents.groupBy(F.col("doc_id").alias("_again")).agg(F.count("*").alias("_n"))
    unclear = materialize(unclear.where("_n > 1 or _again is null").select("_again"), "repeated-ids")
    if unclear.isEmpty():
        return keyed
    unclear = broadcast_if_small(unclear)
    same = F.col("doc_id").eqNullSafe(F.col("_again"))
    odd = keyed.join(unclear, same, "left_semi").withColumn("_key", row_key()).dropDuplicates(["_key"])
    return materialize(keyed.join(unclear, same, "left_anti").unionByName(odd), "keyed-documents")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class (that with the lowest id), with all its columns.

    Of rows that repeat both id and text one stays; different texts that share an
    id are judged apart.
    """
    keyed = _told_apart(documents)
    classes = near_duplicate_classes(keyed.select(F.col("_key").alias("doc_id"), "text"))
    spare = classes.where("doc_id != class_id").select(F.col("doc_id").alias("_spare")).distinct()
    spare = broadcast_if_small(materialize(spare, "spare-documents"))
    return keyed.join(spare, F.col("_key") == F.col("_spare"), "left_anti").drop("_key")


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document, to keep one text of each."""
    return near_duplicate_classes(corpus_table(spark, source_dir, "documents"))
