"""Every operator against a brute-force version or held-out accuracy, on small
rows made up here, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelframe.llm import (
    decontamination, licences, mixing, near_duplicates, preferences, quality, repeated_passages, sharding, token_totals,
    toxicity,
)
from reelframe.llm.textcodes import texts_in
from reelframe.operators.components import connected_components
from reelframe.sources.lake import Lake

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("abcdeéñü") for _ in range(RANDOM.randint(2, 7))) for _ in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string"


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) + RANDOM.choice(["", "", "", ",", ".", "\n"]) for _ in range(n))


LONG, PASSAGE = prose(3000), prose(90)
NEAR = LONG.split(" ")
NEAR[100] = NEAR[1500] = "changed"
TEXTS = [
    LONG, LONG, " ".join(NEAR), PASSAGE + " " + prose(200), prose(150) + PASSAGE, None, "", " \n ", "one", "one two",
    "ab" * 500, "x" * 399, "x" * 400, "same line here\n" * 40, "!!! ### $$$", "É É É é", *[prose(RANDOM.randint(20, 300)) for _ in range(24)],
]
ROWS = [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}") for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def documents(spark):
    # columns named like internal or added ones must not disturb anything
    return spark.createDataFrame(ROWS, SCHEMA).withColumns({"kept": F.lit("mine"), "row": F.lit(1), "shard": F.lit("x")}).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_equal_brute_force(documents, nothing):
    data = {i: (t or "").encode() for i, t, *_ in ROWS}
    at = defaultdict(int)
    for b in data.values():
        for s in range(len(b) - 399):
            at[b[s:s + 400]] += 1
    expected = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for s in range(len(b) - 399):
            if at[b[s:s + 400]] > 1:
                gone[s:s + 400] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        left = np.frombuffer(b, np.uint8)[~gone[:-1]].tobytes()
        expected[i] = (len(b), int(gone.sum()), runs, hashlib.sha256(left).hexdigest())
    for bucket_runs in (2000, 1):  # the second sends every shared bucket the other way
        out = repeated_passages.cut_repeated_passages(documents, bucket_runs).collect()
        assert {r[0]: tuple(r)[1:] for r in out} == expected
    assert repeated_passages.cut_repeated_passages(nothing).count() == 0


def test_contamination_equals_brute_force(spark, documents, nothing):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words = split(PASSAGE)
    items = [(1, PASSAGE), (2, " ".join(words[20:32])), (3, "one"), (4, None), (5, "..."), (None, " ".join(words[5:30])),
             (7, " ".join(split(LONG)[700:760])), (7, "one two")]
    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        for s in range(max(len(w) - 12, min(len(w), 1))):
            windows[tuple(w[s:s + 13])].add(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = {r.doc_id: r for r in decontamination.mark_contamination(documents, benchmark).collect()}
    assert len(out) == len(ROWS)
    for i, text, *_ in ROWS:
        w, hit, found = split(text), set(), set()
        for size in {len(k) for k in windows}:
            for s in range(len(w) - size + 1):
                if names := windows.get(tuple(w[s:s + size])):
                    hit |= set(range(s, s + size))
                    found |= {str(n) for n in names if n is not None}
        r = out[i]
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(found))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    kept = decontamination.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in out.items() if not r.contaminated}
    assert decontamination.mark_contamination(nothing, benchmark).count() == 0
    assert not any(r.contaminated for r in decontamination.mark_contamination(documents, benchmark.limit(0)).collect())


def test_near_duplicate_classes(documents, nothing):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert classes[0] == classes[1] == classes[2] == 0
    assert classes[5] == classes[6] == 5  # null counts as empty
    assert classes[3] == 3 and classes[4] == 4 and classes[8] == 8
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(documents).collect()) == sorted(set(classes.values()))
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def template_texts() -> list[str]:
    """50 texts of one template: 0.78 alike, but texts 2k and 2k + 1 are 0.82 alike. Then 12 near copies of the first."""
    common = [f"t{i}" for i in range(204)]
    texts = [" ".join(common + [f"p{i // 2}x{j}" for j in range(6)] + [f"o{i}x{j}" for j in range(22)]) for i in range(50)]
    return texts + [f"{texts[0]}c{i}" for i in range(12)]


@pytest.mark.parametrize("block_rows", [500, 8])
def test_near_duplicates_among_texts_of_one_template(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    rows = spark.createDataFrame(list(enumerate(template_texts())), "doc_id long, text string")
    classes = dict(near_duplicates.near_duplicate_classes(rows).collect())
    assert classes == {i: i - i % 2 if i < 50 else 0 for i in range(62)}


def test_signatures_estimate_probability_jaccard():
    words = [f"w{i}" for i in range(600)]
    estimates = []
    for seed in range(12):
        order = random.Random(seed).sample(words, len(words))
        a, b = " ".join(order), " ".join(order[:500] + [w + "x" for w in order[500:]])
        texts = next(texts_in(pa.array([a, b])))
        sets = list(near_duplicates._weighted_sets(pa.array([a, b])))
        s = near_duplicates.signatures(texts)
        estimates.append((s[0] == s[1]).mean() - near_duplicates.probability_jaccard(*sets))
    assert abs(np.mean(estimates)) < 0.05


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200), (200, 201)]
    out = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert {v for k, v in out.items() if k <= 30} == {0} and out[139] == 100 and out[201] == 200


def test_quality_measures_equal_brute_force(spark, documents, nothing):
    counts = quality.count_corpus(documents, spark.createDataFrame([(i,) for i in range(16, 40)], "doc_id long"))
    scored = quality.score_quality(documents, counts)
    for r in scored.collect():
        text = TEXTS[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i, t in enumerate(zip(w, w[1:], w[2:])) if triples[t] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w)) and not (r.base_failed and r.kept)
    assert quality.score_quality(nothing, counts).count() == 0


def test_quality_ratio_with_few_or_no_trusted_texts(spark):
    sound = [(i, prose(120)) for i in range(40)]
    poor = [(100 + i, " ".join(RANDOM.choice("zqxwk") * 3 + str(RANDOM.randint(0, 9)) for _ in range(120))) for i in range(20)]
    texts = spark.createDataFrame(sound + poor, "doc_id long, text string")
    ratios = lambda trusted: {
        r.doc_id: r.ratio for r in quality.score_quality(
            texts, quality.count_corpus(texts, spark.createDataFrame(trusted, "doc_id long"))).collect()}
    assert max(map(abs, ratios([]).values())) < 1e-9
    few = ratios([(i,) for i in range(5)])
    assert all(few[i] >= quality.MIN_RATIO for i, _ in sound)
    assert max(few[i] for i, _ in poor) < min(few[i] for i, _ in sound)


def test_mix_reaches_targets_and_repeats(documents, nothing):
    rows = mixing.mix_sources(documents).collect()
    assert len(rows) == len(ROWS)
    total = sum(r.size for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
        assert 0 <= r.taken <= 2 * r.size
    for group in by_source.values():
        assert sum(r.size for r in group) == group[0].source_size
        assert abs(sum(r.taken for r in group) - group[0].target) <= mixing.BLOCK_WORDS
    assert sum(g[0].target for g in by_source.values()) == pytest.approx(1.5 * total)
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() > 0
    assert mixing.mix_sources(nothing).count() == 0


def test_apportionment_equals_highest_quotients(spark):
    targets = {"a": 5300.0, "b": 2100.0, "c": 640.0, "d": 63.0}
    held = dict.fromkeys(targets, 0)
    for _ in range(round(sum(targets.values()) / 64)):
        best = max(targets, key=lambda s: (targets[s] / (2 * held[s] + 1)))
        held[best] += 1
    df = spark.createDataFrame([(s, 10**6, t) for s, t in targets.items()], "source string, source_size long, target double")
    out = mixing.apportion(df).groupBy("source").agg(F.sum("blocks")).collect()
    assert dict(map(tuple, out)) == held


def test_slots_balance_and_move_little():
    sizes = {s: 100 + s % 50 for s in range(sharding.SLOTS)}
    plan = sharding.plan_slots(sizes, 24)
    load = Counter()
    for slot, shard in plan.items():
        load[shard] += sizes[slot]
    assert max(load.values()) - min(load.values()) <= max(sizes.values())
    grown = sharding.rebalance(plan, sizes, 25)
    moved = [s for s in plan if grown[s] != plan[s]]
    assert {grown[s] for s in moved} == {24} and len(moved) < sharding.SLOTS / 20


def test_stored_slot_map_is_edited(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    sizes = {s: 100 + s % 50 for s in range(sharding.SLOTS)}
    versions = lambda: lake.children(sharding.MAPS)
    first = sharding.current_map(lake, sizes)
    assert sharding.current_map(lake, sizes) == first and versions() == ["version-1"]
    grown = {s: b * 3 if first[s] == 5 else b for s, b in sizes.items()}
    second = sharding.current_map(lake, grown)
    moved = [s for s in first if second[s] != first[s]]
    assert versions() == ["version-1", "version-2"]
    assert moved and {first[s] for s in moved} == {5}  # slots leave the full shard only
    load = Counter()
    for slot, shard in second.items():
        load[shard] += grown[slot]
    assert max(load.values()) - min(load.values()) <= sharding.MAX_GAP * sum(load.values()) / sharding.SHARDS
    assert set(sharding.current_map(lake, grown, 7).values()) == set(range(7))


def test_shards_of_odd_documents(spark, documents, nothing, tmp_path):
    for name, table in (("odd", documents), ("empty", nothing)):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
        out = sharding.run_shard_assignment(spark, str(tmp_path / name)).collect()
        assert sorted((r.doc_id, r.size) for r in out) == sorted(
            (i, len((t or "").encode()) + 8) for i, t, *_ in (ROWS if name == "odd" else []))
        places = defaultdict(list)
        for r in out:
            assert 0 <= r.shard < 24 and r.text_crc32 == zlib.crc32((TEXTS[r.doc_id] or "").encode())
            places[r.shard].append(r.slot)
        assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_toxicity_on_held_out_texts(spark, nothing):
    # made-up insults among made-up words
    texts = [prose(60) + (" you " + RANDOM.choice(["blockhead", "nitwit", "numskull"]) if i % 3 == 0 else "") for i in range(300)]
    toxic = np.array([int(i % 3 == 0) for i in range(300)])
    model = toxicity.fit_toxicity(texts[:200], toxic[:200])
    score = np.concatenate([model.probabilities(t) for t in texts_in(pa.array(texts[200:]))])
    assert ((score >= 0.5) == toxic[200:]).mean() > 0.95
    gapped = model.probabilities(next(texts_in(pa.array(["b-lockhead", "", prose(5)]))))
    assert gapped[0] > gapped[1] and gapped[0] > gapped[2]
    assert toxicity.score_toxicity(nothing, model).count() == 0


def test_licences_of_unseen_notices(spark):
    model = licences.fit_licences([prose(12) for _ in range(300)])
    rows = [(1, "text\nReleased under the MIT License.\nmore"), (2, "Copyright 2020 us. All rights reserved."), (3, None),
            (4, "she had the right to a licence of her own"), (5, "Licensed under CC BY-NC 4.0.\n" + prose(50))]
    out = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), model)
    assert {r.doc_id: r.licences for r in out.collect()} == {1: ["mit"], 2: ["proprietary"], 3: [], 4: [], 5: ["cc-by-nc"]}


def test_ordinary_paragraphs_are_whole_and_bounded(spark, documents, nothing):
    whole = {p for t in TEXTS if t for p in t.split("\n")}
    repeated = documents.unionAll(documents).unionAll(documents)
    some, every = (licences.ordinary_paragraphs(repeated, rows=n, max_bytes=10**6) for n in (5, 10**5))
    assert set(some) < set(every) == whole
    assert len(every) == sum(len(t.split("\n")) for t in TEXTS if t)  # repeated rows count once
    assert licences.ordinary_paragraphs(nothing) == []
    assert licences.scan_licences(nothing, licences.fit_licences([])).count() == 0


# The usual file headers, wrapped as they are in source files.
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
MPL_HEADER = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""


def licences_in(spark, texts: list[str]) -> list[list[str]]:
    model = licences.fit_licences([prose(12) for _ in range(300)])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licences for r in licences.scan_licences(rows, model).orderBy("doc_id").collect()]


def test_licences_of_wrapped_notices(spark):
    texts = [GPL_HEADER, MPL_HEADER, GPL_HEADER.replace("GNU General", "GNU Lesser General"), "er kam mit dem Hund\nunder the bridge"]
    assert licences_in(spark, texts) == [["gpl"], ["mpl"], ["lgpl"], []]


def test_several_licences_in_one_line(spark):
    both = "Licensed under the MIT License or the Apache License, Version 2.0"
    inside = " ".join([*prose(80).split(), "released under the BSD License", *prose(80).split()])
    assert licences_in(spark, ["end", both, inside]) == [[], ["apache", "mit"], ["bsd"]]


def test_spdx_notices_of_every_family(spark):
    ids = [(f, i) for f, group in licences.SPDX.items() for i in group]
    texts = [f"# SPDX-License-Identifier: {i}\n\nimport os\n" for _, i in ids]
    assert {f for f, _ in ids} == set(licences.FAMILIES)
    assert licences_in(spark, texts) == [[f] for f, _ in ids]


def byte_ranks(path, pairs: list[bytes]) -> str:
    """A small tokenizer: single bytes, and the given pairs of bytes."""
    tokens = [bytes([b]) for b in range(256)] + pairs
    path.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    return str(path)


def test_token_totals_follow_changes(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    one, two = byte_ranks(tmp_path / "one.tiktoken", []), byte_ranks(tmp_path / "two.tiktoken", [b"ab"])
    tokens = {"one": lambda t: len((t or "").encode()), "two": lambda t: len((t or "").encode().replace(b"ab", b"a"))}
    first = [(1, "ab ab", "en", "a"), (2, "abé", "en", "a"), (2, "abé", "en", "a"), (3, None, None, "b"), (None, "", "de", None)]
    # one revised, one moved to another source, one of two equal rows deleted, one new, one without an id deleted
    later = [(1, "ab abc", "en", "a"), (2, "abé", "en", "a"), (3, None, None, "c"), (4, "new", "de", "b")]
    state = {}
    # the ledger's new rows: all of them at first, then changes only
    for ranks, rows, new in [(one, first, 5), (one, first, 0), (two, first, 5), (one, later, 7), (one, first, 7), (one, [], 4), (two, later, 7)]:
        version = token_totals.version_of(ranks)
        state[version] = defaultdict(lambda: [0, 0])
        for _, text, lang, source in rows:
            state[version][source, lang, version][0] += 1
            state[version][source, lang, version][1] += tokens[version](text)
        out = token_totals.refresh_totals(lake, spark.createDataFrame(rows, SCHEMA), ranks)
        assert {tuple(r) for r in out.collect()} == {(*k, *v) for s in state.values() for k, v in s.items()}
        batch = token_totals.committed_batches(lake, f"{token_totals.LEDGER}/{version}")[-1]
        assert lake.read(f"{token_totals.LEDGER}/{version}/{batch}").count() == new
    # a repeated commit adds nothing
    before = sorted(map(str, token_totals.read_totals(lake).collect()))
    again = token_totals.count_tokens(token_totals.document_rows(spark.createDataFrame(first, SCHEMA)), one)
    token_totals.commit_batch(lake, "one", "batch-00000000", again.withColumn("n", F.lit(1).cast("long")))
    assert sorted(map(str, token_totals.read_totals(lake).collect())) == before


def test_only_unknown_texts_are_tokenized(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path / "lake"))
    ranks = byte_ranks(tmp_path / "one.tiktoken", [])
    counted = []
    count = token_totals.count_tokens
    monkeypatch.setattr(token_totals, "count_tokens", lambda rows, path: counted.append(rows.count()) or count(rows, path))
    texts = [(i, f"text {i}", "en", "a") for i in range(50)]
    for rows in (texts, texts, [*texts[1:], (0, "revised", "en", "a")], texts):
        token_totals.refresh_totals(lake, spark.createDataFrame(rows, SCHEMA), ranks)
    assert counted == [50, 0, 1, 0]


def test_preferences_share_the_longest_prefix(spark):
    # made-up chat turns
    a, b, c, d = ("user", "hi"), ("assistant", "hello"), ("user", "more?"), ("assistant", "no")
    pairs = [(1, [a, b, c, d], [a, b, c, b]), (2, [a, b], [a, b]), (3, [a], [d]), (4, None, [a, d]), (5, [a, b], [a]),
             (6, [a, *[b, c] * 2000], [a, ("assistant", None), (None, "x"), b])]
    turns = "array<struct<role:string,text:string>>"
    out = preferences.format_preferences(spark.createDataFrame(pairs, f"id long, chosen {turns}, rejected {turns}"))
    render = lambda turns: "".join(f"<|{r or ''}|>\n{t or ''}<|end|>\n" for r, t in turns)
    for row, (_, x, y) in zip(sorted(out.collect()), pairs):
        x, y = x or [], y or []
        n = next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))
        assert row.prompt == render(x[:n])
        for side, rest in ((row.chosen, x[n:]), (row.rejected, y[n:])):
            assert side.text == render(rest)
            assert [side.text[s.start:s.end] for s in side.learnt] == [(t or "") + "<|end|>" for r, t in rest if r == "assistant"]
