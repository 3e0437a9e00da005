"""Filter audit: equal to filtering the documents one after the other, however
the files are cut into batches."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from reelframe.llm import filter_audit
from reelframe.llm.tables import corpus_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(text, lower_copy):
    words = WORD.findall(text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": lower_copy,
    }


def brute_force(documents, labels):
    ids = [(i, text or "") for i, text, _ in documents]
    rows = {}
    fails = [(lang or "", failed(text or "", any(j < i and t == (text or "") for j, t in ids)), labels.get(i, (0, 0)))
             for i, text, lang in documents]
    for part in {f[0] for f in fails}:
        inside = [f for f in fails if f[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = inside
            for step, name in enumerate(order, 1):
                gone = [f for f in left if f[1][name]]
                left = [f for f in left if not f[1][name]]
                shapley[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(f[1][name] for f in inside) - len(gone),
                    sum(f[1][name] and sum(f[1].values()) == 1 for f in inside),
                    sum(f[2][0] for f in gone), sum(f[2][1] for f in gone),
                ]
        for (p, order, step), values in rows.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return rows


@pytest.fixture
def corpus(spark, tmp_path):
    """Made-up documents in six files; lower ids of a text often come later."""
    chance = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "é" * 5 + " A", "UPPER CASE TEXT"]
    for i in range(25):
        words = chance.choices(vocabulary[: chance.choice([60, 400])], k=chance.choice([40, 120, 300]))
        texts.append(" ".join(words) + chance.choice(["", " 5%", "\n|"]))
    ids = chance.sample(range(1000), 240)
    documents = [(i, chance.choice(texts), chance.choice(["en", "de", None, ""])) for i in ids]
    labels = {i: (chance.randint(0, 1), chance.randint(0, 1)) for i in ids[::2]}
    folder = tmp_path / "corpus"
    for k in range(6):
        part = spark.createDataFrame(documents[k::6], "doc_id long, text string, lang string")
        part.coalesce(1).write.mode("append").parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        str(folder / "labels.parquet"))
    return str(folder), documents, labels


def as_rows(result):
    return {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in result.collect()}


@pytest.mark.parametrize("batches", [1, 6])
def test_audit_equals_filtering_in_turn(spark, corpus, tmp_path, batches):
    folder, documents, labels = corpus
    changes = filter_audit.failure_changes(spark, folder, str(tmp_path / "work"), batches)
    if batches > 1:
        assert changes.where("change < 0").count() > 0
    result = filter_audit.audit(filter_audit.failure_counts(changes, corpus_table(spark, folder, "labels")))
    assert as_rows(result) == brute_force(documents, labels)


def test_later_files_are_added_to_the_audit(spark, corpus, tmp_path):
    folder, documents, labels = corpus
    work = str(tmp_path / "work")
    filter_audit.failure_changes(spark, folder, work)
    late = [(-5, documents[0][1], "en"), (2000, documents[1][1], "de")]
    spark.createDataFrame(late, "doc_id long, text string, lang string").write.mode("append").parquet(
        f"{folder}/documents.parquet")
    changes = filter_audit.failure_changes(spark, folder, work)
    result = filter_audit.audit(filter_audit.failure_counts(changes, corpus_table(spark, folder, "labels")))
    assert as_rows(result) == brute_force(documents + late, labels)


def test_repeated_rows_null_ids_and_no_rows(spark, tmp_path):
    folder = str(tmp_path / "odd")
    rows = [(1, "a", "en"), (1, "a", "de"), (None, "a", "en"), (None, "b", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    changes = filter_audit.failure_changes(spark, folder, str(tmp_path / "work"))
    repeats = {(r["part"], r["mask"] & filter_audit.REPEAT > 0): r["n"] for r in
               changes.groupBy("part", "mask").agg({"change": "sum"}).toDF("part", "mask", "n").collect()}
    assert repeats == {("en", False): 2, ("de", False): 1, ("en", True): 1}
    empty = str(tmp_path / "empty")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{empty}/documents.parquet")
    assert filter_audit.failure_changes(spark, empty, str(tmp_path / "work2")).count() == 0
