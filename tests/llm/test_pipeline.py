"""The corpus pipeline on odd rows: no text is lost, own columns stay."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from reelframe.llm import mixing, near_duplicates, quality

CHANCE = random.Random(21)
VOCABULARY = ["".join(CHANCE.choices("abcdefghij", k=CHANCE.randint(3, 8))) for _ in range(900)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, shard string"


def prose(n: int = 120) -> str:
    return " ".join(CHANCE.choices(VOCABULARY, k=n))


def row(doc_id, text, source="web"):
    return (doc_id, text, "en", source, len(text or ""), "mine", "mine")


@pytest.fixture
def corpus(spark, tmp_path):
    def build(rows, benchmark=()):
        folder = tmp_path / f"corpus{CHANCE.random()}"
        tables = {
            "documents": (rows, SCHEMA),
            "labels": ([(r[0], 1, 0) for r in rows[:20] if r[0] is not None], "doc_id long, quality int, toxic int"),
            "benchmark": (list(benchmark), "item_id string, text string"),
        }
        for name, (values, schema) in tables.items():
            spark.createDataFrame(values, schema).write.parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return build


def test_near_duplicate_removal_keeps_every_text_once(spark):
    a, b, c, d = prose(), prose(), prose(), prose()
    rows = [row(1, a), row(2, a), row(2, b), row(3, c), row(3, c), row(None, d), row(None, d), row(4, d + " end"), row(5, None), row(5, "")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = sorted((r["text"] or "").removesuffix(" end") for r in kept)
    assert texts == sorted([a, b, c, d, ""])
    assert {r["kept"] for r in kept} == {"mine"}


def test_own_columns_survive_the_quality_rules(spark):
    rows = [row(i, prose()) for i in range(30)] + [row(99, "short")]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    good = quality.good_documents(documents, labels)
    assert good.columns == documents.columns
    assert {r["kept"] for r in good.collect()} == {"mine"} and good.count() == 30


def test_equal_rows_reach_their_source_target(spark):
    equal = spark.createDataFrame([(1, "ten words " * 5, "a")] * 1000 + [(2, "word " * 10, "b")] * 1000, "doc_id long, text string, source string")
    rows = mixing.mix_sources(equal).collect()
    for source in "ab":
        part = [r for r in rows if r["source"] == source]
        assert sum(r["taken"] for r in part) == pytest.approx(part[0]["target"], rel=0.1)


def test_all_stages_on_odd_rows(spark, corpus):
    leaked = prose(80)
    texts = [prose() for _ in range(60)]
    rows = [row(i, t, CHANCE.choice(["web", "books", None])) for i, t in enumerate(texts)]
    rows += [row(7, texts[7]), row(8, prose()), row(None, prose()), row(500, None), row(501, ""), row(502, leaked)]
    result = corpus_pipeline.run(spark, corpus(rows, [("item", leaked), (None, None)]))
    assert result.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", ")]
    out = result.collect()
    assert leaked not in {r["text"] for r in out}
    assert {r["kept"] for r in out} == {"mine"}
    assert {r["text"] for r in out} <= {r[1] for r in rows}
    assert all(isinstance(r["shard"], int) for r in out) and len(out) > 40


def test_all_stages_on_empty_tables(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).count() == 0
