"""The whole corpus pipeline on small tables. All texts are made up for these tests."""

import random

import pytest

import corpus_pipeline
from airshed.llm.storage import saved
from airshed.session import fresh_folder

_random = random.Random(9)
_words = ["".join(_random.choices("abcdefgh", k=_random.randint(3, 7))) for _ in range(900)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, n_words string, _id int, shard int"


def _text(n=60):
    return " ".join(_random.choices(_words, k=n))


def _folder(spark, texts, toxic, items):
    folder = fresh_folder(spark, "corpus")
    rows = [(i, t, "en", None, len(t or ""), "own", None, i, 3) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(toxic, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _after(spark, folder, stages):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:stages]:
        docs = saved(stage(spark, docs, folder), name)
        assert docs.columns == columns
    return docs


def test_each_stage_drops_what_it_should(spark):
    toxic = [(i, _text() + " vilething nastyword vilething") for i in range(60)]
    clean = [(i, _text()) for i in range(60, 200)]
    item, passage = _text(30), _text(20)
    copy = clean[0][1].split()
    copy[30] = "other"
    odd = [(200, None), (201, ""), (202, "a b"), (203, " ".join(copy)), clean[1], (204, f"{_text()} {passage}"), (205, f"{_text()} {passage}"), (206, f"{_text()} {item} {_text(9)}"), (None, _text())]
    labels = [(i, None, int(i < 60)) for i in range(0, 200, 2)]
    folder = _folder(spark, [*toxic, *clean, *odd], labels, [(1, item), (2, None)])

    rows = _after(spark, folder, 4).collect()
    kept = {r.doc_id: r for r in rows}
    assert len(rows) == len(kept) and set(kept) == {*range(60, 203), 204, 205, None}
    assert all(r.toxicity == "own" and r.n_words is None and r.shard == 3 and r._id == r.doc_id for r in rows)
    assert kept[204].text.endswith(passage) and passage not in kept[205].text and kept[205].n_chars == len(kept[205].text)
    assert all(kept[i].text == t for i, t in clean) and kept[200].text is None
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept)


@pytest.mark.parametrize("texts", [[], [(1, None)]])
def test_tables_without_texts(spark, texts):
    folder = _folder(spark, texts, [], [])
    assert _after(spark, folder, 4).count() == len(texts)
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == len(texts)
