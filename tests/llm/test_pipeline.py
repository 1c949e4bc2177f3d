"""The corpus pipeline on odd and empty tables; all texts are made up for the tests."""

import random

import corpus_pipeline
from quarry.llm import near_duplicates, personal_data


def test_columns_with_clashing_names_stay(spark):
    rows = [(1, "mail a@example.com now", "x", 2, 3, 4), (2, "mail a@example.com now", "y", 5, 6, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _parts string, _masks int, _row int, _p int")
    masked = personal_data.mask_personal_data(docs).orderBy("doc_id").collect()
    assert [tuple(row) for row in masked] == [(i, "mail <EMAIL> now", *rest) for i, _, *rest in rows]
    assert [tuple(row) for row in near_duplicates.one_of_each(docs).collect()] == rows[:1]


def _documents(rng):
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(60)]
    benchmark = " ".join(rng.choices(words, k=30))
    texts[1] = texts[0]
    texts[2] += " " + benchmark
    texts[3] += " write to someone@example.com"
    return [*texts, None, "", "too short"], benchmark


def test_every_stage_takes_effect(spark, tmp_path):
    texts, benchmark = _documents(random.Random(8))
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", benchmark)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in placed} == set(range(60)) - {1, 2}
    assert corpus_pipeline.mask_personal_data(spark, docs.where("doc_id = 3"), str(tmp_path)).first().text.endswith("write to <EMAIL>")


def test_empty_tables(spark, tmp_path):
    for name, schema in {"documents": "doc_id long, text string, lang string, source string, n_chars long", "benchmark": "item_id string, text string", "labels": "doc_id long, quality int, toxic int"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
