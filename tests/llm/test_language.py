"""Language profiles: accuracy on texts that were not learned from, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from adtally.llm.language import detect_languages, learn_languages


def test_unseen_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    learned = learn_languages(docs.where(~unseen))
    got = detect_languages(docs, learned, unseen).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, total = got.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert total > 100 and right > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"),
                                  (4, "12 !?", "en"), (5, "", None), (6, "the dog", None), (7, "Ж 日本", None)],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in detect_languages(docs, learn_languages(docs)).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[7].lang_pred in ("en", "de")
    none = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in detect_languages(docs, none).collect()} == {"und"}
