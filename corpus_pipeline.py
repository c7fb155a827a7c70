"""Turns raw documents into token files for training, in five stages.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` are the rows that
the stage before it kept, written as Parquet and read again. ``data_dir`` holds
the tables ``documents``, ``labels`` and ``benchmark``.

``docs`` needs ``doc_id`` (long), ``text`` and ``source``; all its columns,
whatever their names, pass through every stage but the last unchanged. A row
without a text or with an empty one stays, as nothing speaks against it; so does
a row without a doc_id, except in the quality stage if its text is bad. Texts
of any length are read whole. Rows that repeat a doc_id stay or go together. An
empty table passes through as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.decontamination import find_leaks
from adtally.llm.mixing import mix_sources
from adtally.llm.quality import keep_grade, train_grades
from adtally.llm.queries import END_ID, LEAST_QUALITY, SOURCE_WEIGHTS, document_grades, tokenizer_file
from adtally.llm.shingle_join import similar_documents
from adtally.llm.token_files import read_token_files, write_token_files
from adtally.storage import run_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that are toxic or badly written, by a model trained on the graded ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return keep_grade(docs, train_grades(docs, document_grades(labels), 2), LEAST_QUALITY)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is not in ``dropped``."""
    dropped = dropped.select(F.col("doc_id").alias("__dropped")).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col("__dropped"), "left_anti")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near duplicates."""
    return _without(docs, similar_documents(docs).where("component_id <> doc_id"))


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that hold items of the evaluation benchmark."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts the documents in an order that mixes their sources by weight; the files keep that order.

    Rows without a source count as one source of their own; ties in the order do not occur.
    """
    names = "__position", "__stretch_of_mix"
    return mix_sources(docs, SOURCE_WEIGHTS, names=names).orderBy(names[0]).drop(*names)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes token files in the order of the rows in ``docs``'s files, and lists what they hold.

    A text that is null or empty leaves only its end id.
    """
    folder = run_dir(spark, "corpus-tokens")
    name = F.col("_metadata.file_name")
    write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"), END_ID,
                      order=[F.length(name), name, F.col("_metadata.row_index")])
    return read_token_files(spark, folder)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_documents),
    ("token files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; the result lists the stored documents."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
