"""The operators applied to the tables of a data folder, with the settings used in production.

Each query takes ``(spark, data_dir)`` and covers every row of its table.
Tokenizer files come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.decontamination import find_leaks
from adtally.llm.html_text import extract_text
from adtally.llm.language import detect_languages, learn_languages
from adtally.llm.mixing import mix_sources
from adtally.llm.near_vectors import near_vectors
from adtally.llm.numbering import number_rows
from adtally.llm.quality import grade_documents, train_grades
from adtally.llm.repeated_lines import drop_repeated_lines
from adtally.llm.sharding import assign_shards
from adtally.llm.shingle_join import similar_documents
from adtally.llm.token_files import read_token_files, write_token_files
from adtally.llm.token_prefixes import token_counts
from adtally.storage import run_dir

#: Blocks per round of the sources that get more than one.
SOURCE_WEIGHTS = {"src0": 4, "src1": 3, "src2": 2, "src3": 2}
#: Probability of the best grade from which a document is kept.
LEAST_QUALITY = 0.5
SHARDS = 40
#: Tokens that a training sequence holds.
TOKEN_LIMIT = 1024
#: The id that ends a document in token files.
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_grades(labels: DataFrame) -> DataFrame:
    """``doc_id, grade``: 0 for toxic documents, 1 for other bad ones, 2 for good ones."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every document in a mix of all sources by target weight."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, SOURCE_WEIGHTS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 40, its slot there, and its shard if there were one more."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    docs = assign_shards(docs, F.col("doc_id"), [1] * SHARDS)
    docs = assign_shards(docs, F.col("doc_id"), [1] * (SHARDS + 1), "grown_shard")
    return (number_rows(docs, "shard", F.col("doc_id"), "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, the probability of the best one, and whether to keep it."""
    docs = _table(spark, data_dir, "documents")
    model = train_grades(docs, document_grades(_table(spark, data_dir, "labels")), 2)
    return grade_documents(docs, model).withColumn("keep", F.col("top_probability") >= LEAST_QUALITY)


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 percent or more."""
    return similar_documents(_table(spark, data_dir, "documents"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and lists what they hold."""
    folder = run_dir(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), END_ID)
    return read_token_files(spark, folder)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return near_vectors(_table(spark, data_dir, "embeddings"), 0.9)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    return token_counts(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), TOKEN_LIMIT)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return detect_languages(docs, learn_languages(docs.where(~held_out)), held_out)


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that earlier documents hold."""
    return (drop_repeated_lines(_table(spark, data_dir, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
