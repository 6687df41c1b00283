"""Prepare a corpus for training: from raw documents to packed sequences of token ids.

Each stage takes the session, the documents that its predecessor kept, and the folder of landed tables.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.config import prepare_session
from trendlens.llm import languages, leaks, near_copies, packing, passages
from trendlens.llm.texts import saved
from trendlens.sources.tables import read_table


def prepare(spark: SparkSession) -> None:
    """Settings of all stages.  Python workers get texts in batches of at most 4 MB, since each worker holds some at once."""
    prepare_session(spark).conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those in no language that the documents' own ``lang`` values teach."""
    prepare(spark)
    return languages.in_known_language(docs, languages.learn(docs, F.lit(True)))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near copies, and one of rows that share an id.

    Documents without an id cannot be told apart and stay.
    """
    prepare(spark)
    kept = near_copies.near_copies(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages of at least 50 words that an earlier document holds too."""
    prepare(spark)
    return passages.without_passages(docs, saved(passages.repeated_passages(docs), "repeated_passages"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    prepare(spark)
    leaked = leaks.find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    prepare(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_of_near_copies),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
