"""From raw documents to packed training sequences.

Each stage reads the table that the stage before it wrote. All but the last return documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm import exact_duplicates, mixing, near_duplicates, packing, quality, queries
from nightledger.llm.tables import numbered_rows, read_source, settled, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_source(spark, sf_dir, "labels")), queries.KEEP_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest doc_id."""
    return _without_copies(docs, exact_duplicates.find_duplicates, "keep_id", lambda doc_id, row: F.max(F.struct(doc_id, row)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-identical documents, keep the one with the smallest doc_id."""
    return _without_copies(docs, near_duplicates.group_near_duplicates, "group_id",
                           lambda doc_id, row: F.min(F.struct(doc_id.isNull(), doc_id, row)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut the sources to their target weights; a document may appear up to three times."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences, one row per piece with its ids."""
    return packing.pack_documents(docs, queries.tokenizer_file(queries.BYTE_TOKENIZER), queries.BYTE_END)


def _without_copies(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], group: str,
                    best: Callable[[Column, Column], Column]) -> DataFrame:
    """Keep one row of each group that ``judge`` finds, also where a doc_id is missing or repeats.

    Rows are judged by a number of their own; ``best`` aggregates a group's doc_ids and row numbers to the row that stays.
    """
    rows, number = numbered_rows(docs)

    def dropped() -> DataFrame:
        judged = judge(rows.select(F.col(number).alias("doc_id"), "text"))
        members = judged.where("group_size > 1").select(F.col("doc_id").alias("member"), F.col(group).alias("group"))
        named = members.join(rows.select(F.col(number).alias("member"), "doc_id"), "member")
        kept = named.groupBy("group").agg(best(F.col("doc_id"), F.col("member"))["member"].alias("member"))
        return members.join(kept, "member", "left_anti").select(F.col("member").alias(number))

    return rows.join(settled(docs.sparkSession, "dropped-rows", dropped), number, "left_anti").drop(number)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mix sources", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the last stage's table."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
