"""Exact duplicates through an extendible-hash index kept in shared files.

The index has a directory and buckets. The directory maps the low bits of a text's hash to a bucket; it doubles
until no bucket holds more entries than its capacity, and buckets that fit at fewer bits are shared by several
directory cells. An owner task writes a range of buckets. Each entry stands for one distinct text; entries whose
hashes collide are chained within their bucket and told apart by the bytes of their texts.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.llm.tables import scratch_dir, written

CAPACITY = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENTRIES = "bucket int, text_hash long, chain int, text_sha256 string, keep_id long, group_size long"


def normalised(text: Column) -> Column:
    """The text as compared: A to Z in lower case, all else unchanged; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def split_directory(counts: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The bucket of every directory cell, given the entries in each cell; the number of cells is a power of two.

    The directory starts with one cell and doubles. At each doubling a bucket over its capacity splits in two,
    by the next bit of the hash; one that fits stays whole and keeps serving all its cells.
    """
    cells, depth = np.arange(len(counts)), 0
    bucket = np.zeros(len(counts), np.int64)
    while 1 << depth < len(counts):
        full = np.bincount(bucket, counts, minlength=len(counts)) > capacity
        if not full.any():
            break
        bucket = np.where(full[bucket], bucket | (cells & (1 << depth)), bucket)
        depth += 1
    return np.unique(bucket, return_inverse=True)[1]


def build_index(docs: DataFrame, path: str, capacity: int = CAPACITY) -> None:
    """Write the index of all texts of ``docs`` to the new folder ``path``.

    Equal texts are gathered before anything moves: each task sends a distinct text once, however many copies it
    has, and the texts themselves, not only their hashes, decide what is equal.
    """
    text = normalised(F.col("text"))
    entries = written(docs.select("doc_id", text.alias("text")).groupBy("text").agg(
        F.max("doc_id").cast("long").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).select(
        F.xxhash64("text").alias("text_hash"), F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "index-entries")
    # four cells for each bucket that an even spread would need, so the directory stays small
    bits = max(0, math.ceil(math.log2(max(1, entries.count()) / capacity)) + 2)
    cell = F.col("text_hash").bitwiseAND(F.lit((1 << bits) - 1)).cast("int")
    counts = np.zeros(1 << bits, np.int64)
    for row in entries.groupBy(cell.alias("cell")).count().toLocalIterator():
        counts[row["cell"]] = row["count"]
    spark = docs.sparkSession
    buckets = split_directory(counts, capacity)
    directory = spark.createDataFrame(list(enumerate(buckets.tolist())), "cell int, bucket int")
    directory.coalesce(1).write.parquet(f"{path}/directory")
    directory = spark.read.schema("cell int, bucket int").parquet(f"{path}/directory")
    chain = F.row_number().over(Window.partitionBy("bucket", "text_hash").orderBy("text_sha256")) - 1
    owned = entries.withColumn("cell", cell).join(F.broadcast(directory), "cell").withColumn("chain", chain)
    (owned.select("bucket", "text_hash", "chain", "text_sha256", "keep_id", "group_size")
     .repartitionByRange("bucket", "text_hash").sortWithinPartitions("bucket", "text_hash", "chain")
     .write.parquet(f"{path}/buckets"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENTRIES).parquet(f"{path}/buckets")


def find_duplicates(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they are identical after lower-casing A to Z; of equal texts the row with the largest
    doc_id stays. Null texts equal empty ones. A row without a doc_id stays only if no equal text has one. Rows
    with the same doc_id and text stay together. An empty table gives an empty result.
    """
    path = path or scratch_dir(docs.sparkSession, "text-index")
    build_index(docs, path, capacity)
    text = normalised(F.col("text"))
    probes = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.sha2(text, 256).alias("text_sha256"))
    found = probes.join(read_index(docs.sparkSession, path), ["text_hash", "text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")
