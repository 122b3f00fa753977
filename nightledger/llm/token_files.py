"""Token files: frequency-ranked ids in a byte-aligned variable-length coding.

A file set is a table of blocks in ascending doc_id order. Ids are replaced by their frequency rank, so common
tokens take one byte. A block keeps its control bytes (two bits per token: how many bytes follow) apart from its
data bytes; both are decoded by table lookup, without a loop over tokens. The ranks are a small table beside it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.llm.tables import written
from nightledger.llm.tokenizing import read_spec, worker_encoder

BLOCK_TOKENS = 1 << 20
BLOCKS = ("part int, part_start long, n_tokens long, doc_ids array<bigint>, lengths array<bigint>, "
          "control binary, data binary")
# For each control byte and each of its four tokens: which of the token's four bytes are stored.
STORED = (np.arange(4) <= ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3)[:, :, None])


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    extra = np.concatenate([extra, np.zeros(-len(extra) % 4, np.uint8)]).reshape(-1, 4)
    control = (extra << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    stored = STORED[control].reshape(-1, 4)[:len(ranks)]
    return control.tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[stored].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    stored = STORED[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[stored] = np.frombuffer(data, np.uint8)
    return out.reshape(-1).view("<u4")


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Written table of doc_id, n_tokens and the ids of each whole text (null: empty) with ``end_id`` appended."""
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))

    def encode(batches):
        encoder = worker_encoder(spec.value)
        end = encoder.value([end_id])
        for batch in batches:
            ids = [x + end for x in encoder.encode(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array([len(x) // encoder.dtype.itemsize for x in ids], pa.int64()),
                 pa.array([zlib.crc32(x) for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "n_tokens", "check", "ids"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return written(rows.mapInArrow(encode, "doc_id long, n_tokens long, check long, ids binary"), "token-ids")


def id_dtype(ids_bytes: int, count: int) -> np.dtype:
    return np.dtype("<u2" if ids_bytes == 2 * count else "<u4")


def frequency_ranks(encoded: DataFrame) -> DataFrame:
    """Every id of the corpus with its count and rank, the most frequent first; at most one row per vocabulary entry."""

    def count(batches):
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for n, ids in zip(batch["n_tokens"].to_pylist(), batch["ids"]):
                found = np.bincount(np.frombuffer(ids.as_buffer(), id_dtype(len(ids.as_buffer()), n)), minlength=len(totals))
                found[:len(totals)] += totals
                totals = found
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["id", "uses"])

    per_task = encoded.select("n_tokens", "ids").mapInArrow(count, "id long, uses long")
    by_use = Window.partitionBy(F.lit(0)).orderBy(F.desc("uses"), "id")
    return per_task.groupBy("id").agg(F.sum("uses").alias("uses")).withColumn("rank", F.row_number().over(by_use) - 1)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``docs`` and write them to the new folder ``path`` as ``blocks`` and ``ranks``.

    Documents are in ascending doc_id order, null ids first; rows with the same id follow one another. An empty
    text is stored as its end token alone; an empty table gives files without blocks.
    """
    encoded = encode_documents(docs, tokenizer_path, end_id)
    spark = docs.sparkSession
    frequency_ranks(encoded).coalesce(1).write.parquet(f"{path}/ranks")
    ids = read_ranks(spark, path)
    rank_of = np.zeros(int(ids.max(initial=-1)) + 1, np.uint32)
    rank_of[ids] = np.arange(len(ids), dtype=np.uint32)
    shared = spark.sparkContext.broadcast(rank_of)

    def write(batches):
        part, written_before = TaskContext.get().partitionId(), 0
        doc_ids, lengths, ranks, held = [], [], [], 0

        def flush():
            control, data = pack_ranks(np.concatenate(ranks))
            return pa.RecordBatch.from_pylist([{
                "part": part, "part_start": written_before, "n_tokens": held, "doc_ids": doc_ids, "lengths": lengths,
                "control": control, "data": data}], schema=arrow_blocks)

        for batch in batches:
            for doc_id, n, ids in zip(batch["doc_id"].to_pylist(), batch["n_tokens"].to_pylist(), batch["ids"]):
                buffer = ids.as_buffer()
                doc_ids.append(doc_id)
                lengths.append(n)
                ranks.append(shared.value[np.frombuffer(buffer, id_dtype(len(buffer), n))])
                held += n
                if held >= BLOCK_TOKENS:
                    yield flush()
                    written_before += held
                    doc_ids, lengths, ranks, held = [], [], [], 0
        if ranks:
            yield flush()

    arrow_blocks = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
                              ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                              ("control", pa.binary()), ("data", pa.binary())])
    ordered = encoded.repartitionByRange("doc_id", "check").sortWithinPartitions("doc_id", "check")
    ordered.select("doc_id", "n_tokens", "ids").mapInArrow(write, BLOCKS).write.parquet(f"{path}/blocks")


def read_ranks(spark: SparkSession, path: str) -> np.ndarray:
    """The id of each rank; never longer than the vocabulary."""
    rows = spark.read.schema("id long, rank int").parquet(f"{path}/ranks").toPandas().sort_values("rank")
    return rows["id"].to_numpy()


def read_documents(spark: SparkSession, path: str, per_document, schema: str) -> DataFrame:
    """Decode token files: ``per_document(ids)`` gives the further columns of ``schema`` for one document.

    Every row has doc_id, start (ids of all documents before it) and n_tokens first.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).select(
        "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    # one row per task that wrote, so the broadcast is bounded by the number of partitions
    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("part_start"))
    shared = spark.sparkContext.broadcast(read_ranks(spark, path).astype("<u4"))

    def read(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                ids = shared.value[unpack_ranks(row["control"].as_py(), row["data"].as_py(), row["n_tokens"].as_py())]
                lengths = np.array(row["lengths"].as_py(), np.int64)
                ends = np.cumsum(lengths)
                more = [per_document(ids[e - n:e]) for e, n in zip(ends, lengths)]
                columns = [row["doc_ids"].values, pa.array(row["start"].as_py() + ends - lengths), pa.array(lengths)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(c) for c in zip(*more)], names=names)

    full = f"doc_id long, start long, n_tokens long, {schema}"
    names = [c.split()[0] for c in full.split(", ")]
    return placed.select("start", "n_tokens", "doc_ids", "lengths", "control", "data").mapInArrow(read, full)


def ids_checksum(ids: np.ndarray) -> tuple[int]:
    """Unsigned crc32 of the ids as little-endian 32-bit integers."""
    return (zlib.crc32(ids.astype("<u4").tobytes()),)
