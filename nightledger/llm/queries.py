"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm import (embedding_duplicates, exact_duplicates, mixing, near_duplicates, packing, phrases, quality, sharding, token_counts,
                             token_files, whitening)
from nightledger.llm.tables import read_source
from nightledger.session import new_work_dir

SHARDS = 40
BYTE_TOKENIZER, BYTE_END = "byte_bpe_50k.json", 1
WORD_TOKENIZER, WORD_END = "word_bpe_49k.json", 2
KEEP_FROM = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents to shards of near-equal bytes through a stored slot map."""
    records = sharding.measured_records(read_source(spark, source_dir, "documents"))
    path = new_work_dir(spark, "slot-map")
    sharding.store_map(sharding.deal_slots(sharding.slot_bytes(records), SHARDS), path, version=1)
    placed = sharding.assign_shards(records, sharding.read_map(spark, path, version=1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def store_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files and read every document's place, length and checksum back from them."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_source(spark, source_dir, "documents"), path, tokenizer_file(WORD_TOKENIZER), WORD_END)
    return token_files.read_documents(spark, path, token_files.ids_checksum, "ids_crc32 long")


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality with a model that has seen four fifths of the labels at most."""
    docs, labels = (read_source(spark, source_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.fit_quality(docs, labels.where(~held_out))
    scores = quality.score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into training sequences and describe every piece."""
    tokenizer = tokenizer_file(BYTE_TOKENIZER)
    pieces = packing.pack_documents(read_source(spark, source_dir, "documents"), tokenizer, BYTE_END)
    return packing.piece_digests(pieces, packing.id_width(tokenizer)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source")


def group_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign every document to its group of near-identical documents."""
    return near_duplicates.group_near_duplicates(read_source(spark, source_dir, "documents"))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mix_sources(read_source(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def count_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count every document's tokens."""
    return token_counts.count_tokens(read_source(spark, source_dir, "documents"), tokenizer_file(BYTE_TOKENIZER)).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit")


def find_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find documents whose texts are equal but for the case of A to Z, and the one of each group that stays."""
    return exact_duplicates.find_duplicates(read_source(spark, source_dir, "documents"))


def link_near_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link all embeddings that nearly point the same way, and name each one's group."""
    return embedding_duplicates.link_near_vectors(read_source(spark, source_dir, "embeddings"))


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place all embeddings along their leading, uncorrelated directions."""
    return whitening.whiten(read_source(spark, source_dir, "embeddings"))


def find_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together."""
    return phrases.collocations(read_source(spark, source_dir, "documents"))
