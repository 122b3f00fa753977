"""Count the tokens of every document without moving a single word between tasks.

Two tiers of lengths serve each task: a compact table of frequent chunks, broadcast once, and the worker's own
memory of the chunks it met before. Only chunks in neither are encoded.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.tokenizing import ChunkCounter, ChunkEncoder, read_spec


def frequent_lengths(spec: str) -> dict[str, int]:
    """Lengths of the chunks that are entries of the vocabulary, the most frequent ones of the language.

    Its size is bounded by the vocabulary, whatever the corpus. Each length is the library's own count.
    """
    encoder = ChunkEncoder(spec)
    ids = json.loads(spec)["model"]["vocab"].values()
    words = {encoder.tokenizer.decode([i], skip_special_tokens=False) for i in ids}
    words = [w for w in words if w and w not in encoder.whole]
    _, bounds = encoder.chunks(pa.array(words, pa.large_string()))
    chunks = [w for w, n in zip(words, np.diff(bounds)) if n == 1]
    coded = encoder.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
    return {chunk: len(c.ids) for chunk, c in zip(chunks, coded)}


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    Counts are those of the ``tokenizers`` library for the whole text, without added begin or end tokens and
    without truncation. A null text counts as empty: no bytes, no tokens. Repeated rows are counted one by one.
    """
    spec = read_spec(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast((spec, frequent_lengths(spec)))

    def count(batches):
        counter = ChunkCounter(*shared.value)
        for batch in batches:
            counts = counter.encode(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
