"""Pack documents into training sequences whose sources keep their target proportions.

Every source is a queue served by deficit round-robin: with each sequence a queue earns credit for its share of
the tokens, gives that many, and carries what it could not give to the next sequence. Each task packs the
documents it has. What it cannot place in proportion, because a queue ran low, is carried on: leftovers of all
tasks are mixed and dealt to as many tasks as their tokens need. These fill all their sequences, in the proportions
of what they got, so each carries on less than one sequence; one task ends the last of them.
"""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.tables import written
from nightledger.llm.tokenizing import ChunkEncoder, read_spec, worker_encoder

LENGTH = 2048
# Tokens a queue may fall behind its share before its task stops filling sequences.
LAG = 256
# Leftover tokens that one task takes up in the next pass.
TASK_TOKENS = 1 << 25
PIECES = "doc_id long, start long, doc_tokens long, source string, ids binary"
PACKED = f"level int, part int, sequence int, offset long, {PIECES}"
FIELDS = ["level", "part", "sequence", "offset", "doc_id", "start", "doc_tokens", "source", "ids"]
TYPES = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]


class Queues:
    """Deficit round-robin over pieces of documents; ``shares`` gives each source's part of all tokens."""

    def __init__(self, shares: dict[str | None, float], width: int, length: int = LENGTH, lag: int = LAG):
        self.shares, self.width, self.length, self.lag = shares, width, length, lag
        self.pieces = {s: deque() for s in shares}
        self.waiting = dict.fromkeys(shares, 0)
        self.credit = dict.fromkeys(shares, 0.0)

    def add(self, doc_id, start, doc_tokens, source, ids) -> None:
        self.pieces[source].append((doc_id, start, doc_tokens, memoryview(ids)))  # cut without copying
        self.waiting[source] += len(ids) // self.width

    def share_what_waits(self) -> None:
        """From now on the shares are those of the waiting tokens, so all queues end together and none holds up the rest."""
        total = sum(self.waiting.values())
        self.shares, self.lag = {s: n / total for s, n in self.waiting.items() if n}, float("inf")

    def _take(self, source, tokens: int, offset: int, out: list) -> int:
        """Move ``tokens`` from the head of a queue into the sequence, cutting the last piece if need be."""
        self.waiting[source] -= tokens
        self.credit[source] -= tokens
        while tokens:
            doc_id, start, doc_tokens, ids = self.pieces[source].popleft()
            n = min(tokens, len(ids) // self.width)
            if n * self.width < len(ids):
                self.pieces[source].appendleft((doc_id, start + n, doc_tokens, ids[n * self.width:]))
            out.append((offset, doc_id, start, doc_tokens, source, bytes(ids[:n * self.width])))
            offset, tokens = offset + n, tokens - n
        return offset

    def sequence(self, last: bool = False) -> list | None:
        """The next sequence, or None if some queue is too far behind its share (``last``: if all are empty)."""
        earned = {s: self.credit[s] + share * self.length for s, share in self.shares.items()}
        if last:
            if not any(self.waiting.values()):
                return None
        elif sum(self.waiting.values()) < self.length or any(e - self.waiting[s] > self.lag for s, e in earned.items()):
            return None
        self.credit = earned
        out, offset = [], 0
        for source in self.shares:
            give = min(int(max(0.0, self.credit[source])), self.waiting[source], self.length - offset)
            offset = self._take(source, give, offset, out)
        # fractions of tokens and queues that gave less leave room: those with most credit fill it
        for source in sorted(self.shares, key=self.credit.get, reverse=True):
            if offset == self.length:
                break
            offset = self._take(source, min(self.waiting[source], self.length - offset), offset, out)
        return out


def encode_pieces(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Written table with one piece per row of ``docs``: the ids of its whole text and ``end_id``."""
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))

    def encode(batches):
        encoder = worker_encoder(spec.value)
        end = encoder.value([end_id])
        for batch in batches:
            ids = [x + end for x in encoder.encode(batch["text"])]
            counts = pa.array([len(x) // len(end) for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array([0] * len(ids), pa.int64()), counts, batch["source"],
                 pa.array(ids, pa.binary())], names=["doc_id", "start", "doc_tokens", "source", "ids"])

    rows = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    return written(rows.mapInArrow(encode, PIECES), "packing-ids")


def id_width(tokenizer_path: str) -> int:
    return ChunkEncoder(read_spec(tokenizer_path)).dtype.itemsize


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = LENGTH,
                   shares: dict[str | None, float] | None = None) -> DataFrame:
    """Place every token of ``docs`` in exactly one sequence of at most ``length`` tokens.

    One row per piece: sequence_id, offset in the sequence, source, doc_id, start (its document's tokens before
    it), doc_tokens and ids (bytes; two per id if the vocabulary allows it, else four). ``shares`` are the target
    proportions, one per source, by default the sources' shares of all tokens; every task holds them, as it
    holds one queue per source. Rows that repeat, or have no doc_id or source, are packed like any other; a null
    or empty text is its end token; an empty table gives an empty result.
    """
    width = id_width(tokenizer_path)
    pieces = encode_pieces(docs, tokenizer_path, end_id)
    sizes = {r["source"]: r["tokens"] for r in pieces.groupBy("source").agg(F.sum("doc_tokens").alias("tokens")).collect()}
    total = sum(sizes.values())
    given = {s: n / total for s, n in sizes.items()} if shares is None else {s: shares.get(s, 0.0) for s in sizes}
    given = dict(sorted(given.items(), key=lambda x: (x[0] is None, x[0] or "")))

    def packer(level: int, last: bool):
        def pack(batches):
            queues, part, made, rows = Queues(given, width, length), TaskContext.get().partitionId(), 0, []

            def batch_of(found):
                return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), TYPES)], names=FIELDS)

            def sequences(end):
                nonlocal made, rows
                while (one := queues.sequence(end)) is not None:
                    rows += [(level, part, made, *piece) for piece in one]
                    made += 1
                    if len(rows) > 50_000:
                        yield batch_of(rows)
                        rows = []

            for batch in batches:
                for piece in zip(*(batch[c].to_pylist() for c in ("doc_id", "start", "doc_tokens", "source", "ids"))):
                    queues.add(*piece)
                if not level:
                    yield from sequences(False)
            if level:
                queues.share_what_waits()
                yield from sequences(False)
            if last:
                yield from sequences(True)
            for source, left in queues.pieces.items():
                rows += [(level, part, None, None, doc_id, start, n, source, bytes(ids)) for doc_id, start, n, ids in left]
            if rows:
                yield batch_of(rows)
        return pack

    done, level, tasks = [], 0, pieces.rdd.getNumPartitions()
    while True:
        packed = written(pieces.mapInArrow(packer(level, tasks <= 1), PACKED), "packed")
        done.append(packed.where("sequence is not null"))
        if tasks <= 1:
            break
        pieces = packed.where("sequence is null").select("doc_id", "start", "doc_tokens", "source", "ids")
        left = pieces.agg(F.sum(F.length("ids"))).first()[0] or 0
        level, tasks = level + 1, -(-left // (width * TASK_TOKENS))
        mixed = F.xxhash64("doc_id", "start", "source", "ids")
        pieces = pieces.repartition(tasks, mixed) if tasks > 1 else pieces.repartition(1)
        pieces = pieces.sortWithinPartitions(mixed, "doc_id", "ids")
    every = done[0]
    for more in done[1:]:
        every = every.unionAll(more)
    number = F.shiftleft(F.col("level").cast("long"), 58) + F.shiftleft(F.col("part").cast("long"), 32) + F.col("sequence")
    return every.select(number.alias("sequence_id"), "offset", "source", "doc_id", "start", "doc_tokens", "ids")


def piece_digests(pieces: DataFrame, width: int) -> DataFrame:
    """The pieces without their ids: length and unsigned crc32 of the ids as little-endian 32-bit integers."""
    kind = np.dtype(f"<u{width}")

    def digest(batches):
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), kind).astype("<u4") for x in batch["ids"]]
            more = [pa.array([len(x) for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64())]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + more, names=batch.schema.names[:-1] + ["length", "ids_crc32"])

    return pieces.mapInArrow(digest, "sequence_id long, offset long, source string, doc_id long, start long, "
                                     "doc_tokens long, length long, ids_crc32 long")
