"""Phrases whose words occur together more than apart.

Texts are cut by prefix-free parsing: a chunk begins at every word that a rule on the word itself selects, and runs
a little into the next chunk, so a repeated passage falls into the same chunks wherever it stands. Each distinct
chunk is kept once, with its number of occurrences. Phrases are counted inside the distinct chunks, weighted by that
number; a phrase belongs to the chunk in which its first word lies, so none counts twice where chunks overlap.

Phrases are counted by rising length. One can only be frequent if both its shorter parts are; those are known to
the tasks through a bit table of fixed size. A wrong bit lets a rare phrase be counted, never a frequent one be missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.shingles import mixed, text_groups
from nightledger.llm.tables import written

LONGEST = 4
LEAST = 30
TOP = 2000
# A longer phrase replaces its part if it has at least this percentage of the part's occurrences.
COVERED = 80
SCORE_SCALE = 2_000_000
# One word in this many begins a chunk.
CHUNK_WORDS = 16
FILTER_BITS = 27
BATCH_BYTES = 8 << 20

BLANK, TAIL, BREAK = 0x20, 0x09, 0x0A
_SEPARATES = np.zeros(256, bool)
_SEPARATES[list(b" \t.,;:!?\n\v\f\r")] = True
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\v\f\r")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
U64 = np.uint64
STEP = U64(0xD6E8FEB86659FD93)


def _closed_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by a line break, and the end of each text."""
    nothing, line_break = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
    texts = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(nothing), nothing, line_break)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], (ends - ends[0])[1:]


def _slices(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of many slices, one after the other, and where each starts."""
    sizes = ends - begins
    at = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.repeat(begins - at[:-1], sizes) + np.arange(at[-1])], at


def _strings(data: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))


def parse_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The overlapping chunks of all texts, and the number of the text that each comes from.

    Words are in lower case (A to Z). A blank joins words of one piece, a line break separates pieces, and a tab
    stands before the words that a chunk shares with the next one.
    """
    data, ends = _closed_bytes(texts)
    data = _LOWER[data]
    word = ~_SEPARATES[data]
    edge = np.diff(word.view(np.int8), prepend=np.int8(0))
    starts, stops = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return pa.array([], pa.string()), np.zeros(0, np.int64)
    pieces = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)
    broken = pieces[np.concatenate([starts[1:], [len(data) - 1]])] > pieces[stops - 1]
    broken[-1] = True
    word[stops] = True
    stream = data[word]
    place = np.concatenate([[0], np.cumsum(stops - starts + 1)])
    stream[place[1:] - 1] = np.where(broken, BREAK, BLANK)
    owner = np.searchsorted(ends, starts, side="right")
    look = sum(data[at].astype(np.uint32) * np.uint32(odd) for at, odd in (
        (starts, 0x9E3779B1), (stops - 1, 0x85EBCA77), ((starts + stops) // 2, 0xC2B2AE3D))) + (stops - starts).astype(np.uint32) * np.uint32(0x27D4EB2F)
    chosen = ((look ^ look >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(12)) % CHUNK_WORDS == 0
    chosen[0] = True
    chosen[1:] |= owner[1:] != owner[:-1]
    first = np.flatnonzero(chosen)
    last = np.append(first[1:], len(starts))
    shared = last.copy()
    for _ in range(LONGEST - 1):
        shared += ~broken[shared - 1]
    chunks, at = _slices(stream, place[first], place[shared] - 1)
    overlaps = shared > last
    chunks[(at[:-1] + place[last] - 1 - place[first])[overlaps]] = TAIL
    return _strings(chunks, at), owner[first]


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """Written table of the distinct chunks per lang: lang, chunk and how often it occurs."""
    def parse(batches):
        for batch in batches:
            for begin, texts in text_groups(batch["text"]):
                chunks, owner = parse_chunks(texts)
                yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(begin + owner)), chunks], names=["lang", "chunk"])

    source = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = source.mapInArrow(parse, "lang string, chunk string")
    return written(chunks.groupBy("lang", "chunk").agg(F.count(F.lit(1)).alias("times")), "phrase-chunks")


def lang_codes(langs: pa.Array) -> np.ndarray:
    found = langs.dictionary_encode()
    codes = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in found.dictionary.to_pylist()]
    return np.array(codes, U64)[found.indices.to_numpy(zero_copy_only=False)] if codes else np.zeros(0, U64)


class Words:
    """The words of many chunks (or phrases), with two independent hashes each."""

    def __init__(self, chunks: pa.Array, langs: np.ndarray):
        data, ends = _closed_bytes(chunks)
        gap = (data == BLANK) | (data == BREAK) | (data == TAIL)
        edge = np.diff((~gap).view(np.int8), prepend=np.int8(0))
        self.starts, self.stops = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        after = data[self.stops]
        self.broken = after == BREAK
        self.chunk = np.searchsorted(ends, self.starts, side="right")
        change = np.zeros(len(self.starts) + 1, np.int8)
        tails = np.flatnonzero(after == TAIL)
        change[tails + 1] += 1
        change[np.searchsorted(self.chunk, self.chunk[tails], side="right")] -= 1
        self.own = np.cumsum(change[:-1]) == 0
        self.data = np.where(data == TAIL, np.uint8(BLANK), data)
        self.langs = langs[self.chunk]
        self.hashes = [self._hash(U64(salt)) for salt in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]

    def _hash(self, salt: U64) -> np.ndarray:
        """Read each word eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        lanes = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        sizes = self.stops - self.starts
        out, on, at = sizes.astype(U64) * salt, np.arange(len(sizes)), 0
        while len(on):
            left = np.minimum(sizes[on] - at, 8).astype(U64)
            value = lanes[self.starts[on] + at] & (~U64(0) >> (U64(64) - left * U64(8)))
            out[on] = mixed((out[on] ^ value) * STEP + salt)
            at += 8
            on = on[sizes[on] > at]
        return out

    def codes(self, length: int, which: int = 0) -> np.ndarray:
        """A hash for the phrase of ``length`` words that begins at each word, and for its lang."""
        hashes, out = self.hashes[which], self.langs.copy()
        for k in range(length):
            out[:len(out) - k] = mixed(out[:len(out) - k] * STEP + hashes[k:])
        return out

    def whole(self, length: int) -> np.ndarray:
        """Whether a phrase of ``length`` words begins at each word without leaving its piece."""
        out = np.ones(len(self.starts), bool)
        for k in range(length - 1):
            out[:len(out) - k] &= ~self.broken[k:]
        out[len(out) - length + 1:] = False
        return out


def _distinct(codes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places of the distinct (code, other) pairs, and each row's number among them."""
    _, first, number = np.unique(codes, return_index=True, return_inverse=True)
    if (others[first][number] == others).all():
        return first, number
    _, first, number = np.unique(np.stack([codes, others]), axis=1, return_index=True, return_inverse=True)
    return first, number.ravel()


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to about ``BATCH_BYTES``, so that equal phrases meet before they leave the task."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BATCH_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _flat(column: pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def count_phrases(chunks: DataFrame, length: int, least: int, shorter: DataFrame | None) -> DataFrame:
    """Written table (lang, phrase, times) of the phrases of ``length`` words with at least ``least`` occurrences.

    ``shorter`` holds the frequent phrases with one word less. For single words an empty phrase is added, whose
    occurrences are those of all words.
    """
    sent = None if shorter is None else chunks.sparkSession.sparkContext.broadcast(frequent_bits(shorter, length - 1))

    def count(batches):
        for table in _gathered(batches):
            langs = _flat(table["lang"])
            words = Words(_flat(table["chunk"]), lang_codes(langs))
            if not len(words.starts):
                continue
            weights = table["times"].to_numpy()[words.chunk]
            begins = words.own & words.whole(length)
            if sent is not None:
                codes, bits = words.codes(length - 1), sent.value
                places = (codes >> U64(64 - FILTER_BITS)).astype(np.int64)
                known = (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
                begins &= known
                begins[:-1] &= known[1:]
            at = np.flatnonzero(begins)
            first, number = _distinct(words.codes(length)[at], words.codes(length, 1)[at])
            totals = np.zeros(len(first), np.int64)
            np.add.at(totals, number, weights[at])
            data, bounds = _slices(words.data, words.starts[at[first]], words.stops[at[first] + length - 1])
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(words.chunk[at[first]])), _strings(data, bounds), pa.array(totals)],
                                             names=["lang", "phrase", "times"])
            if length == 1:
                found = langs.dictionary_encode()
                every = np.zeros(len(found.dictionary), np.int64)
                np.add.at(every, found.indices.to_numpy()[words.chunk[at]], weights[at])
                yield pa.RecordBatch.from_arrays([found.dictionary, pa.array([""] * len(every)), pa.array(every)], names=["lang", "phrase", "times"])

    found = chunks.mapInArrow(count, "lang string, phrase string, times long").groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
    return written(found.where((F.col("times") >= least) | (F.col("phrase") == "")), "frequent-phrases")


def frequent_bits(phrases: DataFrame, length: int) -> np.ndarray:
    """A table of 2 ** FILTER_BITS bits, set for the codes of ``phrases``. Its size doesn't depend on their number."""
    def places(batches):
        for batch in batches:
            words = Words(batch["phrase"], lang_codes(batch["lang"]))
            begins = np.flatnonzero(np.diff(words.chunk, prepend=-1))
            codes = words.codes(length)[begins]
            yield pa.RecordBatch.from_arrays([pa.array((codes >> U64(64 - FILTER_BITS)).astype(np.int64) + 1)], names=["place"])

    rows = phrases.where("phrase != ''").select("lang", "phrase").mapInArrow(places, "place long").groupBy(
        F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    out = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in rows.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        out[(row["bucket"] - 1) * len(bits):row["bucket"] * len(bits)] = bits
    return out


def _part(words: Column, begin: int, size: int) -> Column:
    return F.array_join(F.slice(words, begin, size), " ")


def score_phrases(frequent: DataFrame, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """Rank the frequent phrases of two words and more per lang; see ``collocations``."""
    words = F.split("phrase", " ")
    sized = frequent.where("phrase != ''").withColumn("size", F.size(words))
    phrases = sized.where("size > 1")
    of_size = lambda make: reduce(lambda other, n: F.when(F.col("size") == n, make(n)).otherwise(other), range(3, longest + 1), make(2))
    cuts = of_size(lambda n: F.array(*[F.struct(F.lit(k).alias("k"), F.lit(side).alias("side"), part.alias("part")) for k in range(1, n)
                                       for side, part in (("l", _part(words, 1, k)), ("r", _part(words, k + 1, n - k)))]))
    exploded = phrases.select("lang", "phrase", F.col("times").alias("a"), F.inline(cuts))
    met = exploded.join(frequent.select("lang", F.col("phrase").alias("part"), F.col("times").alias("held")), ["lang", "part"])
    cut = met.groupBy("lang", "phrase", "a", "k").agg(*[F.max(F.when(F.col("side") == s, F.col("held"))).alias(s) for s in "lr"])
    # decimals, since the product may need more than 64 bits
    score = F.expr(f"(cast({SCORE_SCALE} as decimal(10,0)) * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    lowest = cut.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = reduce(lambda other, n: F.when(F.col("size") == n, F.array(*[
        _part(words, i, m) for m in range(2, n) for i in range(1, n - m + 2)])).otherwise(other), range(3, longest + 1), F.array().cast("array<string>"))
    longer = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "times").groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * COVERED))
    ranked = kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")).where(F.col("rank") <= top)
    totals = frequent.where("phrase = ''").select("lang", F.col("times").alias("n"))
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words per lang, for the columns lang and text of ``docs``.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n (words of the lang) and
    score: twice a million times a / (l + r), at the cut where that is lowest. Phrases with fewer than ``least``
    occurrences are left out, and those that nearly always stand inside one longer phrase. Null texts are empty and
    a null lang is ``und``. A table without frequent phrases gives an empty result.
    """
    chunks = chunk_dictionary(docs)
    levels = [count_phrases(chunks, 1, least, None)]
    for length in range(2, LONGEST + 1):
        levels.append(count_phrases(chunks, length, least, levels[-1]))
    return score_phrases(reduce(DataFrame.unionAll, levels), top=top)
