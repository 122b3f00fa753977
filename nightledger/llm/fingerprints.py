"""Document fingerprints from closed syncmers, in built-in expressions only.

A run of ``k`` words is a syncmer if the smallest of the shorter runs inside it stands at its start or its end.
Whether it is one depends on its own words alone, so texts that share a passage choose the same anchors in it,
wherever it stands. A fingerprint keeps the smallest anchors of the whole text; shared passages are found and located
by all of its anchors and their places.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
INNER = 2
SIZE = 128
# A word; long runs without a break are cut, East Asian characters and all signs stand alone.
TOKEN = r"[a-z0-9[\p{L}\p{M}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}]]]{1,16}+|\S"


def _let(value: Column, body) -> Column:
    """Compute ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _anchors(text: Column, k: int, inner: int, made: Callable[[Column, Column], Column]) -> Column:
    """``made(place, hash)`` for every anchor of the text, in order."""

    def choose(words: Column) -> Column:
        shorter = F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + j) for j in range(1, inner)]))

        def inside(runs: Column, i: Column) -> list[Column]:
            return [F.get(runs, i + j if j else i) for j in range(k - inner + 1)]

        def is_anchor(first: Column, *others: Column) -> Column:
            return F.least(first, others[-1]) <= F.array_min(F.array(*others[:-1]))

        # the shorter runs inside a run cover all its words, so their hashes make its own
        return _let(shorter, lambda runs: F.transform(
            F.filter(F.sequence(F.lit(0), F.size(words) - k), lambda i: is_anchor(*inside(runs, i))),
            lambda i: made(i, F.xxhash64(*inside(runs, i)))))

    return _let(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0)), lambda words: F.when(
        F.size(words) >= k, choose(words)).otherwise(F.slice(F.array(made(F.lit(0), F.xxhash64(words))), 1, F.least(F.size(words), F.lit(1)))))


def anchors(text: Column, k: int = WORDS, inner: int = INNER) -> Column:
    """Hashes of the text's anchors, in order.

    A text of fewer than ``k`` words has one anchor, all of it; one without words has none, as has a null text.
    ``inner`` is at most ``k - 2``.
    """
    return _anchors(text, k, inner, lambda place, value: value)


def placed_anchors(text: Column, k: int = WORDS, inner: int = INNER) -> Column:
    """The same anchors as structs of ``place``, the number of words before the anchor, and ``hash``."""
    return _anchors(text, k, inner, lambda place, value: F.struct(place.alias("place"), value.alias("hash")))


def shared_passages(docs: DataFrame, least_words: int = 50, k: int = WORDS, inner: int = INNER) -> DataFrame:
    """Passages that a document shares with an earlier one, by the columns doc_id and text of ``docs``.

    A row per passage: doc_id, start (the number of words before it), first_id and first_start (the document with the
    smallest doc_id that holds it, and where), and words. Each anchor is compared with its first occurrence alone, so
    a passage that many documents share gives one row for each of them, not one for each pair. Neighbouring anchors
    that moved by the same distance form a passage. Up to ``k - inner`` words at either end may be missing. Rows
    without a doc_id are left out; null texts and an empty table share nothing.
    """
    found = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.inline(placed_anchors(F.col("text"), k, inner)))
    firsts = found.groupBy("hash").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last_id"))
    firsts = firsts.where(F.col("last_id") > F.col("first.doc_id")).select("hash", "first")
    moved = found.join(firsts, "hash").where(F.col("doc_id") > F.col("first.doc_id")).select(
        "doc_id", "place", F.col("first.doc_id").alias("first_id"), (F.col("place") - F.col("first.place")).alias("distance"))
    along = Window.partitionBy("doc_id", "first_id", "distance").orderBy("place")
    # between two anchors of one passage there are never more words than this
    begins = F.coalesce(F.col("place") - F.lag("place").over(along) > k - inner, F.lit(True)).cast("int")
    runs = moved.withColumn("begins", begins).withColumn("run", F.sum("begins").over(along))
    passages = runs.groupBy("doc_id", "first_id", "distance", "run").agg(F.min("place").alias("start"), (F.max("place") - F.min("place") + k).alias("words"))
    return passages.where(F.col("words") >= least_words).select("doc_id", "start", "first_id", (F.col("start") - F.col("distance")).alias("first_start"), "words")


def sketch(text: Column, size: int = SIZE, **options) -> Column:
    """The ``size`` smallest distinct anchor hashes of the whole text, sorted: equal texts have equal sketches."""
    return F.slice(F.sort_array(F.array_distinct(anchors(text, **options))), 1, size)


def as_string(sketched: Column) -> Column:
    """Sixteen hexadecimal digits per anchor; an empty string for a text without words."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def likeness(a: Column, b: Column, size: int = SIZE) -> Column:
    """Share of the smallest anchors of both texts that both have, from 0 to 1: an estimate of how much they share.

    Exact for texts with no more than ``size`` anchors together. Two texts without words are alike.
    """
    return _let(F.slice(F.sort_array(F.array_union(a, b)), 1, size), lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)))
