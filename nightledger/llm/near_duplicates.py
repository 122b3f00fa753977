"""Groups of near-identical documents by order MinHash.

Each sketch hashes a text's occurrence-labelled three-word shingles, takes the smallest of its first and of its last
part and keeps them in text order, so texts share a sketch when they agree in the order of their words from beginning
to end, not only in their set or in one passage. Texts
that share a sketch are compared by banded alignment of their five-word shingles; those of a similarity of at
least 0.8 are linked, and linked texts form a group.

Similarity is the share of the longer text's words that lie in five-word runs which both texts have in the same
order. A copy with one word in twenty replaced has about 0.95.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.groups import linked_groups
from nightledger.llm.shingles import SHINGLE, labelled_shingles, mixed, text_groups, word_hashes
from nightledger.llm.tables import rewritten, written

# At a similarity of 0.8 the shared words may lie in runs of five, each with three of the short shingles. Then the
# texts have a third of their short shingles in common, and share one of the sketches with 99.6 % probability.
SKETCHED = 3
SKETCHES = 48
# The parts of a text that a sketch looks at are its first and last third, but at least so many shingles.
PARTS = 3
LEAST_PART = 24
SIMILARITY = 0.8
# 64-bit numbers that hold a text's odd words.
ODD = 4
# How many times as many centers a bucket elects in each pass.
MORE = 4


def order_sketches(shingles: np.ndarray, sketches: int = SKETCHES) -> np.ndarray:
    """One 64-bit value per sketch: the smallest shingle of the text's first and of its last part, in text order.

    A passage that many unlike texts share lies in one part of most of them, so it doesn't bring them together; near
    copies agree in both. In a short text the parts overlap, up to the whole text.
    """
    seeds = mixed(np.arange(1, 2 * sketches + 1, dtype=np.uint64))
    size = max(-(-len(shingles) // PARTS), min(len(shingles), LEAST_PART))
    # 32 bits are enough to choose by, and quicker
    low, factors, offsets = shingles.astype(np.uint32), (seeds | np.uint64(1)).astype(np.uint32), (seeds >> np.uint64(32)).astype(np.uint32)
    chosen = np.empty((2, sketches), np.int64)
    for part, begin in enumerate((0, len(shingles) - size)):
        own = slice(part * sketches, (part + 1) * sketches)
        hashed = low[None, begin:begin + size] * factors[own, None]
        hashed += offsets[own, None]
        chosen[part] = begin + hashed.argmin(axis=1)
    chosen.sort(axis=0)
    out = seeds[:sketches].copy()
    for places in chosen:
        out = mixed(out + shingles[places])
    return out


def longest_rise(values: np.ndarray) -> np.ndarray:
    """Places of a longest strictly rising subsequence."""
    if (np.diff(values) > 0).all():
        return np.arange(len(values))
    tails: list[int] = []
    ends: list[int] = []
    before = []
    for at, value in enumerate(values.tolist()):
        i = bisect_left(tails, value)
        tails[i:i + 1], ends[i:i + 1] = [value], [at]
        before.append(ends[i - 1] if i else -1)
    chain, at = [], ends[-1]
    while at >= 0:
        chain.append(at)
        at = before[at]
    return np.array(chain[::-1])


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of words aligned, given the shingles of two texts; exact from ``least`` upwards, else lower than it.

    Only a band around the diagonal is searched. At a similarity of ``least`` no more than the rest of the longer
    text's words lack a partner, so partners can't lie further apart than that.
    """
    words = max(len(a), len(b)) + SHINGLE - 1
    band = words * (1 - least)
    if not len(a) or not len(b) or abs(len(a) - len(b)) > band:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    if not near.any():
        return 0.0
    order = np.argsort(at_a[near])
    places = at_b[near][order]
    chain = longest_rise(places)
    # overlapping runs count their words once
    covered = [SHINGLE + int(np.minimum(np.diff(x[chain]), SHINGLE).sum()) for x in (at_a[near][order], places)]
    return min(covered) / words


def odd_words(words: np.ndarray) -> np.ndarray:
    """A bit per class of words: whether the text has an odd number of them. A changed word flips two bits at most."""
    counts = np.bincount((words >> np.uint64(32)).astype(np.int64) % (64 * ODD), minlength=64 * ODD)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def may_be_similar(a: str, b: str) -> Column:
    """False only for texts that can't reach ``SIMILARITY``, by their columns ``words`` and ``odd`` in two structs.

    The words that two texts don't share are at least as many as the bits in which their ``odd`` differ.
    """
    words, others = F.col(f"{a}.words"), F.col(f"{b}.words")
    differ = sum((F.bit_count(F.col(f"{a}.odd")[i].bitwiseXOR(F.col(f"{b}.odd")[i])) for i in range(ODD)), F.lit(0))
    longer, slack = F.greatest(words, others), 1e-6
    return (F.abs(words - others) <= longer * (1 - SIMILARITY) + slack) & (differ <= words + others - longer * (2 * SIMILARITY) + slack)


def sketch_texts(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, text_key (equal for texts with the same words), words, odd (see ``odd_words``) and sketches; none without words.

    ``words`` is the number of words, but at least ``SKETCHED`` for a text with any.
    """

    def sketch(batches):
        for batch in batches:
            keys, words, odd, values = [], [], [], []
            for _, texts in text_groups(batch["text"]):
                hashes, ends = word_hashes(texts)
                odd += [odd_words(hashes[i:j]) for i, j in zip(ends[:-1], ends[1:])]
                shingles, bounds = labelled_shingles(texts, SKETCHED)
                for i, j in zip(bounds[:-1], bounds[1:]):
                    own = shingles[i:j]
                    keys.append(text_key(own))
                    words.append(j - i + SKETCHED - 1 if j > i else 0)
                    values.append(order_sketches(own).view(np.int64) if j > i else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(keys, pa.binary()), pa.array(words, pa.int64()),
                 pa.array(odd, pa.list_(pa.int64())), pa.array(values, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "words", "odd", "sketches"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, text_key binary, words long, odd array<bigint>, sketches array<bigint>")


def text_key(shingles: np.ndarray) -> bytes:
    """128 bits over a text's shingles in order."""
    places = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return b"".join(int(np.add.reduce(mixed(shingles ^ mixed(places + np.uint64(salt))), dtype=np.uint64)).to_bytes(8, "big")
                    for salt in (0, 1 << 40))


def _shingle_table(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Written table of text_key and shingles of the documents named in ``ids``."""

    def shingle(batches):
        for batch in batches:
            for _, texts in text_groups(batch["text"]):
                short, cuts = labelled_shingles(texts, SKETCHED)
                shingles, bounds = labelled_shingles(texts)
                own = [shingles[i:j] for i, j in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array([text_key(short[i:j]) for i, j in zip(cuts[:-1], cuts[1:])], pa.binary()),
                                                  pa.array([x.astype("<u4").tobytes() for x in own], pa.binary())],
                                                 names=["text_key", "shingles"])

    rows = docs.select("doc_id", "text").join(ids.select(F.col("doc_id").alias("_id")),
                                              F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return written(rows.select("text").mapInArrow(shingle, "text_key binary, shingles binary"), "near-shingles")


def _compared(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Written table of the pairs (text_key, center) with ``similar``."""

    def compare(batches):
        for batch in batches:
            similar = [similarity(np.frombuffer(a.as_buffer(), "<u4"), np.frombuffer(b.as_buffer(), "<u4")) >= SIMILARITY
                       for a, b in zip(batch["shingles"], batch["other"])]
            yield pa.RecordBatch.from_arrays([batch["text_key"], batch["center"], pa.array(similar, pa.bool_())],
                                             names=["text_key", "center", "similar"])

    both = pairs.join(shingles, "text_key").join(
        shingles.select(F.col("text_key").alias("center"), F.col("shingles").alias("other")), "center")
    return written(both.select("text_key", "center", "shingles", "other").mapInArrow(
        compare, "text_key binary, center binary, similar boolean").distinct(), "near-compared")


def near_links(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (text_key, center) between different texts of ``texts`` that are near-identical.

    The texts of a bucket (one sketch value) elect a center: the text that meets most others over all its buckets,
    since the original of many copies is closer to them than they are to each other. The center meets every group of
    linked texts that has a text in the bucket, once, however many buckets they share. Groups without a center then
    elect more of them, ``MORE`` times as many in each pass, until every group in the bucket had one. So strangers in
    a bucket are all compared in a few passes, near copies with few of their texts. Texts that are linked through
    others are not compared again.
    """
    entries = texts.select("text_key", F.posexplode("sketches").alias("sketch", "value")).select(
        F.xxhash64("sketch", "value").alias("bucket"), "text_key")
    shared = written(entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "near-buckets")
    met = written(entries.join(shared, "bucket"), "near-entries")
    company = met.groupBy("text_key").agg(F.sum("n").alias("company"))
    looks = texts.join(company, "text_key").select("text_key", F.struct("company", "look.words", "look.odd").alias("look"))
    looks = written(looks.withColumn("root", F.col("text_key")), "near-looks")
    members = written(met.select("bucket", "text_key").join(looks, "text_key").withColumns({"alone": F.lit(True), "elected": F.lit(False)}), "near-members")
    shingles = _shingle_table(docs, texts.join(looks, "text_key", "left_semi").select("doc_id"))
    links = texts.sparkSession.createDataFrame([], "text_key binary, center binary")
    met, cells = links, 1
    while True:
        present = members.groupBy("bucket", "root").agg(F.max("elected").alias("served"), F.min("alone").alias("alone"), F.max(
            F.struct("look.company", "text_key", "look", "root")).alias("first"))
        waiting = present.where("not served")
        cell = F.pmod(F.xxhash64("root", F.lit(cells)), F.lit(cells))
        centers = written(waiting.groupBy("bucket", cell.alias("cell")).agg(F.max("first").alias("first")).select(
            "bucket", F.col("first.text_key").alias("center"), F.col("first.look").alias("center_look"),
            F.col("first.root").alias("center_root")), "near-centers")
        if centers.isEmpty():
            return links
        touched = present.join(centers, "bucket").where((F.col("root") != F.col("center_root")) & (
            ~F.col("alone") | may_be_similar("first.look", "center_look"))).select("root", "center", "center_look").distinct()
        pairs = looks.join(touched, "root").where(may_be_similar("look", "center_look")).select(
            F.greatest("text_key", "center").alias("text_key"), F.least("text_key", "center").alias("center")).distinct()
        compared = _compared(written(pairs.join(met, ["text_key", "center"], "left_anti"), "near-pairs"), shingles)
        met = met.unionAll(compared.select("text_key", "center"))
        links = links.unionAll(compared.where("similar").select("text_key", "center"))
        groups = linked_groups(links.select(F.col("text_key").alias("a"), F.col("center").alias("b"))).withColumnRenamed("node", "text_key")
        looks = rewritten(looks, looks.drop("root").join(groups, "text_key", "left").select(
            "text_key", "look", F.coalesce("root", "text_key").alias("root")), "near-looks")
        chosen = centers.select("bucket", F.col("center").alias("text_key"), F.lit(True).alias("now"))
        members = rewritten(members, members.drop("root").join(groups, "text_key", "left").join(chosen, ["bucket", "text_key"], "left").select(
            "bucket", "text_key", "look", F.coalesce("root", "text_key").alias("root"), F.col("root").isNull().alias("alone"),
            (F.col("elected") | F.col("now").isNotNull()).alias("elected")), "near-members")
        cells *= MORE


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, group_id (the smallest doc_id of its group), group_size and kept.

    ``kept`` marks the row that represents the group: the one whose doc_id is the group_id. Texts with the same
    words are one text; null texts and texts without words are never grouped, each row stays for itself. A text
    of under five words equals only its copies. An empty table gives an empty result.
    """
    rows = written(sketch_texts(docs), "near-sketches")
    texts = written(rows.where("size(sketches) > 0").groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("rows"), F.first(F.struct("words", "odd")).alias("look"),
        F.first("sketches").alias("sketches")), "near-texts")
    groups = linked_groups(near_links(docs, texts).select(F.col("text_key").alias("a"), F.col("center").alias("b")))
    named = texts.join(groups.withColumnRenamed("node", "text_key"), "text_key", "left").select(
        "text_key", "doc_id", "rows", F.coalesce("root", "text_key").alias("root"))
    sizes = named.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.sum("rows").alias("group_size"))
    named = written(named.select("text_key", "root").join(sizes, "root").drop("root"), "near-groups")
    found = rows.select("doc_id", "text_key", F.size("sketches").alias("words")).join(named, "text_key", "left")
    alone = F.col("words") == 0
    return found.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("group_size")).cast("long").alias("group_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("group_id"))).alias("kept"))
