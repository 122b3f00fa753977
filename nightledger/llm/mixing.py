"""Mix sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue that may be served up to three times over. A copy of a
document has a virtual finish time: the words its source has served by then, divided by the source's weight.
Serving in that order until the word budget is spent gives every source its weight's share; a source that runs
out leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.tables import free_name, numbered_rows, settled, with_running_start, written

WEIGHTS = (5, 2, 1)
ROUNDS = 3
WORD = r"[^\x20\x09-\x0D]+"
PIECE = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
BLOCK_BITS = 12


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, rounds: int = ROUNDS) -> DataFrame:
    """Words each source gives: its weight's share of all words, at most ``rounds`` times its own size.

    ``sizes`` has a row per source. Weights repeat over the sources in code point order, a null source last.
    Sources are sorted by the virtual time at which they run dry, so one pass shares out all excess.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), "source")) - 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("dry_at", F.lit(float(rounds)) * F.col("source_size") / F.col("weight"))
    order = everything.orderBy("dry_at", F.col("source").isNull(), "source")
    spent = F.sum(F.lit(rounds) * F.col("source_size")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    active = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything)
    # The time at which the budget ends if exactly the sources before this one have run dry. Words served rise
    # ever more slowly with time, so the latest of these times is the true one.
    timed = ranked.withColumn("ends_at", (budget - F.coalesce(spent, F.lit(0))) / active)
    end = F.max("ends_at").over(everything)
    served = F.least(F.col("weight") * F.coalesce(end, F.lit(0.0)), F.lit(float(rounds)) * F.col("source_size"))
    return timed.select("source", "source_size", "weight", served.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, rounds: int = ROUNDS, seed: int = 7,
                carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per document with the copies the mix takes of it.

    Columns: doc_id, text_key, size, source, source_size, target, taken (words over all copies) and copies:
    an array of (round, finish, words), where ``finish`` is the virtual finish time. The copy at which a
    source's share ends is cut there. Queues are shuffled by a seeded hash, so reruns agree; equal rows are
    served one after the other. Null and empty texts have no words and are never taken; an empty table gives
    an empty result. Columns named in ``carried`` are passed on.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = written(docs.select(*carried, "doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("text_key"))
                    .withColumn("block", F.shiftrightunsigned("text_key", 64 - BLOCK_BITS).cast("int")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, rounds)
    queued = with_running_start(sized, "size", "block", [F.col("text_key"), F.col("doc_id")], group="source")
    targets = targets.withColumnRenamed("source", "_source")
    served = queued.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "block")

    def copy(turn: Column) -> Column:
        begins = turn * F.col("source_size") + F.col("start")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - begins))
        return F.struct(turn.alias("round"), ((begins + words) / F.col("weight")).alias("finish"), words.alias("words"))

    turns = F.transform(F.sequence(F.lit(0), F.lit(rounds - 1)), copy)
    served = served.withColumn("copies", F.filter(turns, lambda c: c["words"] > 0))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return served.select(*carried, "doc_id", "text_key", "size", "source", "source_size", "target", taken.alias("taken"), "copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, once per copy taken, sorted by virtual finish time.

    A cut copy keeps its text up to the last word taken. Columns are those of ``docs``, whatever their names; each of
    several equal rows has its own share.
    """
    rows, number = numbered_rows(docs)
    plan = settled(docs.sparkSession, "mix-plan", lambda: mix_sources(rows.select(number, "doc_id", "text", "source"), carried=(number,), **options)
                   .where("taken > 0").select(number, "text_key", "size", "copies"))
    copy = free_name(docs, "copy")
    taken = plan.select(F.col(number), F.explode(F.transform("copies", lambda c: F.struct(
        c["finish"].alias("finish"), F.col("text_key").alias("key"), c["words"].alias("words"), (c["words"] < F.col("size")).alias("cut")))).alias(copy))
    copies = rows.join(taken, number)
    begun = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(PIECE), F.lit(0)), F.lit(1), F.col(copy)["words"].cast("int")), "")
    copies = copies.withColumn("text", F.when(F.col(copy)["cut"], begun).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        copies = copies.withColumn("n_chars", F.when(F.col(copy)["cut"], F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    order = [F.col(copy)["finish"], F.col(copy)["key"]]
    return copies.repartitionByRange(order[0]).sortWithinPartitions(*order).select(*docs.columns)
