"""Approximate aggregates with stated error bounds.

* distinct counts: a theta sketch per group (exact below its nominal
  entries, relative standard error about 1/sqrt(k) above);
* quantiles: Spark's ``percentile_approx`` with rank error 1/accuracy;
* heavy hitters: a Misra-Gries summary per partition, summed by key. Each
  partition sends at most ``k`` counters instead of one per distinct card;
  every estimate undercounts by at most N/(k+1) in total.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(c: Column, lg_nom_entries: int = 12) -> Column:
    """Estimated distinct non-null values (theta sketch with 2**lg_nom_entries entries)."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_nom_entries))


def approx_quantiles(c: Column, qs: list[float], accuracy: int = 10000) -> Column:
    """Approximate quantiles; a returned value's rank is within n/accuracy of the exact rank."""
    return F.percentile_approx(c, qs, accuracy)


SUMMARY_SCHEMA = pa.schema([("item", pa.string()), ("weight", pa.int64())])


def _reduce(summary: pa.Table, k: int) -> pa.Table:
    """Keep at most k counters: subtract the (k+1)-th largest weight from all, drop non-positive ones."""
    if summary.num_rows <= k:
        return summary
    top = pc.select_k_unstable(summary, k + 1, [("weight", "descending")])
    cut = pc.min(summary.column("weight").take(top)).as_py()
    kept = summary.filter(pc.greater(summary.column("weight"), cut))
    return kept.set_column(1, "weight", pc.subtract(kept.column("weight"), cut))


def _misra_gries(k: int, chunk_rows: int = 1 << 20):
    """Per-partition Misra-Gries summary, computed with Arrow kernels in bounded memory."""
    def merge(summary: pa.Table, values: list[pa.Array]) -> pa.Table:
        counts = pc.value_counts(pa.chunked_array(values, pa.string()))
        fresh = pa.table({"item": counts.field("values"), "weight": counts.field("counts").cast(pa.int64())})
        both = pa.concat_tables([summary, fresh]).group_by("item").aggregate([("weight", "sum")])
        return _reduce(both.rename_columns(["item", "weight"]).select(["item", "weight"]), k)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = SUMMARY_SCHEMA.empty_table()
        pending, size = [], 0
        for batch in batches:
            col = batch.column(0).drop_null()
            pending.append(col)
            size += len(col)
            if size >= chunk_rows:
                summary, pending, size = merge(summary, pending), [], 0
        if pending:
            summary = merge(summary, pending)
        yield from summary.to_batches()
    return summarize


def heavy_hitters(items: DataFrame, column: str, share: float, k: int = 2000) -> DataFrame:
    """Items holding more than ``share`` of the non-null values, with undercounted estimates.

    An item is returned when its estimate reaches ``share - 1/(k+1)`` of N, so
    every item above ``share`` is returned and none below ``share - 1/(k+1)``.
    Estimates are within N/(k+1) of the true counts.
    """
    values = items.select(F.col(column).cast("string").alias("item")).where(F.col("item").isNotNull())
    summaries = values.mapInArrow(_misra_gries(k), "item string, weight long")
    estimates = summaries.groupBy("item").agg(F.sum("weight").alias("approx"))
    total = values.agg(F.count(F.lit(1)).alias("_n")).withColumn("_g", F.lit(0))
    threshold = (F.lit(share) - F.lit(1.0 / (k + 1))) * F.col("_n")
    # The total is a single row: joining it on a constant key is a broadcast
    # hash join with a one-row build side.
    return (estimates.withColumn("_g", F.lit(0)).join(F.broadcast(total), "_g")
            .where(F.col("approx") >= threshold)
            .select(F.col("item").alias(column), F.col("approx")))
