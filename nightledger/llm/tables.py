"""Tables the operators share: written intermediates and running totals over many partitions."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.session import new_work_dir


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


# Folders written while a ``settled`` table is built.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared one; if a ``settled`` table is being built, it is removed once that is written."""
    path, made = new_work_dir(spark, name), _made.get()
    if made is not None:
        made.append(path)
    return path


def settled(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Build a table and write it, then remove the intermediate tables that were written for it."""
    made: list[str] = []
    token = _made.set(made)
    try:
        found = build()
    finally:
        _made.reset(token)
    found = written(found, name)
    for path in made:
        _remove(spark, path)
    return found


def _remove(spark: SparkSession, made: str) -> None:
    """Remove a folder that this run has made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def rewritten(old: DataFrame, df: DataFrame, name: str) -> DataFrame:
    """Write ``df``, made from ``old``, then remove ``old``: a table that ``written`` returned and nothing else will read."""
    found = written(df, name)
    for folder in {file.rpartition("/")[0] for file in old.inputFiles()}:
        _remove(df.sparkSession, folder)
    return found


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has this name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def numbered_rows(df: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number of their own in a new column, and that column's name.

    The number is the row's place in its file, so it stays the same however often the table is read. Rows that don't
    come straight from files are written first.
    """
    if df._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation" or not df.inputFiles():
        df = written(df, "numbered")
    name, number, path, file = (free_name(df, x) for x in ("row_number", "file_number", "file_path", "read_from"))
    place = df.metadataColumn("_metadata")
    files = sorted(r[0] for r in df.select(place["file_path"]).distinct().collect())
    # one row per file, far less than the table
    known = F.broadcast(df.sparkSession.createDataFrame(list(enumerate(files)), f"{number} long, {path} string"))
    rows = df.select("*", place["file_path"].alias(file), place["row_index"].alias(name)).join(known, F.col(file) == F.col(path))
    return rows.select(*df.columns, (F.shiftleft(F.col(number), 40) + F.col(name)).alias(name)), name


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps then start from files every executor reaches, so a lost executor never repeats the work
    before this point, and every reader sees the same rows.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_running_start(rows: DataFrame, amount: str, block: str, order: list[Column], group: str | None = None,
                       start: str = "start") -> DataFrame:
    """Add ``start``: the total ``amount`` of all rows of the group before this one.

    Rows are ordered by ``block``, then by ``order`` within it. Only one block of a group meets in a task; the
    blocks' own totals are summed in a second, small table. ``rows`` must be a written table. A null group is
    a group like any other.
    """
    in_block = [group, block] if group else [block]
    totals = rows.groupBy(*in_block).agg(F.sum(amount).alias("_block_total"))
    over_blocks = Window.partitionBy(*([group] if group else [F.lit(0)])).orderBy(block)
    over_rows = Window.partitionBy(*in_block).orderBy(*order)
    starts = totals.select(
        *[F.col(c).alias(f"_{c}") for c in in_block],
        F.coalesce(F.sum("_block_total").over(over_blocks.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_block_start"))
    same = F.lit(True)
    for c in in_block:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    within = F.coalesce(F.sum(amount).over(over_rows.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (rows.withColumn("_within", within).join(starts, same)
            .withColumn(start, (F.col("_block_start") + F.col("_within")).cast("long"))
            .drop("_within", "_block_start", *[f"_{c}" for c in in_block]))
