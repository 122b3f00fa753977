"""Transaction text files: ';'-separated, one header row, fields bound by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightledger.schemas import RAW_TRANSACTION_COLUMNS


def read_delimited(spark: SparkSession, paths: str | list[str], columns: list[str] = RAW_TRANSACTION_COLUMNS,
                   sep: str = ";") -> DataFrame:
    """Read delimited text as all-text columns named by position, plus ``file_name``.

    Header names are ignored (the declared schema binds by position); nothing
    is inferred, so ids keep their leading zeros and amounts stay text until
    staging parses them. Empty fields read as NULL. Inside a quoted field a doubled quote is a quote.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (spark.read.schema(schema).option("header", True).option("sep", sep).option("escape", '"').option("enforceSchema", True)
          .option("mode", "FAILFAST").csv(paths))
    return df.select(*columns, F.col("_metadata.file_name").alias("file_name"))
