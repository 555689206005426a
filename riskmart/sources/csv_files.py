"""Headed CSV files whose quoted values may hold line breaks, read by many tasks each.

Spark reads such files whole, one task for each, as it can't tell whether a line break ends a record. Here lines are read in
blocks. A line break ends a record if an even number of quotes precede it in the file. So quotes are counted by block, and
the counts of the blocks before tell each block whether it begins inside a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Quotes in values are doubled, nothing is trimmed, and times keep their microseconds.
FORMAT = {
    "escape": '"', "lineSep": "\n", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the text of each record of the CSV files under ``path``, without their header lines."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )
    lines = lines.withColumn("quotes", F.char_length("line") - F.char_length(F.replace("line", F.lit('"'), F.lit(""))))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("n"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("file", "block").orderBy("at")
    so_far = F.col("earlier") + F.sum("quotes").over(within)
    lines = lines.join(blocks, ["file", "block"]).withColumn("open_after", so_far % 2 == 1)
    lines = lines.withColumn("open_before", F.col("open_after") != (F.col("quotes") % 2 == 1))
    header = (F.col("block") == 0) & (F.row_number().over(within) == 1)
    lines = lines.withColumn("header", header).where("not header")
    whole = lines.where("not open_before and not open_after").select(F.col("line").alias("record"))

    # The few lines of records that go on: numbered by the beginnings before them, in the block and in earlier ones.
    parts = lines.where("open_before or open_after").withColumn("begins", (~F.col("open_before")).cast("long"))
    starts = parts.groupBy("file", "block").agg(F.sum("begins").alias("n"))
    starts = starts.select("file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    parts = parts.drop("first").join(starts, ["file", "block"]).withColumn("number", F.col("first") + F.sum("begins").over(within))
    pieces = F.array_sort(F.collect_list(F.struct("block", "at", "line")))  # the lines of one record
    joined = parts.groupBy("file", "number").agg(F.array_join(F.transform(pieces, lambda p: p["line"]), "\n").alias("record"))
    return whole.unionByName(joined.select("record"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the headed CSV files under ``path``, their columns as in ``schema``; empty text arrives as null.

    Text stays as it is. A value that its column's type can't hold raises an error.
    """
    options = FORMAT | {"multiLine": "true", "mode": "FAILFAST"}
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    rows = records(spark, path).where("record <> ''").select(F.from_csv("record", ddl, options).alias("row")).select("row.*")
    return rows.select(*[F.nullif(f.name, F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in schema])


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files to the new folder ``path``, from which ``read_csv`` gives the same values."""
    df.write.options(header=True, **FORMAT).csv(path)
