"""Lines of raw text files with their numbers, however large a file is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, file_name, line_no, text`` of all text files under ``path``.

    Lines count from 1 in each file; ``file_name`` has no folder, so names must differ. A large file
    is read in parts by many tasks. Each line has its place within its part, and the line
    counts of the parts before it, one small row each, give the rest.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("part"),
        F.col("value").alias("text"),
    )
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file_name", "part").agg(F.min("line_id").alias("first"), F.count("*").alias("n"))
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return lines.join(parts, ["file_name", "part"]).select(
        "line_id", "file_name", (F.col("before") + F.col("line_id") - F.col("first") + 1).alias("line_no"), "text"
    )
