"""Repair of records broken across lines in the outpatient encounter files.

A line that starts with the marker (``Exact`` by default, tested on the line as stored)
opens a record; any other line continues the record opened most recently in the same
file. Lines before a file's first marker (its header) belong to no record.

Finding "the most recent opening line" is a running maximum over each file in line
order. A window over whole files would put each file in one task, so the scan is split
into fixed-size blocks of line numbers: a window inside each block finds openers in the
block, and a running maximum over per-block summaries carries the last opener into the
blocks that start with continuation lines. No group is larger than one block or one
record, however large a file is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"


def record_openers(lines: DataFrame, marker: str = "Exact", block_lines: int = 65536) -> DataFrame:
    """Each line with ``opener``, the line_no of the record it belongs to (null: none)."""
    x = lines.select(
        "line_id",
        "file_name",
        "line_no",
        "text",
        F.coalesce(F.col("text").startswith(marker), F.lit(False)).alias("opens"),
        F.floor(F.col("line_no") / block_lines).alias("block"),
    )
    opener_no = F.when(F.col("opens"), F.col("line_no"))
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    x = x.withColumn("opener_in_block", F.max(opener_no).over(in_block))
    earlier_blocks = Window.partitionBy("file_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = (
        x.groupBy("file_name", "block")
        .agg(F.max(opener_no).alias("last_opener"))
        .withColumn("carried", F.max("last_opener").over(earlier_blocks))
        .select("file_name", "block", "carried")
    )
    return x.join(carry, ["file_name", "block"], "left").select(
        "line_id",
        "file_name",
        "line_no",
        "text",
        F.coalesce("opener_in_block", "carried").alias("opener"),
    )


def repair_records(lines: DataFrame, marker: str = "Exact", block_lines: int = 65536) -> DataFrame:
    """One row per opening line: line_id, file_name, line_no and the rejoined record.

    ``lines`` has ``line_id, file_name, line_no, text``. A record's text is its lines in
    order, concatenated, with every ASCII white space character removed (also inside
    fields). A record stored twice gives two rows.
    """
    member = record_openers(lines, marker, block_lines).filter(F.col("opener").isNotNull())
    grouped = member.groupBy("file_name", "opener").agg(
        F.max(F.when(F.col("line_no") == F.col("opener"), F.col("line_id"))).alias("line_id"),
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"),
    )
    text = F.array_join(F.transform("parts", lambda p: p["text"]), "")
    return grouped.select(
        "line_id",
        "file_name",
        F.col("opener").alias("line_no"),
        F.regexp_replace(text, ASCII_WHITESPACE, "").alias("record"),
    )
