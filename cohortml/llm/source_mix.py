"""Mix documents of many sources to target shares by systematic sampling.

Every document of a source has the same expected number of copies, the source's target size
over its own size. Going through the source's documents in order of size, these expectations
add up, one random offset is added, and a document is taken once for each whole number that
the running sum passes. Unlike independent draws this keeps the words taken within about one
document of the target, and no document is taken more often than its expectation rounded up.

The running sum is a document's rank in its source times the expectation. Ranks come from a
range-partitioned table and one offset per partition and source, so a source that holds
most documents is spread over as many tasks as any other rows. Only keys are sorted. The
documents themselves are never laid out by size, since readers take thousands of rows at
a time, and that many of the longest texts would fill a task's memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortml.session import job_folder

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: list[str | None], cycle: tuple[float, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, ... to the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def share_out(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], most: float) -> dict[str | None, float]:
    """Share the total size by weight, but give no source over ``most`` times its size.

    What a capped source leaves over is shared again among the others by weight, until
    none is above its limit.
    """
    targets, free, rest = {}, {s for s, n in sizes.items() if n > 0}, float(sum(sizes.values()))
    while free:
        weight = sum(weights[s] for s in free)
        full = {s for s in free if rest * weights[s] / weight > most * sizes[s]} if weight else free
        if not full:
            return targets | {s: rest * weights[s] / weight for s in free} | {s: 0.0 for s in sizes if sizes[s] <= 0}
        for s in full:
            targets[s] = float(most * sizes[s]) if weight else 0.0
            rest -= targets[s]
        free -= full
    return targets | {s: 0.0 for s in sizes if sizes[s] <= 0}


def mix_sources(
    docs: DataFrame,
    weights=cyclic_weights,
    source_col: str = "source",
    size_col: str = "size",
    tie_col: str = "doc_id",
    most: float = 3,
    seed: int = 17,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes the row) to ``docs``.

    ``weights`` maps the list of sources to a weight for each. Only one row per source and
    one per partition and source leave the tasks. Null is a source of its own; sources
    without words get target 0 and no copies. Repeated rows are sampled like any others.
    Existing columns of the added names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "copies")
    folder = job_folder(spark, "source-mix")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    order = list(dict.fromkeys((source_col, size_col, tie_col)))
    documents.select("_row", *order).repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *order
    ).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(f"{folder}/order")
    stored = spark.read.parquet(f"{folder}/order")
    part = F.shiftright("_at", 33)

    pieces = stored.groupBy(F.col(source_col).alias("_source"), part.alias("_part")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_rows"), F.sum(size_col).alias("_size")
    )
    sizes = {r["_source"]: r["n"] or 0 for r in pieces.groupBy("_source").agg(F.sum("_size").alias("n")).collect()}
    targets = share_out(sizes, weights(list(sizes)), most)
    rows = [
        (s, n, targets[s], targets[s] / n if n else 0.0, (zlib.crc32(f"{seed}:{s}".encode()) >> 12) / 2**20)
        for s, n in sizes.items()
    ]
    kind = docs.schema[source_col].dataType.simpleString()
    plan = spark.createDataFrame(rows, f"_key {kind}, source_size long, target double, _rate double, _offset double")
    before = F.sum("_rows").over(
        Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    )
    pieces = (
        pieces.withColumn("_before", F.coalesce(before, F.lit(0)) - F.col("_first"))
        .join(F.broadcast(plan), F.col("_source").eqNullSafe(F.col("_key")))
        .select("_source", "_part", "_before", "source_size", "target", "_rate", "_offset")
    )
    # At most one row per partition and source boundary, however many documents there are.
    placed = stored.join(F.broadcast(pieces), stored[source_col].eqNullSafe(pieces["_source"]) & (part == pieces["_part"]))
    rank = F.col("_at") + F.col("_before")
    passed = lambda n: F.floor(n * F.col("_rate") + F.col("_offset"))
    drawn = placed.select("_row", "source_size", "target", (passed(rank + 1) - passed(rank)).alias("copies"))
    # Every row is in both; a left join never lays the documents out in the order of the other side.
    return documents.join(drawn, "_row", "left").select(*docs.columns, "source_size", "target", "copies")


def take_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
