"""Consecutive 0-based ranks over a total order, computed without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row to one task. Here the rows are
range-partitioned and sorted on the order columns, each row gets its position inside its
partition, and a partition's offset is the number of rows in the partitions before it.
Only one count per partition reaches the driver, so the driver sees at most
``partitions`` numbers however many rows there are.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortml.session import cut_lineage


def dense_index(
    df: DataFrame,
    order: list[str | Column],
    index_col: str = "index",
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add ``index_col`` = 0-based rank of each row in ``order``; also return the row count.

    ``order`` must be a total order (ties would be ranked arbitrarily), so callers add a
    unique tie-break column. The input is persisted while range bounds are sampled and
    the ranked rows are written, so its plan runs once; the ranked rows are checkpointed
    in the shared folder before partition counts are taken, so both passes see the same
    partitioning (range bounds come from a sample and could differ between runs).
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33),
        )
    )
    ranged = cut_lineage(ranged)
    df.unpersist()
    counts = {r["_part"]: r["n"] for r in ranged.groupBy("_part").agg(F.count("*").alias("n")).collect()}
    offsets, total = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(part, 0)
    if not offsets:
        return ranged.drop("_part", "_pos").withColumn(index_col, F.lit(None).cast("int")), 0
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_part") + 1)
    ranked = ranged.withColumn(index_col, (offset + F.col("_pos")).cast("long"))
    return ranked.drop("_part", "_pos"), total


def running_totals(
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    sums: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows of the same group up to and including this one.

    Rows are ordered by ``order`` inside each group, which must be a total order. The rows
    are range-partitioned on (groups, order); a window inside each range partition gives
    local sums and a small table of per-partition totals gives each partition's carry, so
    no group, however large, has to fit in one task.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in groups]
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = cut_lineage(
        source.repartitionByRange(partitions, *keys, *order).withColumn("_part", F.spark_partition_id())
    )
    source.unpersist()
    local_w = Window.partitionBy("_part", *groups).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.select("*", *[F.sum(c).over(local_w).alias(f"_local_{c}") for c in sums])
    carry_w = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part", *groups).agg(*[F.sum(c).alias(f"_total_{c}") for c in sums])
    carries = totals.select(
        "_part", *groups, *[F.coalesce(F.sum(f"_total_{c}").over(carry_w), F.lit(0)).alias(f"_carry_{c}") for c in sums]
    )
    joined = local.join(carries, ["_part", *groups], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_local_{c}") + F.col(f"_carry_{c}")).alias(f"cum_{c}") for c in sums],
    )
