"""Session-level helpers: the shared folder for written tables and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it, so that lost executors never take
    written results with them. The folder is never chosen here: a cluster names it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder below the shared folder for one job's outputs.

    With ``run`` given, the folder is stable, so a rerun replaces the same outputs.
    Without it, a fresh folder is made for each call.
    """
    return f"{shared_folder(spark)}/{job}/{run or uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint in the shared folder.

    Used before iterative work (model fits, repeated scans) so that a lost executor
    recomputes from the checkpoint rather than from the raw extracts.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/checkpoints")
    return df.checkpoint(eager=True)


#: Partitions up to which a layout keeps to its rows per partition.
FEW_PARTITIONS = 16


def layout_partitions(rows: int, rows_per_partition: int) -> int:
    """Partitions of a training set: beyond ``FEW_PARTITIONS`` they get up to ten times as many rows.

    A fit passes over its rows hundreds of times, each time with one task a partition. With more rows in each, large
    sets spend that time on sums and not on starting tasks.
    """
    needed = max(1, -(-rows // rows_per_partition))
    return max(min(needed, FEW_PARTITIONS), -(-needed // 10))


def stable_layout(df: DataFrame, key: str = "patient_id", rows_per_partition: int = 10_000, stored: bool = False) -> DataFrame:
    """``df`` checkpointed in a layout that depends only on its rows.

    Model fits draw per-partition random numbers and sum in partition order, so the same
    rows in another order can give another model. Rows coming out of a shuffle have no
    fixed order; hash-partitioning by a unique key and sorting inside each partition
    fixes it. The partition count follows from the row count and ``rows_per_partition``
    alone, so the session's settings do not change a model. Lower it for more parallel fits.
    ``stored`` rows come straight from a written table and are counted there, not in a copy.
    """
    df = df if stored else cut_lineage(df)
    partitions = layout_partitions(df.count(), rows_per_partition)
    return cut_lineage(df.repartition(partitions, key).sortWithinPartitions(key))
