"""Connected components of links between documents, as repeated joins.

Union-find on tables: every node is hooked to its smallest neighbour, the hooks are
followed to their ends by pointer doubling, and the links are redrawn between those ends,
until no link joins two different ones. Tables shrink from round to round, every round
is written to the shared folder, and no component has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortml.session import job_folder


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written as a table and read again, so that later steps never repeat its work."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def follow(parents: DataFrame, folder: str, name: str) -> DataFrame:
    """Replace each node's parent (a smaller node) by the end of its chain of parents."""
    for step in range(64):
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        parents = stored(
            parents.join(up, "parent", "left").select(
                "node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")
            ),
            folder,
            f"{name}-{step}",
        )
        if parents.where("moved").isEmpty():
            break
        parents = parents.drop("moved")
    return parents.select("node", "parent")


def components(links: DataFrame, folder: str | None = None) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``); the root is its component's smallest node.

    Links to itself, repeated links and links with a null end are ignored.
    """
    folder = folder or job_folder(links.sparkSession, "components")
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), folder, "links-0")
    total = None
    for turn in range(1, 64):
        if links.isEmpty():
            break
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")).where("parent < node")
        # Many nodes can hook to one. Stored, the hooks are plain rows, which a skewed join can split.
        ends = follow(stored(hooks, folder, f"hooks-{turn}"), folder, f"ends-{turn}")
        if total is None:
            total = ends
        else:
            later = ends.select(F.col("node").alias("parent"), F.col("parent").alias("end"))
            merged = total.join(later, "parent", "left").select("node", F.coalesce("end", "parent").alias("parent"))
            total = stored(merged.union(ends), folder, f"total-{turn}")
        for side in ("a", "b"):
            end = ends.select(F.col("node").alias(side), F.col("parent").alias("end"))
            links = links.join(end, side, "left").withColumn(side, F.coalesce("end", side)).drop("end")
        links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), folder, f"links-{turn}")
    if total is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = total.select(F.col("parent").alias("node")).distinct()
    return total.union(roots.select("node", F.col("node").alias("parent"))).groupBy("node").agg(F.min("parent").alias("root"))
