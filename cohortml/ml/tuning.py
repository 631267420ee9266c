"""Grid search by k-fold cross-validated AUROC over explicit folds.

Folds come from ``operators.sampling.fold_assignment`` (balanced within each class), so
every fit sees the same, reproducible folds. All held-out scores of all grid points are
evaluated together in one distributed AUROC computation; only one mean per grid point
reaches the driver to pick the winner.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortml.operators.metrics import auroc_by
from cohortml.session import cut_lineage, stable_layout

# fit(rows, params) returns a scorer: scorer(rows) -> DataFrame with label and score.
Fitter = Callable[[DataFrame, dict], Callable[[DataFrame], DataFrame]]


@dataclass
class Search:
    grid: list[dict]
    mean_auroc: list[float | None]
    chosen: int

    @property
    def best(self) -> dict:
        return self.grid[self.chosen]


def cross_validate(
    data: DataFrame, folds: DataFrame, grid: list[dict], fit: Fitter, k: int = 3, parallelism: int = 4
) -> Search:
    """Mean held-out AUROC per grid point; the first best point is chosen.

    ``data`` holds the training rows; ``folds`` maps ``patient_id`` to ``fold``. A fold
    lacking a class has a null AUROC, and so has the mean of its grid point.
    """
    rows = stable_layout(data.join(folds.select("patient_id", "fold"), "patient_id", "inner"))
    jobs = [(g, f) for g in range(len(grid)) for f in range(k)]

    def run(job):
        g, f = job
        scorer = fit(rows.filter(F.col("fold") != f).drop("fold"), grid[g])
        held = scorer(rows.filter(F.col("fold") == f).drop("fold"))
        return held.select(F.lit(g).alias("grid"), F.lit(f).alias("fold"), "label", "score")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(run, jobs))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    scored = cut_lineage(scored)
    means = {
        r["grid"]: r["mean_auroc"]
        for r in auroc_by(scored, ["grid", "fold"], "score").groupBy("grid").agg(F.when(F.count("auroc") == k, F.avg("auroc")).alias("mean_auroc")).collect()
    }
    values = [means.get(g) for g in range(len(grid))]
    chosen = max(range(len(grid)), key=lambda g: (values[g] if values[g] is not None else float("-inf"), -g))
    return Search(grid, values, chosen)
