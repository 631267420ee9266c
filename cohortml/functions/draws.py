"""Key-hashed pseudo-random draws.

A draw is a function of a seed text and a row key only, so it repeats for the same seed
and data, does not depend on row order or partitioning, and a key's draw never changes
when other keys are added. ``Dataset.sample`` has none of these properties.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def uniform(key: str | Column, seed: int | str, stream: str = "") -> Column:
    """A value in [0, 1) from the first 32 bits of md5(seed[.stream] ':' key).

    Different ``stream`` names give independent draws for the same seed and key.
    """
    key = F.col(key) if isinstance(key, str) else key
    seed_text = f"{seed}.{stream}" if stream else f"{seed}"
    digest = F.md5(F.concat(F.lit(seed_text + ":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_32)


def poisson_cdf(mean: float, upto: int) -> list[float]:
    """Cumulative probabilities P(X <= k) of a Poisson law, for k = 0..upto."""
    term, total, out = math.exp(-mean), 0.0, []
    for k in range(upto + 1):
        total += term
        out.append(total)
        term *= mean / (k + 1)
    return out


def poisson_count(u: Column, mean: float = 1.0, upto: int = 12) -> Column:
    """Inverse-CDF Poisson count from a uniform draw ``u`` (as an int)."""
    expr = None
    for k, p in enumerate(poisson_cdf(mean, upto)):
        expr = (F.when if expr is None else expr.when)(u < p, F.lit(k))
    return expr.otherwise(F.lit(upto + 1))
