"""How far two groupings of the same points agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def adjusted_rand(counts: DataFrame, a: str, b: str) -> DataFrame:
    """One row: n_points and adjusted_rand of the groupings in columns ``a`` and ``b``.

    ``counts`` has the number of points ``n`` for each combination of groups; null is no group.
    1 means equal up to names, 0 what chance would give. Null for fewer than two points, and where both
    groupings put all points together or each apart."""
    pairs = F.col("n") * (F.col("n") - 1) / 2
    of = lambda level, value: F.coalesce(F.sum(F.when(F.col("level") == level, value)), F.lit(0))
    sizes = counts.where(F.col(a).isNotNull() & F.col(b).isNotNull()).cube(a, b).agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    sums = sizes.agg(of(0, pairs).alias("both"), of(1, pairs).alias("a"), of(2, pairs).alias("b"), of(3, pairs).alias("every"), of(3, F.col("n")).alias("n_points"))
    chance = F.try_divide("a", "every") * F.col("b")
    return sums.select("n_points", F.try_divide(F.col("both") - chance, (F.col("a") + F.col("b")) / 2 - chance).alias("adjusted_rand"))
