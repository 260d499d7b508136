"""Feature statistics, z-scores and packing into one array column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vecflow.functions.columns import col


def moments(features: Sequence[str], among: Column | None = None) -> Column:
    """One aggregate with an entry (feature, n, mean, stddev) for each feature.

    Only rows where ``among`` holds are counted; the sample standard deviation is null for
    fewer than two rows."""
    chosen = F.lit(True) if among is None else among
    return F.array(*[F.struct(F.lit(name).alias("feature"), F.count_if(chosen).alias("n"), F.avg(F.when(chosen, col(name))).alias("mean"),
                              F.stddev_samp(F.when(chosen, col(name))).alias("stddev")) for name in features])


@dataclass(frozen=True)
class Scaling:
    """Measured features, ready to turn rows into z-scores.

    A feature without spread (constant, or a single row) is only centred."""

    measured: tuple[Row, ...]

    @property
    def rows(self) -> int:
        return self.measured[0]["n"]

    def scores(self) -> list[Column]:
        """A z-score column for every feature, under its name."""
        spread = {m["feature"]: m["stddev"] if (m["stddev"] or 0) > 0 else 1.0 for m in self.measured}
        return [((col(m["feature"]) - F.lit(m["mean"])) / F.lit(spread[m["feature"]])).alias(m["feature"]) for m in self.measured]

    def vector(self) -> Column:
        """All z-scores in one array<double>, in the order of the features."""
        return F.array(*[score.cast("double") for score in self.scores()])


def standardize(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """z-scores over all rows: one aggregate whose single row reaches the driver, then a map-only pass."""
    return df.select(*map(col, keep), *Scaling(tuple(df.agg(moments(features)).first()[0])).scores())


def pack(df: DataFrame, cols: Sequence[str], name: str = "features", keep: Sequence[str] = ()) -> DataFrame:
    """Columns packed into one array<double> in list order (nulls stay inside)."""
    return df.select(*[col(k) for k in keep], F.array(*[col(c).cast("double") for c in cols]).alias(name))


def unpack_positions(df: DataFrame, column: str = "features", keep: Sequence[str] = ()) -> DataFrame:
    """One row per array element: ``keep`` columns, pos, value."""
    return df.select(*[col(k) for k in keep], F.posexplode(col(column)).alias("pos", "value"))
