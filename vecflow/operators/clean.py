"""Row filters of the preparation jobs and their audit counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecflow.functions.columns import col, is_number, sum_columns, vector_ok


def all_numbers(cols: Sequence[str]) -> Column:
    """True when none of the columns is null or NaN (Infinity passes)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_number(col(c))
    return cond


def drop_invalid(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any listed column."""
    return df.where(all_numbers(cols))


def open_interval(c: Column, lo: float, hi: float) -> Column:
    """lo < c < hi with both bounds strict."""
    return (c > F.lit(lo)) & (c < F.lit(hi))


def between_open(df: DataFrame, name: str, lo: float, hi: float) -> DataFrame:
    return df.where(open_interval(col(name), lo, hi))


def clean_vectors(df: DataFrame, column: str, dim: int, keep: Sequence[str] = (),
                  out: str = "emb", reject_infinite: bool = False) -> DataFrame:
    """Keep rows whose vector has exactly ``dim`` elements, none null or NaN;
    the vector is passed on as array<float> under the name ``out``."""
    v = col(column)
    return (df.where(vector_ok(v, dim, reject_infinite))
            .select(*[col(k) for k in keep], v.cast("array<float>").alias(out)))


def audit_row(df: DataFrame, kept: Column, dataset: str) -> DataFrame:
    """One row (dataset, input_rows, kept_rows, dropped_rows) in one pass."""
    agg = df.agg(F.count(F.lit(1)).alias("input_rows"),
                 F.coalesce(F.sum(F.when(kept, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("kept_rows"))
    return agg.select(F.lit(dataset).alias("dataset"), "input_rows", "kept_rows",
                      (F.col("input_rows") - F.col("kept_rows")).alias("dropped_rows"))


def count_flags(flags: Sequence[Column]) -> Column:
    return sum_columns([F.when(f, 1).otherwise(0) for f in flags])
