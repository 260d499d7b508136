"""Column expressions shared by the jobs. All are native Spark expressions, so
they stay inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_PI = 2.0 * math.pi
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
TWO_POW_32 = 4294967296.0


def col(name: str) -> Column:
    """A column by exact name, even when the name holds '-', '.' or '`'."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_number(c: Column) -> Column:
    """True when a double is neither null nor NaN (Infinity passes)."""
    return c.isNotNull() & ~F.isnan(c)


def parse_number(text: Column) -> Column:
    """Text to double after trimming white space; anything that is no decimal
    number ('', 'N/A', '4,96') becomes null instead of raising an error."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"),
                  trimmed.try_cast("double"))


def cyclic(value: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of a value on a circle of the given period."""
    angle = value.cast("double") * F.lit(TWO_PI / period)
    return F.sin(angle), F.cos(angle)


def hour_of_day(ts: Column) -> Column:
    """Whole hour 0-23 of the stored wall clock (minutes do not matter)."""
    return F.hour(ts)


def weekday_from_sunday(ts: Column) -> Column:
    """0 for Sunday .. 6 for Saturday (Spark's dayofweek is 1 = Sunday)."""
    return F.dayofweek(ts) - F.lit(1)


def cartesian(ra_deg: Column, dec_deg: Column, parallax_mas: Column) -> tuple[Column, Column, Column]:
    """Sky position and parallax to X, Y, Z in parsecs, d = 1000 / parallax (null for parallax 0)."""
    d = F.try_divide(F.lit(1000.0), parallax_mas)
    ra = F.radians(ra_deg)
    dec = F.radians(dec_deg)
    return d * F.cos(dec) * F.cos(ra), d * F.cos(dec) * F.sin(ra), d * F.sin(dec)


def seeded_key(key: Column, seed: Column | int) -> Column:
    """The text '<key>:<seed>' whose md5 drives every seeded choice."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    return F.concat(key.cast("string"), F.lit(":"), seed_col.cast("string"))


def hash_hex(key: Column, seed: Column | int) -> Column:
    """md5 hex of '<key>:<seed>'; ordering by it gives a seeded random order
    that is the same for any partitioning."""
    return F.md5(seeded_key(key, seed))


def hash_uniform(key: Column, seed: Column | int) -> Column:
    """A number in [0, 1): the first 8 hex digits of md5('<key>:<seed>') / 2^32."""
    head = F.substring(hash_hex(key, seed), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(TWO_POW_32)


def vector_ok(v: Column, dim: int, reject_infinite: bool = False) -> Column:
    """Not null, exactly ``dim`` elements, none null or NaN (and none infinite
    when asked). Evaluates to false, never null."""
    if reject_infinite:
        good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x)
                        & (F.abs(x.cast("double")) != F.lit(float("inf"))))
    else:
        good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x))
    return F.coalesce(v.isNotNull() & (F.size(v) == F.lit(dim)) & good, F.lit(False))


def to_double_array(v: Column) -> Column:
    return F.transform(v, lambda x: x.cast("double"))


def distance(a: Column, b: Column, metric: str = "euclidean") -> Column:
    """Distance between two array<double> columns of equal length."""
    if metric in ("euclidean", "sqeuclidean"):
        sq = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, t: s + t)
        return F.sqrt(sq) if metric == "euclidean" else sq
    if metric == "manhattan":
        return F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0.0), lambda s, t: s + t)
    if metric == "cosine":
        dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, t: s + t)
        na = F.aggregate(a, F.lit(0.0), lambda s, x: s + x * x)
        nb = F.aggregate(b, F.lit(0.0), lambda s, x: s + x * x)
        return F.lit(1.0) - dot / (F.sqrt(na) * F.sqrt(nb))
    raise ValueError(f"unknown distance metric: {metric}")


def sum_columns(cols: Sequence[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out
