"""Connected components of links that shrink in every round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecflow.session import run_dir


def components(links: DataFrame) -> DataFrame:
    """id and component (its smallest id) of every end of the links (a, b).

    In each round every node moves onto the neighbour that a random order puts first, if
    that one comes before itself. Links follow their ends, and those that fall together or
    into one node are gone, so a star of a million links is a single node after three
    rounds, and of a chain at least a third of the nodes goes each time."""
    folder = run_dir(links.sparkSession, "components")

    def written(rows: DataFrame, name: str) -> DataFrame:
        """A table of its own for each round: a checkpoint would keep the conditions that hold for
        its rows, and the optimizer's list of those doubles with every round."""
        rows.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")

    def cleaned(rows: DataFrame, a: str, b: str, name: str) -> DataFrame:
        """Each link once, the smaller end first, without loops."""
        return written(rows.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), name)

    links = cleaned(links, "a", "b", "links")
    moved, turn = None, 0
    while moved is None or links.limit(1).count():
        draw = lambda c: F.xxhash64(c, F.lit(turn))
        both = links.select(F.explode(F.array(F.struct(F.col("a").alias("i"), F.col("b").alias("j")), F.struct(F.col("b").alias("i"), F.col("a").alias("j")))).alias("x"))
        steps = written(both.groupBy(F.col("x.i").alias("at")).agg(F.min(F.struct(draw(F.col("x.j")).alias("draw"), F.col("x.j").alias("j"))).alias("first")) \
            .select("at", F.when(F.col("first.draw") < draw(F.col("at")), F.col("first.j")).otherwise(F.col("at")).alias("to")), f"steps{turn}")
        moved = steps.select(F.col("at").alias("id"), F.col("to").alias("root")) if moved is None else \
            written(moved.join(steps, moved["root"] == steps["at"], "left").select("id", F.coalesce("to", "root").alias("root")), f"moved{turn}")
        links = cleaned(links.join(steps.toDF("a", "new_a"), "a").join(steps.toDF("b", "new_b"), "b"), "new_a", "new_b", f"links{turn}")
        turn += 1
    least = moved.groupBy("root").agg(F.min("id").alias("component"))
    return moved.join(least, "root").select("id", "component")
