from math import isclose

from vecflow.operators.agreement import adjusted_rand


def score(spark, rows):
    return tuple(adjusted_rand(spark.createDataFrame(rows, "a string, b int, n bigint"), "a", "b").first())


def test_adjusted_rand(spark):
    assert score(spark, [("x", 1, 3), ("y", 2, 4)]) == (7, 1.0)
    # 15 pairs of points: 1 together in both, 4 in a, 3 in b
    n, value = score(spark, [("x", 1, 2), ("x", 2, 1), ("y", 2, 1), ("y", 3, 1), ("z", 3, 1), (None, 1, 9), ("x", None, 9)])
    assert n == 6
    both, a, b = 1, 3 + 1, 1 + 1 + 1
    assert isclose(value, (both - a * b / 15) / ((a + b) / 2 - a * b / 15))


def test_undefined(spark):
    assert score(spark, []) == (0, None)
    assert score(spark, [("x", 1, 1)]) == (1, None)
    assert score(spark, [("x", 1, 5)]) == (5, None)
