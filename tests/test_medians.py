import numpy as np

from vecflow.operators.kmeans import first_vectors, lloyd


def table(spark, X, parts=3):
    return spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(X)], "key bigint, vec array<double>").repartition(parts)


def test_spherical_kmeans_by_hand(spark):
    points = table(spark, [[1, 0], [0, 5], [30, 40], [0.04, 0.03]])
    labels, centres = lloyd(points, "key", np.array([[2.0, 0.0], [0.0, 1.0]]), 5, metric="cosine")
    # directions 0, 90, 53 and 37 degrees: two and two
    s, c = np.sqrt(0.9), np.sqrt(0.1)
    assert np.allclose(centres, [[s, c], [c, s]])
    assert {r.key: (r.cluster, round(1 - r.d2 / 2, 9)) for r in labels.collect()} == \
        {0: (0, round(s, 9)), 1: (1, round(s, 9)), 2: (1, round(0.6 * c + 0.8 * s, 9)), 3: (0, round(0.8 * s + 0.6 * c, 9))}


def test_first_vectors_skip_repeated_keys(spark):
    rows = spark.createDataFrame([(3, [3.0]), (1, [1.0]), (1, [1.0]), (None, [9.0]), (2, [2.0]), (1, [1.0])], "key bigint, vec array<double>")
    assert first_vectors(rows, "key", 3).tolist() == [[1.0], [2.0], [3.0]]
