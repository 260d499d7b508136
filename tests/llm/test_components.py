import random

from vecflow.llm.components import components


def test_components(spark):
    rng = random.Random(12)
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(900, k) for k in range(901, 960)]
    loose = [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    links = chain + star + loose + loose[:5] + [(5, 5)]
    root = {}
    for a, b in links:
        for x in (a, b) if a != b else ():
            root.setdefault(x, x)
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    assert {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()} == root
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
