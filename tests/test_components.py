import random

from stratum.operators.components import connected_components


def test_long_chains_and_random_graphs(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(130)] + [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(150)]
    links += [(500, 500), (600, 601), (601, 600)]
    group = {}
    for a, b in links:
        low, high = sorted((group.setdefault(a, a), group.setdefault(b, b)))
        group = {k: low if v == high else v for k, v in group.items()}
    rng.shuffle(links)
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: v for k, v in group.items() if k != v}
