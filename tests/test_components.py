"""Connected components on made-up graphs: long chains, stars, isolated pairs."""

import random

from wardline.operators.components import connected_components
from tests import brute


def test_chain_star_and_pairs(spark):
    edges = [(i, i + 1) for i in range(400)]            # a long chain 0..400
    edges += [(1000, 1000 + k) for k in range(1, 60)]     # a star around 1000
    edges += [(5000 + 2 * k, 5001 + 2 * k) for k in range(30)]  # isolated pairs
    edges += [(7, 7)]                                      # a self loop
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["label"] for r in connected_components(df).collect()}
    assert got == brute.components(edges)


def test_long_chain_with_shuffled_ids_is_one_component(spark):
    ids = list(range(5000))
    random.Random(5).shuffle(ids)
    df = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    assert {r["label"] for r in connected_components(df).collect()} == {0}


def test_stars_take_no_further_round(spark, monkeypatch):
    df, cuts = spark.createDataFrame([(1, 2), (1, 3), (4, 9), (5, 5)], "src long, dst long"), []
    kind, checkpoint = type(df), type(df).checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self, *a: (cuts.append(1), checkpoint(self, *a))[1])
    assert {r["node"]: r["label"] for r in connected_components(df).collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 9: 4, 5: 5}
    assert len(cuts) == 1
