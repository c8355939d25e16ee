"""Dense key numbering over many partitions, with and without a base."""

import random

from wardline.operators.keys import dense_rank_keys


def test_dense_ranks_over_many_partitions(spark):
    rnd = random.Random(11)
    ids = rnd.sample(range(10**12), 20000)
    df = spark.createDataFrame([(i,) for i in ids], "request_id long").repartition(37)
    base = spark.createDataFrame([(1000,)], "base long")
    got = {r["request_id"]: r["k"] for r in dense_rank_keys(df, "request_id", "k", base=base).collect()}
    assert got == {i: 1000 + n for n, i in enumerate(sorted(ids), start=1)}


def test_empty_input_and_missing_base(spark):
    empty = spark.createDataFrame([], "request_id long")
    assert dense_rank_keys(empty, "request_id", "k").count() == 0
    one = spark.createDataFrame([(5,), (3,)], "request_id long")
    nobase = spark.createDataFrame([(None,)], "base long")
    assert sorted((r[0], r[1]) for r in dense_rank_keys(one, "request_id", "k", base=nobase).collect()) == [(3, 1), (5, 2)]
