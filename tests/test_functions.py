"""Column helpers against Python statements of the same rule."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from wardline.functions.columns import iso_text, like_contains, ratio_half_away


def _half_away(num: int, den: int, digits: int) -> Decimal:
    q = Decimal(num) / Decimal(den)
    return q.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)  # ROUND_HALF_UP is away from zero


def test_ratio_half_away_matches_decimal(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(-10**12, 10**12), rnd.randint(1, 10**6)) for _ in range(3000)]
    rows += [(n * 2 + 1, 20) for n in range(-50, 50)]  # exact ties at the second decimal
    rows += [(23, 20), (-23, 20), (115, 100), (0, 7)]
    df = spark.createDataFrame(rows, "num long, den long")
    got = df.select("num", "den", ratio_half_away("num", "den", 1).alias("r1"),
                    ratio_half_away("num", "den", 4, as_decimal=(38, 4)).alias("r4")).collect()
    for r in got:
        assert Decimal(repr(r["r1"])) == _half_away(r["num"], r["den"], 1), r
        assert r["r4"] == _half_away(r["num"], r["den"], 4), r
    zero = spark.createDataFrame([(5, 0), (None, 3)], "num long, den long")
    assert [r[0] for r in zero.select(ratio_half_away("num", "den", 1)).collect()] == [None, None]


def test_iso_text_matches_python(spark):
    values = [dt.datetime(2025, 12, 1, 10, 15), dt.datetime(2025, 12, 1, 10, 15, 7, 120),
              dt.datetime(1999, 1, 2, 3, 4, 5, 999999), None]
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    assert [r[0] for r in df.select(iso_text("t")).collect()] == [None if v is None else v.isoformat() for v in values]


def test_like_contains_is_literal(spark):
    df = spark.createDataFrame([("50% off",), ("500 off",), ("a_b",), ("axb",), ("back\\slash",)], "s string")
    hit = lambda needle: sorted(r[0] for r in df.where(F.col("s").like(like_contains(needle))).collect())
    assert hit("0%") == ["50% off"]
    assert hit("a_b") == ["a_b"]
    assert hit("k\\s") == ["back\\slash"]
