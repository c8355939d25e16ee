"""Rounding, sums, JSON lists, snapshots and windows at sizes and texts the small tables don't hold (all rows made up)."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from wardline.functions.columns import ratio_half_away
from wardline.functions.procedure_json import parse_lines
from wardline.plans import sampling
from wardline.sources.snapshots import committed_versions, read_snapshot_table, write_snapshot


def test_rounding_is_exact_for_large_counts(spark):
    rng = random.Random(1)
    pairs = [(150000, 3000001)] + [(rng.randrange(-10**15, 10**15), rng.randrange(10**6, 10**12)) for _ in range(300)]
    pairs += [(5 * k, 10 * k * 10) for k in (10**6 + 1, 10**9 + 7)]  # exact halves
    got = spark.createDataFrame(pairs, "a long, b long").select("a", "b", ratio_half_away("a", "b", 1).alias("r")).collect()
    with decimal.localcontext(prec=60):
        for r in got:
            want = (decimal.Decimal(r["a"]) / r["b"]).quantize(decimal.Decimal("0.1"), decimal.ROUND_HALF_UP)
            assert r["r"] == float(want), r


@pytest.mark.parametrize("text, ok", [
    ('[{"procedure_id": 5}]', [True]), ("[{'procedure_id': 5}]", None), ('[{"procedure_id": 5}] junk', None),
    ('["{\\"procedure_id\\": 5}"]', [False]), ("[1],[2]", None), ("[]", []), ('[null, {"procedure_id": "7"}]', [False, True]), (None, None)])
def test_procedure_lists_are_read_strictly(spark, text, ok):
    lines = spark.createDataFrame([(text,)], "t string").select(parse_lines(F.col("t")).alias("x")).collect()[0]["x"]
    assert (None if lines is None else [e["element_ok"] for e in lines]) == ok


def test_small_patient_counts_are_exact(spark):
    rows = spark.range(300_000).select((F.col("id") % 3000).alias("unit_id"), F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("arrived_at"),
                                       F.col("id").alias("patient_id"))
    assert [r[0] for r in sampling.approx_distinct_patients(rows).select("patients").distinct().collect()] == [100]


def test_later_version_leaves_other_tables_readable(spark, scratch):
    one, two = spark.range(3), spark.range(5)
    first = write_snapshot(spark, scratch, {"person": one, "encounter": one})
    write_snapshot(spark, scratch, {"encounter": two})
    assert read_snapshot_table(spark, scratch, "person").count() == 3
    assert read_snapshot_table(spark, scratch, "encounter").count() == 5
    assert read_snapshot_table(spark, scratch, "encounter", first).count() == 3


def test_storage_errors_are_raised(spark):
    with pytest.raises(Exception, match="(?i)scheme|filesystem"):
        committed_versions(spark, "nostore://there/x").count()
