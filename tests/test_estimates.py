"""Approximate, sampled and learned outputs checked by their stated laws on
held-out data or exact recomputation."""

import collections

import pytest
from pyspark.sql import functions as F

from wardline.plans import learning, sampling
from wardline.plans.reports import encounter_wait_detail
from wardline.sources.tables import Tables


@pytest.mark.parametrize("which", ["sf_small", "sf_large", "odd_dir"])
def test_wait_quantiles_rank_bounds(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    waits = collections.defaultdict(list)
    for r in encounter_wait_detail(t).where("wait_min >= 0").collect():
        waits[r["unit_id"]].append(r["wait_min"])
    got = {r["unit_id"]: r for r in sampling.approx_wait_quantiles(t.encounter, t.encounter_procedure).collect()}
    assert set(got) == set(waits)
    for u, ws in waits.items():
        n = len(ws)
        assert got[u]["n"] == n
        values = sorted(set(ws))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target, tol = q * n, 0.01 * n
            v = got[u][col]
            le = sum(1 for w in ws if w <= v)
            lt = sum(1 for w in ws if w < v)
            assert v in ws and lt <= target + tol and le >= target - tol, (u, col, lt, le, n)
            strict_possible = any(abs(sum(1 for w in ws if w <= x) - target) <= tol for x in values)
            if strict_possible:
                assert abs(le - target) <= tol, (u, col, le, n)


@pytest.mark.parametrize("which", ["sf_small", "sf_large", "odd_dir"])
def test_distinct_patients_within_bounds(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    exact = {(r[0], r[1]): r[2] for r in t.encounter.groupBy(
        "unit_id", F.date_format("arrived_at", "yyyy-MM")).agg(F.count_distinct("patient_id")).collect()}
    got = {(r[0], r[1]): r[2] for r in sampling.approx_distinct_patients(t.encounter).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert (got[k] == e) if e <= 100 else abs(got[k] - e) <= 0.05 * e


@pytest.mark.parametrize("which", ["sf_small", "sf_large", "odd_dir"])
def test_heavy_procedures_thresholds(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    per = collections.Counter()
    unit_of = {r[0]: r[1] for r in t.encounter.select("encounter_id", "unit_id").collect()}
    for r in t.encounter_procedure.select("encounter_id", "procedure_id").collect():
        if r[0] in unit_of:
            per[(unit_of[r[0]], r[1])] += 1
    totals = collections.Counter()
    for (u, _), n in per.items():
        totals[u] += n
    got = {(r[0], r[1]): r[2] for r in sampling.approx_heavy_procedures(t.encounter, t.encounter_procedure).collect()}
    for (u, p), n in per.items():
        if n >= 0.05 * totals[u]:
            assert (u, p) in got
        if n < 0.04 * totals[u]:
            assert (u, p) not in got
    for k, n in got.items():
        assert abs(n - per[k]) <= 0.005 * totals[k[0]]


def test_stratified_sample(spark, sf_small):
    t = Tables(spark, sf_small)
    enc = {r[0]: (r[1], r[2]) for r in t.encounter.select(
        "encounter_id", "unit_id", F.date_format("arrived_at", "yyyy-MM")).collect()}
    sizes = collections.Counter(enc.values())
    s1 = sampling.stratified_review_sample(t.encounter, 5, seed=1).collect()
    ids = [r["encounter_id"] for r in s1]
    assert len(ids) == len(set(ids))
    got = collections.Counter()
    for r in s1:
        assert enc[r["encounter_id"]] == (r["unit_id"], r["month"])
        got[(r["unit_id"], r["month"])] += 1
    assert got == {k: min(5, n) for k, n in sizes.items()}
    again = sampling.stratified_review_sample(t.encounter, 5, seed=1).collect()
    assert sorted(ids) == sorted(r["encounter_id"] for r in again)
    other = sampling.stratified_review_sample(t.encounter, 5, seed=2).collect()
    assert sorted(ids) != sorted(r["encounter_id"] for r in other)


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    ranked = sorted([(p, 1) for p in pos] + [(p, 0) for p in neg])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_duration_prediction_beats_unit_mean(spark, sf_small):
    t = Tables(spark, sf_small)
    pred = {r[0]: r[1] for r in learning.duration_prediction(t.encounter, t.encounter_procedure, t.med_procedure).collect()}
    enc = t.encounter.select("encounter_id", "unit_id", "duration_min").collect()
    assert len(pred) == len(enc) and all(v > 0 for v in pred.values())
    train = [r for r in enc if r[2] is not None and r[2] > 0 and r[0] % 5 != 0]
    test = [r for r in enc if r[2] is not None and r[2] > 0 and r[0] % 5 == 0]
    by_unit = collections.defaultdict(list)
    for r in train:
        by_unit[r[1]].append(r[2])
    glob = sum(r[2] for r in train) / len(train)
    base = sum(abs(r[2] - (sum(by_unit[r[1]]) / len(by_unit[r[1]]) if by_unit[r[1]] else glob)) for r in test) / len(test)
    mae = sum(abs(r[2] - pred[r[0]]) for r in test) / len(test)
    assert mae < base, (mae, base)


def test_features_are_dealt_by_row_count(spark, sf_tiny, monkeypatch):
    """A partition's rows are held in memory while trees are fitted, so more rows take more partitions."""
    monkeypatch.setattr(learning, "PARTITION_ROWS", 50, raising=False)
    t = Tables(spark, sf_tiny)
    feats = learning._materialized_features(t.encounter, t.encounter_procedure, t.med_procedure)
    sizes = [r["count"] for r in feats.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == t.encounter.count() > 500 and max(sizes) <= 100


def test_admission_prediction_auc(spark, sf_small):
    t = Tables(spark, sf_small)
    p = {r[0]: r[1] for r in learning.admission_prediction(t.encounter, t.encounter_procedure, t.med_procedure).collect()}
    enc = t.encounter.select("encounter_id", "admitted_at").collect()
    assert len(p) == len(enc) and all(0.0 <= v <= 1.0 for v in p.values())
    auc = _auc([(p[r[0]], r[1] is not None) for r in enc if r[0] % 5 == 0])
    assert auc >= 0.6, auc


def test_risk_classifier_beats_majority(spark, sf_small):
    t = Tables(spark, sf_small)
    got = {r[0]: r[1] for r in learning.procedure_risk_classifier(t.med_procedure).collect()}
    rows = t.med_procedure.select("procedure_id", "risk").collect()
    assert len(got) == len(rows) and set(got.values()) <= {"LOW", "MEDIUM", "HIGH"}
    train = collections.Counter(r[1] for r in rows if r[0] % 5 != 0)
    top = train.most_common(1)[0][0]
    held = [r for r in rows if r[0] % 5 == 0]
    acc = sum(1 for r in held if got[r[0]] == r[1]) / len(held)
    majority = sum(1 for r in held if r[1] == top) / len(held)
    assert acc > majority, (acc, majority)
