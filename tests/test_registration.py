"""Registration and line parsing against a plain-Python statement of the rules."""

import datetime as dt

from pyspark.sql import Row

from wardline.plans import registration, writes
from wardline.sources.schemas import SCHEMAS
from wardline.sources.tables import Tables
from tests import brute


def _ids(df, col):
    return {r[0] for r in df.select(col).collect()}


def _expected_reasons(spark, data_dir):
    t = Tables(spark, data_dir)
    known = dict(patients=_ids(t.patient, "person_id"), residents=_ids(t.resident, "professional_id"),
                 preceptors=_ids(t.preceptor, "professional_id"), units=_ids(t.care_unit, "unit_id"),
                 catalog=_ids(t.med_procedure, "procedure_id"))
    reqs = {}
    for r in t.encounter_intake.collect():
        reqs.setdefault(r["request_id"], r.asDict())
    return t, {rid: brute.assess(r, **known) for rid, r in reqs.items()}, reqs


def _check(spark, data_dir):
    t, want, reqs = _expected_reasons(spark, data_dir)
    res = registration.register_encounters(t.encounter_intake, t.encounter, t.patient, t.resident, t.preceptor,
                                           t.care_unit, t.med_procedure, t.encounter_procedure)
    got = {r["request_id"]: r for r in res.report.collect()}
    assert set(got) == set(want)
    bad = {k: (got[k]["reason"], want[k]) for k in want if got[k]["reason"] != want[k]}
    assert not bad, list(bad.items())[:5]
    top = t.encounter.agg({"encounter_id": "max"}).collect()[0][0]
    accepted = sorted(k for k, v in want.items() if v is None)
    assert [got[k]["encounter_id"] for k in accepted] == list(range(top + 1, top + 1 + len(accepted)))
    for k, r in got.items():
        n = len(brute.parse_list(reqs[k]["procedures_json"])) if want[k] is None else 0
        assert r["n_procedures"] == n and (r["outcome"] == "accepted") == (want[k] is None)
    # accepted requests write exactly their lines; rejections carry a detail
    rows = res.tables["encounter_procedure_appended"].count()
    assert rows == sum(r["n_procedures"] for r in got.values())
    rej = res.tables["registration_rejections"].collect()
    assert len(rej) == sum(1 for v in want.values() if v) and all(r["detail"] for r in rej)
    audit = res.tables["encounter_audit_appended"].collect()
    assert len(audit) == len(accepted) and all(a["before_json"] is None for a in audit)


def test_register_matches_rules_generated(spark, sf_small):
    _check(spark, sf_small)


def test_register_matches_rules_odd(spark, odd_dir):
    _check(spark, odd_dir)


def test_register_each_reason(spark):
    # Made-up requests, one per rule, against a made-up two-row world.
    T = dt.datetime(2025, 12, 1, 10, 0)
    frames = {
        "patient": spark.createDataFrame([(1, None, None, None)], SCHEMAS["patient"]),
        "resident": spark.createDataFrame([(2, "R1")], SCHEMAS["resident"]),
        "preceptor": spark.createDataFrame([(3, "Doctor")], SCHEMAS["preceptor"]),
        "care_unit": spark.createDataFrame([(4, "Ward A", "Ward", 10)], SCHEMAS["care_unit"]),
        "med_procedure": spark.createDataFrame([(5, "C5", "Suture", 10, "HIGH", None),
                                                (6, "C6", "Drain", 10, "MEDIUM", None)], SCHEMAS["med_procedure"]),
        "encounter": spark.createDataFrame([(100, T, 10, 1, 2, 3, 4, None, None)], SCHEMAS["encounter"]),
    }
    ok = '[{"procedure_id": 5, "started_at": "2025-12-01T10:05:00"}, {"procedure_id": "6", "quantity": 2}]'
    cases = [
        (1, None, 10, 1, 2, 3, 4, ok, "arrival_null"),
        (2, T, 0, 1, 2, 3, 4, ok, "bad_duration"),
        (3, T, None, 9, 2, 3, 4, ok, "unknown_patient"),
        (4, T, 10, None, 2, 3, 4, ok, "unknown_patient"),
        (5, T, 10, 1, 9, 3, 4, ok, "unknown_resident"),
        (6, T, 10, 1, 2, 9, 4, ok, "unknown_preceptor"),
        (7, T, 10, 1, 2, 3, None, ok, "unknown_unit"),
        (8, T, 10, 1, 2, 3, 4, '{"procedure_id": 5}', "not_array"),
        (9, T, 10, 1, 2, 3, 4, "[{", "not_array"),
        (10, T, 10, 1, 2, 3, 4, None, "not_array"),
        (11, T, 10, 1, 2, 3, 4, "[]", "empty_list"),
        (12, T, 10, 1, 2, 3, 4, '[{"procedure_id": "x5"}]', "bad_element"),
        (13, T, 10, 1, 2, 3, 4, '[5]', "bad_element"),
        (14, T, 10, 1, 2, 3, 4, '[{"quantity": 1}]', "bad_element"),
        (15, T, 10, 1, 2, 3, 4, '[{"procedure_id": 7}]', "unknown_procedure"),
        (16, T, 10, 1, 2, 3, 4, '[{"procedure_id": 5}, {"procedure_id": "5"}]', "duplicate_procedure"),
        (17, T, 10, 1, 2, 3, 4, '[{"procedure_id": 5, "started_at": "2025-12-01T09:59:59"}]', "started_before_arrival"),
        (18, T, 10, 1, 2, 3, 4, '[{"procedure_id": 5, "quantity": 0}]', "bad_quantity"),
        (19, T, 10, 1, 2, 3, 4, '[{"procedure_id": 5, "actual_min": "abc"}]', "bad_value"),
        (20, T, 10, 1, 2, 3, 4, ok, None),
        (21, T, None, 1, 2, 3, 4, '[{"procedure_id": 6}]', None),
    ]
    intake = spark.createDataFrame(
        [Row(request_id=c[0], received_at=T, arrived_at=c[1], duration_min=c[2], patient_id=c[3], resident_id=c[4],
             preceptor_id=c[5], unit_id=c[6], procedures_json=c[7]) for c in cases] +
        [Row(request_id=20, received_at=T, arrived_at=T, duration_min=10, patient_id=1, resident_id=2,
             preceptor_id=3, unit_id=4, procedures_json=ok)],  # a delivered copy
        SCHEMAS["encounter_intake"])
    t = Tables.of(spark, frames)
    res = registration.register_encounters(intake, t.encounter, t.patient, t.resident, t.preceptor, t.care_unit,
                                           t.med_procedure)
    got = {r["request_id"]: (r["reason"], r["encounter_id"], r["n_procedures"]) for r in res.report.collect()}
    assert {k: v[0] for k, v in got.items()} == {c[0]: c[8] for c in cases}
    assert got[20][1:] == (101, 2) and got[21][1:] == (102, 1)
    lines = {(r["encounter_id"], r["procedure_id"]): (r["quantity"], r["billed"])
             for r in res.tables["encounter_procedure_appended"].collect()}
    assert lines == {(101, 5): (1, False), (101, 6): (2, False), (102, 6): (1, False)}


def test_intake_lines_match_parser(spark, odd_dir):
    t = Tables(spark, odd_dir)
    got = {(r["request_id"], r["position"]): r for r in registration.intake_procedure_lines(t.encounter_intake).collect()}
    want = {}
    for r in t.encounter_intake.dropDuplicates(["request_id"]).collect():
        items = brute.parse_list(r["procedures_json"])
        for i, e in enumerate(items or [], start=1):
            want[(r["request_id"], i)] = brute.line(e)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g["element_ok"] == (w[0] and w[7]), (k, g, w)
        if g["element_ok"]:
            assert (g["procedure_id"], g["quantity"], g["actual_min"], g["started_at"], g["billed"]) == \
                (w[1], w[2], w[3], w[4], w[6]), (k, g, w)


def test_next_keys_are_dense_and_after_max(spark, sf_small):
    t = Tables(spark, sf_small)
    keys = [r["new_key"] for r in writes.next_keys(t.encounter_intake, t.encounter).orderBy("request_id").collect()]
    top = t.encounter.agg({"encounter_id": "max"}).collect()[0][0]
    assert keys == list(range(top + 1, top + 1 + len(keys)))
