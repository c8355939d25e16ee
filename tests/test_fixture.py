"""Known answers on the hand-made clinic, and behaviour cases of the writes."""

import datetime as dt
import decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from wardline.plans import changes, registration, reports, roster, writes
from wardline.sources.schemas import SCHEMAS
from tests.fixture import fixture_tables


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_resident_reports(spark):
    t = fixture_tables(spark)
    assert rows(reports.resident_ranking(t), "resident_id", "n") == [(11, 3), (12, 2), (13, 2), (14, 2), (15, 1)]
    assert rows(reports.resident_mean_duration(t), "resident_id", "n", "mean_duration") == [
        (11, 3, 45.0), (12, 2, 32.5), (13, 2, 32.5), (14, 2, 52.5), (15, 1, 20.0)]
    assert rows(reports.busy_preceptors(t, 2025, 5, 5), "preceptor_id", "n") == [(6, 6)]
    assert rows(reports.roster_load(t), "unit_id", "resident_id", "n") == [
        (1, 11, 1), (1, 12, 2), (2, 13, 1), (2, 14, 1), (3, 15, 1)]
    assert rows(reports.high_risk_share(t), "resident_id", "n", "pct_high") == [
        (11, 4, 0.0), (12, 4, 25.0), (13, 3, 33.3), (14, 2, 100.0), (15, 1, 0.0)]
    assert rows(reports.residents_without_doctor(t), "resident_id", "residency_year", "preceptor_id", "degree") == [
        (13, "R2", 7, "Master")]


def test_patient_and_unit_reports(spark):
    t = fixture_tables(spark)
    assert rows(reports.patients_without_high_risk(t), "person_id") == [(3,), (5,)]
    assert rows(reports.unit_mean_wait(t), "unit_id", "n", "mean_wait_min") == [
        (1, 3, 13.3), (2, 3, 25.0), (3, 2, 15.0), (4, 2, 15.0)]
    assert reports.current_inpatients(t).count() == 0
    assert rows(reports.monthly_unit_stats(t), "month", "unit_id", "n", "mean_duration", "top_procedure") == [
        ("2025-05", 1, 3, 38.3, "Blood draw"), ("2025-05", 2, 3, 43.3, "Blood draw"),
        ("2025-05", 3, 2, 47.5, "Administer medication"), ("2025-05", 4, 2, 25.0, "Administer medication")]
    assert rows(reports.preceptors_of_fans(t), "preceptor_id") == [(6,), (9,), (10,)]
    assert rows(reports.last_encounter(t), "patient_id", "encounter_id", "procedures") == [
        (1, 10, "Administer medication"), (2, 7, "Drain abscess, Suture simple"), (3, 8, "Blood draw"),
        (4, 9, "Intubation"), (5, 6, "Change dressing")]
    assert roster.roster_overlaps(t.roster).count() == 0


def test_stages_of_changes(spark):
    """Insert an encounter, delete an unbilled row, reclassify risk, then admit."""
    t = fixture_tables(spark)
    assert {r[0]: float(r[1]) for r in writes.procedure_observed_mean(t.med_procedure, t.encounter_procedure)
            .report.select("procedure_id", "observed_mean_min").collect()} == {
        1: 23.5, 2: 11.0, 3: 5.5, 4: 32.0, 5: 42.0, 6: 38.0, 7: 16.0, 8: 27.0}
    extra = spark.createDataFrame([(11, dt.datetime(2025, 5, 28, 9, 30), 40, 1, 11, 6, 1, None, None)],
                                  SCHEMAS["encounter"])
    deletion = spark.createDataFrame([(1, 7)], "encounter_id bigint, procedure_id bigint")
    ep1 = writes.delete_unbilled(t.encounter_procedure, deletion).tables["encounter_procedure"]
    s1 = fixture_tables(spark, {"encounter": t.encounter.unionByName(extra), "encounter_procedure": ep1})
    assert rows(reports.resident_mean_duration(s1), "resident_id", "n", "mean_duration")[0] == (11, 4, 43.8)
    assert rows(reports.busy_preceptors(s1, 2025, 5, 5), "preceptor_id", "n") == [(6, 7)]
    assert ("2025-05", 1, 4, 38.8, "Blood draw") in rows(
        reports.monthly_unit_stats(s1), "month", "unit_id", "n", "mean_duration", "top_procedure")
    assert (1, 11, "-") in rows(reports.last_encounter(s1), "patient_id", "encounter_id", "procedures")
    assert rows(reports.high_risk_share(s1), "resident_id", "n", "pct_high")[0] == (11, 3, 0.0)
    assert float(writes.procedure_observed_mean(s1.med_procedure, ep1).report.where("procedure_id = 7")
                 .collect()[0]["observed_mean_min"]) == 14.0
    risk = writes.classify_risk(s1.med_procedure)
    assert rows(risk.report.where("changed"), "procedure_id", "old_risk", "new_risk") == [(1, "MEDIUM", "HIGH")]
    s2 = fixture_tables(spark, {"encounter": s1.encounter, "encounter_procedure": ep1,
                                "med_procedure": risk.tables["med_procedure"]})
    assert (12, 4, 75.0) in rows(reports.high_risk_share(s2), "resident_id", "n", "pct_high")
    T = dt.datetime
    upd = spark.createDataFrame([
        (1, T(2025, 6, 1), "UPDATE", "clerk", 1, (T(2025, 5, 2, 8, 30), T(2025, 5, 4, 11, 0))),
        (2, T(2025, 6, 1), "UPDATE", "clerk", 8, (T(2025, 5, 20, 13, 30), None)),
        (3, T(2025, 6, 1), "UPDATE", "clerk", 9, (T(2025, 5, 22, 15, 0), None))],
        "change_id bigint, changed_at timestamp_ntz, op string, actor string, encounter_id bigint, "
        "t struct<a: timestamp_ntz, d: timestamp_ntz>")
    enc = s2.encounter
    feed = (upd.join(enc, "encounter_id")
            .select("change_id", "changed_at", "op", "actor", "encounter_id",
                    F.struct(*[F.col(c) for c in SCHEMAS["encounter"].fieldNames()]).alias("before"),
                    F.struct(*[F.col(c) for c in SCHEMAS["encounter"].fieldNames()[:7]],
                             F.col("t.a").alias("admitted_at"), F.col("t.d").alias("discharged_at")).alias("after")))
    res = changes.set_admission(enc, feed)
    s3 = fixture_tables(spark, {"encounter": res.tables["encounter"]})
    assert rows(reports.current_inpatients(s3), "patient_id", "encounter_id", "unit_name") == [
        (3, 8, "Central ward"), (4, 9, "ICU adult")]
    audit = res.tables["encounter_audit"].collect()
    assert sorted(a["encounter_id"] for a in audit) == [1, 8, 9] and {a["op"] for a in audit} == {"UPDATE"}


def _register(spark, t, cases):
    T0 = dt.datetime(2025, 6, 2, 8, 0)
    intake = spark.createDataFrame(
        [Row(request_id=i, received_at=T0, arrived_at=c.get("arrived", T0), duration_min=c.get("dur", 50),
             patient_id=c.get("patient", 1), resident_id=11, preceptor_id=6, unit_id=3, procedures_json=c["json"])
         for i, c in enumerate(cases, start=1)], SCHEMAS["encounter_intake"])
    return registration.register_encounters(intake, t.encounter, t.patient, t.resident, t.preceptor, t.care_unit,
                                            t.med_procedure, t.encounter_procedure)


def test_registration_cases(spark):
    t = fixture_tables(spark)
    good = ('[{"procedure_id": 2, "started_at": "2025-06-02T08:12:00", "billed": true},'
            ' {"procedure_id": 7, "quantity": 2, "started_at": "2025-06-02T08:30:00"},'
            ' {"procedure_id": 3, "started_at": "2025-06-02T08:45:00"}]')
    cases = [
        {"json": good},
        {"json": '[{"procedure_id": 1}, {"procedure_id": 999}]'},
        {"json": '[{"procedure_id": 2}, {"procedure_id": 2}]'},
        {"json": '[{"procedure_id": 2, "started_at": "2025-06-02T07:00:00"}]'},
        {"json": '[{"procedure_id": 2}]', "patient": 9999},
        {"json": "[]"},
        {"json": '[{"procedure_id": 2}]', "arrived": None},
        {"json": '[{"procedure_id": 2}]', "dur": 0},
        {"json": '[{"procedure_id": 2}]', "dur": None},
        {"json": "{}"},
        {"json": '[{"procedure_id": null}]'},
        {"json": '[{"procedure_id": "2"}]'},
        {"json": '[{"procedure_id": "x"}]'},
        {"json": '[{"procedure_id": 2, "quantity": 0}]'},
        {"json": '[{"procedure_id": 2, "started_at": "2025-06-02T08:00:00"}]'},
        {"json": '[{"procedure_id": 999}, {"procedure_id": 2, "quantity": 0}]', "dur": 0},
    ]
    res = _register(spark, t, cases)
    got = {r["request_id"]: (r["reason"], r["encounter_id"]) for r in res.report.collect()}
    assert [got[i][0] for i in range(1, len(cases) + 1)] == [
        None, "unknown_procedure", "duplicate_procedure", "started_before_arrival", "unknown_patient", "empty_list",
        "arrival_null", "bad_duration", None, "not_array", "bad_element", None, "bad_element", "bad_quantity", None,
        "bad_duration"]
    assert [got[i][1] for i in (1, 9, 12, 15)] == [11, 12, 13, 14]
    lines = rows(res.tables["encounter_procedure_appended"].where("encounter_id = 11"),
                 "procedure_id", "quantity", "billed")
    assert lines == [(2, 1, True), (3, 1, False), (7, 2, False)]
    detail = {r["request_id"]: r["detail"] for r in res.tables["registration_rejections"].collect()}
    assert "999" in detail[2]
    means = {r["procedure_id"]: r["observed_mean_min"] for r in res.tables["med_procedure"].collect()}
    assert means[1] is None and means[7] == decimal.Decimal("16.0000")


def _move(spark, t, resident, src, dst):
    moves = spark.createDataFrame([(resident, src[0], src[1], dst[0], dst[1])],
                                  "resident_id bigint, from_weekday string, from_shift string, "
                                  "to_weekday string, to_shift string")
    return roster.reassign_roster(t.roster, t.resident, moves, care_unit=t.care_unit)


def test_roster_move_cases(spark):
    t = fixture_tables(spark)
    r = _move(spark, t, 13, ("Tue", "Night"), ("Fri", "Morning"))
    assert rows(r.report, "outcome", "rows_moved") == [("moved", 1)]
    assert rows(r.tables["roster"].where("roster_id = 3"), "weekday", "shift", "version") == [("Fri", "Morning", 1)]
    r = _move(spark, t, 12, ("Mon", "Afternoon"), ("Mon", "Morning"))
    assert rows(r.report, "outcome") == [("conflict",)]
    assert rows(r.tables["roster_refusals"], "detail") == [("Central ward",)]
    r = _move(spark, t, 12, ("Mon", "Morning"), ("Wed", "Night"))
    assert rows(r.report, "outcome", "rows_moved") == [("moved", 1)]
    assert rows(r.tables["roster"].where("resident_id = 11"), "roster_id", "weekday") == [(1, "Mon")]
    for resident, src, dst, want in [(9999, ("Mon", "Morning"), ("Tue", "Morning"), "unknown_resident"),
                                     (11, ("Monday", "Morning"), ("Tue", "Morning"), "bad_weekday"),
                                     (11, ("Mon", "Dawn"), ("Tue", "Morning"), "bad_shift"),
                                     (11, ("Mon", "Morning"), ("Mon", "Morning"), "same_slot"),
                                     (11, ("Sun", "Night"), ("Sat", "Afternoon"), "nothing_to_move")]:
        assert rows(_move(spark, t, resident, src, dst).report, "outcome") == [(want,)]
    two_units = spark.createDataFrame([(7, "Wed", "Morning", 3, 14, 8, 1)], SCHEMAS["roster"])
    t2 = fixture_tables(spark, {"roster": t.roster.unionByName(two_units)})
    assert rows(_move(spark, t2, 14, ("Wed", "Morning"), ("Fri", "Night")).report, "outcome") == [("overlap",)]
    into_other = spark.createDataFrame([(8, "Fri", "Night", 1, 13, 7, 1)], SCHEMAS["roster"])
    t3 = fixture_tables(spark, {"roster": t.roster.unionByName(into_other)})
    assert rows(_move(spark, t3, 13, ("Tue", "Night"), ("Fri", "Night")).report, "outcome") == [("overlap",)]


def test_request_driven_writes(spark):
    t = fixture_tables(spark)
    # made-up requests against the hand-made clinic
    req = spark.createDataFrame([(1, "INS-NEW", " 555-9999 "), (6, "INS-X", "555-0000"), (99, "INS-Y", None)],
                                "person_id bigint, insurer_no string, phone string")
    res = writes.update_patient(t.person, t.patient, req)
    assert rows(res.report, "person_id", "outcome", "insurer_no", "phone") == [
        (1, "updated", "INS-NEW", " 555-9999 "), (6, "not_patient", None, "555-0006")]
    assert rows(res.tables["patient"].where("person_id = 1"), "insurer_no") == [("INS-NEW",)]
    assert rows(res.tables["person"].where("person_id IN (1, 6)"), "person_id", "phone") == [
        (1, " 555-9999 "), (6, "555-0006")]

    extra = spark.createDataFrame([(16, "Person 16", "17171717171", dt.date(1920, 1, 1), False, None)],
                                  SCHEMAS["person"])
    t2 = fixture_tables(spark, {"person": t.person.unionByName(extra),
                                "patient": t.patient.unionByName(spark.createDataFrame(
                                    [(16, None, None, None)], SCHEMAS["patient"]))})
    dele = writes.cascade_delete(t2.person, t2.patient, t2.professional, t2.preceptor, t2.resident, t2.encounter,
                                 t2.roster, spark.createDataFrame([(16,), (5,), (15,), (10,)], "person_id bigint"))
    assert rows(dele.report, "person_id", "outcome", "reason", "rows_removed") == [
        (5, "refused", "referenced_by_encounter", 0), (10, "refused", "referenced_by_encounter", 0),
        (15, "refused", "referenced_by_encounter", 0), (16, "deleted", None, 2)]
    assert dele.tables["person"].count() == 15 and dele.tables["patient"].count() == 5

    upd = spark.createDataFrame([(10, 1, 1), (11, 1, 2), (12, 2, 1), (20, 99, 1)],
                                "request_id bigint, roster_id bigint, expected_version int")
    ver = roster.apply_versioned(t.roster, upd)
    assert rows(ver.report, "request_id", "outcome", "new_version") == [
        (10, "applied", 2), (11, "stale", 1), (12, "applied", 2), (20, "not_found", None)]
    assert rows(ver.tables["roster"].where("roster_id IN (1, 2, 3)"), "roster_id", "version") == [(1, 2), (2, 2), (3, 1)]


def test_roster_sequence_on_clinic(spark):
    t = fixture_tables(spark)
    moves = spark.createDataFrame([(12, 1, "Mon", "Morning", "Tue", "Morning"), (12, 2, "Tue", "Morning", "Tue", "Night"),
                                   (13, 1, "Tue", "Night", "Wed", "Night"), (13, 2, "Tue", "Night", "Fri", "Night")],
                                  "resident_id bigint, step int, from_weekday string, from_shift string, "
                                  "to_weekday string, to_shift string")
    res = roster.reassign_roster_sequence(t.roster, t.resident, moves)
    assert rows(res.report, "resident_id", "step", "outcome", "rows_moved") == [
        (12, 1, "moved", 1), (12, 2, "moved", 1), (13, 1, "moved", 1), (13, 2, "nothing_to_move", 0)]
    assert rows(res.tables["roster"].where("roster_id IN (3, 6)"), "roster_id", "weekday", "shift") == [
        (3, "Wed", "Night"), (6, "Tue", "Night")]


def test_display_orders(spark):
    t = fixture_tables(spark)
    assert [r["resident_id"] for r in reports.resident_ranking(t, ordered=True).collect()] == [11, 12, 13, 14, 15]
    assert [r["resident_id"] for r in reports.resident_mean_duration(t, ordered=True).collect()] == [14, 11, 12, 13, 15]
    assert [(r["unit_id"], r["resident_id"]) for r in reports.roster_load(t, ordered=True).collect()] == [
        (1, 11), (1, 12), (3, 15), (2, 13), (2, 14)]
    assert [r["unit_id"] for r in reports.unit_mean_wait(t, ordered=True).collect()] == [2, 3, 4, 1]
    assert [r["unit_id"] for r in reports.monthly_unit_stats(t, ordered=True).collect()] == [4, 1, 3, 2]
