"""Invariants across operators: request accounting, no violations or
overlaps after accepted writes, audit replay, literal search text, CSV seeds."""

import datetime as dt
import json

import pytest

from wardline.plans import changes, constraints, registration, reports, roster
from wardline.sources.schemas import ENCOUNTER_FIELDS, SCHEMAS
from wardline.sources.tables import Tables, read_csv_table
from tests.fixture import ROWS, fixture_tables
from tests.test_rules import moves_for_all


def test_registration_keeps_a_clean_snapshot_clean(spark, sf_tiny):
    raw = Tables(spark, sf_tiny)
    clean = constraints.ingest_clinical_snapshot(raw).tables
    t = Tables.of(spark, {n: clean[n] for n in constraints.LOAD_ORDER})
    res = registration.register_encounters(raw.encounter_intake, t.encounter, t.patient, t.resident, t.preceptor,
                                           t.care_unit, t.med_procedure, t.encounter_procedure)
    report = res.report.collect()
    assert len(report) == raw.encounter_intake.select("request_id").distinct().count()
    assert sum(r["outcome"] == "accepted" for r in report) + sum(r["outcome"] == "rejected" for r in report) == len(report)
    after = Tables.of(spark, {
        **{n: clean[n] for n in constraints.LOAD_ORDER},
        "encounter": t.encounter.unionByName(res.tables["encounter_appended"]),
        "encounter_procedure": t.encounter_procedure.unionByName(res.tables["encounter_procedure_appended"])})
    violations = constraints.check_constraints(after).collect()
    # accepted encounters may repeat a patient's existing rows only as allowed values: nothing may break
    assert [v for v in violations if v["table_name"] in ("encounter", "encounter_procedure")] == []


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_moves_create_no_overlap(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    res = roster.reassign_roster(t.roster, t.resident, moves_for_all(t.resident, ("Mon", "Morning"), ("Tue", "Morning")))
    moved = {r["resident_id"] for r in res.report.where("outcome = 'moved'").collect()}
    after = roster.roster_overlaps(res.tables["roster"]).where("weekday = 'Tue' AND shift = 'Morning'")
    assert not moved & {r["resident_id"] for r in after.collect()}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_audit_replay_rebuilds_merged_snapshot(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    audit = changes.encounter_audit(t.encounter_change).report
    state = {r["encounter_id"]: r.asDict() for r in t.encounter.collect()}
    for a in sorted(audit.collect(), key=lambda r: r["audit_id"]):
        if a["op"] == "DELETE":
            state.pop(a["encounter_id"], None)
        elif a["after_json"] is not None:  # an insert or update without an image holds no state
            img = json.loads(a["after_json"])
            for k in ("arrived_at", "admitted_at", "discharged_at"):
                img[k] = None if img[k] is None else dt.datetime.fromisoformat(img[k])
            state[a["encounter_id"]] = img
    merged = changes.merge_encounter_changes(t.encounter, t.encounter_change)
    assert {r["encounter_id"]: r.asDict() for r in merged.collect()} == \
        {k: {f: v[f] for f in ENCOUNTER_FIELDS} | {"encounter_id": k} for k, v in state.items()}


def test_search_text_is_literal_unless_asked(spark):
    t = fixture_tables(spark)
    assert reports.patient_search(t, "Person_0").count() == 0
    assert reports.patient_search(t, "Person_0", raw_pattern=True).count() == 5
    assert reports.patient_search(t, "person 0").count() == 5


def test_csv_seed_reader(spark, scratch):
    path = f"{scratch}/encounter.csv"
    with open(path, "w") as fh:
        fh.write(ROWS["encounter"])
    df = read_csv_table(spark, path, "encounter")
    assert df.count() == 10 and df.schema == SCHEMAS["encounter"]
    with open(f"{scratch}/bad.csv", "w") as fh:
        fh.write("1,not a time,45,1,11,6,1,,\n")  # made-up malformed row
    with pytest.raises(Exception):
        read_csv_table(spark, f"{scratch}/bad.csv", "encounter").collect()
