"""Nightly load, refreshed means, deletion with dependants and double bookings."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck
from wardline import jobs
from wardline.functions.columns import at_clock
from wardline.plans import deletion, double_booking, means, nightly, writes
from wardline.plans.changes import image_json
from wardline.plans.deletion import Link
from wardline.sources.schemas import SCHEMAS
from wardline.sources.snapshots import latest_version, read_snapshot_table
from wardline.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, sf_small, odd_dir):
    return Tables(spark, sf_small if request.param == "sf0.01" else odd_dir)


def _load(t):
    return nightly.nightly_encounter_load(t.encounter, t.encounter_procedure, t.encounter_change, t.encounter_intake, t.patient, t.resident,
                                          t.preceptor, t.care_unit, t.med_procedure)


def _images(encounter):
    return {r[0]: json.loads(r[1]) for r in encounter.select("encounter_id", image_json(F.struct(*encounter.columns))).collect()}


def test_replaying_the_audit_gives_the_new_table(spark, tables, scratch):
    root, load = os.path.join(scratch, "nightly"), _load(tables)
    load.write(spark, root)
    state, seen = _images(tables.encounter), set()
    first_new = max(tables.encounter.agg(F.max("encounter_id")).first()[0], tables.encounter_change.agg(F.max("encounter_id")).first()[0]) + 1
    for step in ("feed", "register", "purge"):
        for r in read_snapshot_table(spark, root, "encounter_audit").where(F.col("step") == step).collect():
            assert (step, r.encounter_id) not in seen
            seen.add((step, r.encounter_id))
            before, after = (x and json.loads(x) for x in (r.before_json, r.after_json))
            assert state.pop(r.encounter_id, None) == before
            assert r.op == ("INSERT" if before is None else "DELETE" if after is None else "UPDATE")
            assert step != "register" or r.encounter_id >= first_new
            if after:
                state[r.encounter_id] = after
    assert {s for s, _ in seen} == {"feed", "register", "purge"}
    new = read_snapshot_table(spark, root, "encounter")
    assert _images(new) == state and new.where("arrived_at < '2024-01-01'").count() == 0
    rows = read_snapshot_table(spark, root, "encounter_procedure")
    gone = [(i,) for s, i in seen if i not in state]
    assert rows.join(spark.createDataFrame(gone, "encounter_id long"), "encounter_id").count() == 0
    parts = [read_snapshot_table(spark, root, f"encounter_procedure_{x}").count() for x in ("added", "removed")]
    assert rows.count() == tables.encounter_procedure.count() + parts[0] - parts[1] and min(parts) > 0


def test_a_stopped_load_can_run_again(spark, sf_tiny, scratch):
    t, root = Tables(spark, sf_tiny), os.path.join(scratch, "again")
    first = _load(t).write(spark, root)
    # a load that stopped after one table, before its commit record
    t.encounter.limit(1).write.parquet(os.path.join(root, "v00000002-stopped", "encounter"))
    assert latest_version(spark, root) == first
    again = _load(t).write(spark, root)
    old, new = (read_snapshot_table(spark, root, "encounter", v) for v in (first, again))
    assert old.exceptAll(new).count() == new.exceptAll(old).count() == 0


def test_means_by_differences_equal_a_recomputation(spark, tables):
    load = _load(tables).tables
    result = means.refresh_procedure_means(tables.med_procedure, means.procedure_totals(tables.encounter_procedure),
                                           load["encounter_procedure_added"], load["encounter_procedure_removed"])
    kept = load["encounter_procedure"].checkpoint()
    old, new = ({tuple(r) for r in rows.collect()} for rows in (tables.encounter_procedure, kept))
    want = {r.procedure_id: r.observed_mean_min for r in writes.procedure_observed_mean(tables.med_procedure, kept).report.where("touched").collect()}
    known = {r.procedure_id for r in tables.med_procedure.collect()}
    changed = {r[1] for r in old ^ new} & known
    got = {r.procedure_id: r for r in result.report.collect()}
    assert set(got) == changed
    for i, r in got.items():
        assert (r.rows_added, r.rows_removed) == (sum(x[1] == i for x in new - old), sum(x[1] == i for x in old - new))
        assert r.observed_mean_min == want.get(i)
    # the stored totals are those of the new rows, ready for the next load
    totals = {tuple(r) for r in result.tables["procedure_totals"].where("n_rows > 0").collect()}
    assert totals == {tuple(r) for r in means.procedure_totals(kept).collect()}


def test_procedure_rows_are_summed_once(spark):
    """Report, catalog and new totals read the same sums, also for rows without a procedure or minutes."""
    def rows(*found):
        return spark.createDataFrame([(e, p, 1, minutes, None, None, True) for e, p, minutes in found], SCHEMAS["encounter_procedure"])

    catalog = spark.createDataFrame([(i, f"C{i}", "name", 5, "LOW", Decimal(7)) for i in (1, 2, 3, 4)], SCHEMAS["med_procedure"])
    before = rows((1, 1, 10), (1, 1, 10), (1, 2, None), (2, 1, 20), (2, None, 5), (2, 3, 8), (None, 4, 6))
    result = means.refresh_procedure_means(catalog, means.procedure_totals(before), rows((3, 1, 31), (3, 1, 31), (3, None, 9)),
                                           rows((1, 1, 10), (1, 1, 10), (1, 2, None)))
    assert {tuple(r) for r in result.report.collect()} == {(1, 1, 1, Decimal("25.5")), (2, 0, 1, None)}
    assert {r.procedure_id: r.observed_mean_min for r in result.tables["med_procedure"].collect()} == {1: Decimal("25.5"), 2: None, 3: 7, 4: 7}
    assert {tuple(r) for r in result.tables["procedure_totals"].collect()} == {
        (1, 2, 51, 2), (2, 0, 0, 0), (3, 1, 8, 1), (4, 1, 6, 1), (None, 2, 14, 2)}
    for df in (result.report, *result.tables.values()):
        assert "Aggregate" not in df._jdf.queryExecution().executedPlan().toString()


def test_clear_out_equals_sql(spark, sf_small):
    assert_same_rows(jobs.delete_with_dependants(spark, sf_small), duck(sf_small), deletion.DELETE_WITH_DEPENDANTS_SQL)


def test_no_row_refers_to_a_removed_one(spark, tables):
    requests = deletion.clearing_requests(tables, dt.datetime(2025, 1, 1), dt.date(1940, 1, 1), dt.date(2023, 1, 1))
    given = {name: tables[name] for name in [*deletion.KEYS, "encounter_procedure"]}
    result = deletion.delete_with_dependants(given, requests)
    assert "roster" not in result.tables  # nothing asks for its rows
    left = given | result.tables
    for link in deletion.LINKS:
        key = deletion.KEYS[link.parent]
        gone = given[link.parent].select(key).exceptAll(left[link.parent].select(key)).distinct().toDF("gone")
        assert left[link.child].join(gone, F.col(link.column) == F.col("gone"), "left_semi").count() == 0, link
    lost = given["encounter"].count() - left["encounter"].count()
    assert lost == result.tables["encounter_audit"].count() > 0


def test_a_refused_request_can_refuse_others(spark):
    """Made-up rows: unit 1 is used by roster row 5, which person 9 would take along, were it not for patient 9's encounter."""
    links = [Link("roster", "roster_id", "person", cascades=True), Link("patient", "person_id", "person", cascades=True),
             Link("encounter", "patient_id", "patient"), Link("roster", "unit_id", "care_unit")]
    given = {"person": spark.createDataFrame([(5,), (6,)], "person_id long"), "patient": spark.createDataFrame([(5,), (6,)], "person_id long"),
             "encounter": spark.createDataFrame([(1, 5)], "encounter_id long, patient_id long"),
             "roster": spark.createDataFrame([(5, 1), (6, 2), (6, 2)], "roster_id long, unit_id long"),
             "care_unit": spark.createDataFrame([(1,), (2,)], "unit_id long")}
    asked = spark.createDataFrame([("person", 5), ("person", 6), ("person", 6), ("person", 7), ("care_unit", 1), ("care_unit", 2)], "table_name string, row_id long")
    got = {(r.table_name, r.row_id): (r.outcome, r.blocked_by, r.rows_removed) for r in deletion.delete_with_dependants(given, asked, links).report.collect()}
    assert got == {("person", 5): ("refused", ["encounter.patient_id"], 0), ("person", 6): ("deleted", [], 4),
                   ("care_unit", 1): ("refused", ["roster.unit_id"], 0), ("care_unit", 2): ("deleted", [], 1)}


def test_double_bookings_equal_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert_same_rows(jobs.resident_double_booking(spark, folder), duck(folder), double_booking.RESIDENT_DOUBLE_BOOKING_SQL)


def test_double_bookings_of_any_length(spark):
    """Made-up encounters: across midnight, years long, ending as the next begins, arriving together, in one unit."""
    at = dt.datetime(2025, 3, 1, 23, 30)
    rows = [(1, 7, 1, at, 60), (2, 7, 2, dt.datetime(2025, 3, 2, 0, 10), 5), (3, 7, 3, dt.datetime(2025, 3, 2, 0, 30), 5), (4, 7, 4, dt.datetime(2020, 1, 1), 2_000_000_000),
            (5, 7, 4, at, 10), (6, 8, 1, at, 60), (7, 8, 2, at, None), (8, 8, 2, at, 0), (9, None, 1, at, 60), (10, None, 2, at, 60)]
    encounter = spark.createDataFrame(rows, "encounter_id long, resident_id long, unit_id long, arrived_at timestamp_ntz, duration_min int")
    got = {(r.encounter_id, r.other_encounter_id): r.overlap_min for r in double_booking.resident_double_booking(encounter).collect()}
    assert got == {(1, 2): 5.0, (1, 5): 10.0, (4, 1): 60.0, (4, 2): 5.0, (4, 3): 5.0}


def test_clock_time(spark):
    rows = spark.createDataFrame([(dt.date(2025, 1, 2), "07:30"), (dt.date(2025, 1, 2), "x"), (None, "07:30"), (dt.date(2025, 1, 2), None)], "d date, c string")
    assert [r[0] for r in rows.select(at_clock("d", "c")).collect()] == [dt.datetime(2025, 1, 2, 7, 30), None, None, None]
