"""Runnable jobs: one function per query, taking a session and the folder
holding the clinical tables, returning the result DataFrame.

These are the entry points a scheduler or notebook calls; the plans they bind
live in ``wardline.plans`` and ``wardline.streaming``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import (
    activity, changes, constraints, deletion, double_booking, exchanges, history, learning, lists, means, nightly, persons, registration,
    reports, roster, roster_requests, sampling, staffing, teams, workload,
    writes,
)
from wardline.plans.results import WriteResult
from wardline.session import scratch_path
from wardline.sources.tables import Tables, stream_source_path
from wardline.streaming import roster_requests as request_stream
from wardline.streaming import streams


def resident_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.resident_ranking(Tables(spark, data_dir))


def resident_mean_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.resident_mean_duration(Tables(spark, data_dir))


def busy_preceptors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busy_preceptors(Tables(spark, data_dir), year=2025, month=3, k=5)


def roster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.roster_load(Tables(spark, data_dir))


def residents_without_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.residents_without_doctor(Tables(spark, data_dir))


def preceptors_of_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preceptors_of_fans(Tables(spark, data_dir))


def high_risk_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_risk_share(Tables(spark, data_dir))


def directory_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.directory_residents(Tables(spark, data_dir))


def directory_preceptors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.directory_preceptors(Tables(spark, data_dir))


def directory_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.directory_units(Tables(spark, data_dir))


def directory_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.directory_procedures(Tables(spark, data_dir))


def roster_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.roster_listing(Tables(spark, data_dir))


def patients_without_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.patients_without_high_risk(Tables(spark, data_dir))


def current_inpatients(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.current_inpatients(Tables(spark, data_dir))


def last_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.last_encounter(Tables(spark, data_dir))


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.patient_history(Tables(spark, data_dir))


def patient_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.patient_search(Tables(spark, data_dir), text="Sali")


def patient_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.patient_card(Tables(spark, data_dir))


def encounter_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.encounter_procedures(Tables(spark, data_dir))


def encounter_procedure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.encounter_procedure_count(Tables(spark, data_dir))


def encounter_wait_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.encounter_wait_detail(Tables(spark, data_dir))


def unit_mean_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unit_mean_wait(Tables(spark, data_dir))


def monthly_unit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_unit_stats(Tables(spark, data_dir))


# --------------------------------------------------------------------------- writes
def next_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return writes.next_keys(t.encounter_intake, t.encounter)


def guarded_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return writes.guarded_insert(t.encounter_intake, t.encounter, t.patient, t.resident, t.preceptor).stored()


def classify_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return writes.classify_risk(Tables(spark, data_dir).med_procedure).stored()


def procedure_observed_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return writes.procedure_observed_mean(t.med_procedure, t.encounter_procedure).stored()


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return writes.retention_purge(t.encounter, t.encounter_procedure).stored()


def intake_procedure_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return registration.intake_procedure_lines(Tables(spark, data_dir).encounter_intake)


def register_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return registration.register_encounters(t.encounter_intake, t.encounter, t.patient, t.resident, t.preceptor,
                                            t.care_unit, t.med_procedure, t.encounter_procedure).stored()


# --------------------------------------------------------------------------- roster


def roster_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster.roster_overlaps(Tables(spark, data_dir).roster)


def roster_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return roster.roster_coverage_gaps(t.care_unit, t.roster)


def resident_night_load(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return roster.resident_night_load(t.encounter, t.roster, t.resident, t.person)


def supervision_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return roster.supervision_mismatch(t.encounter, t.roster)


# --------------------------------------------------------------------------- rules
def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.check_constraints(Tables(spark, data_dir))


def ingest_clinical_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.ingest_clinical_snapshot(Tables(spark, data_dir)).stored()


def dedupe_procedure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.dedupe_procedure_rows(Tables(spark, data_dir).encounter_procedure)


def national_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.national_id_conflicts(Tables(spark, data_dir).person)


# --------------------------------------------------------------------------- change feed
def merge_encounter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    merged = changes.merge_encounter_changes(t.encounter, t.encounter_change)
    return WriteResult(merged, {"encounter": merged}).stored()


def encounter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.encounter_audit(Tables(spark, data_dir).encounter_change).stored()


def snapshot_diff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return changes.snapshot_diff_audit(t.encounter, changes.merge_encounter_changes(t.encounter, t.encounter_change))


def audit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return changes.audit_consistency(t.encounter, t.encounter_change)


def set_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return changes.set_admission(t.encounter, t.encounter_change).stored()


# --------------------------------------------------------------------------- activity
def preceptor_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.preceptor_monthly_load(Tables(spark, data_dir).encounter)


def supervision_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.supervision_pairs(Tables(spark, data_dir).encounter)


def unit_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.unit_daily_census(Tables(spark, data_dir).encounter)


def unit_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.unit_occupancy(t.encounter, t.care_unit)


def unit_wait_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.unit_wait_by_risk(t.encounter, t.care_unit, t.encounter_procedure, t.med_procedure)


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.length_of_stay(t.encounter, t.care_unit)


def readmissions_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.readmissions_30d(Tables(spark, data_dir).encounter)


def unbilled_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.unbilled_backlog(t.encounter, t.encounter_procedure)


def unit_risk_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.unit_risk_mix(t.encounter, t.encounter_procedure, t.med_procedure)


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.encounter_episodes(Tables(spark, data_dir).encounter)


def encounter_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.encounter_fact_table(t.encounter, t.care_unit, t.encounter_procedure, t.med_procedure).stored().drop("arrival_month")


def procedure_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.procedure_duration_outliers(Tables(spark, data_dir).encounter_procedure)


def supervision_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return teams.supervision_teams(t.encounter, t.roster)


# --------------------------------------------------------------------------- approximate and sampled
def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sampling.approx_wait_quantiles(t.encounter, t.encounter_procedure)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.approx_distinct_patients(Tables(spark, data_dir).encounter)


def approx_heavy_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sampling.approx_heavy_procedures(t.encounter, t.encounter_procedure)


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_review_sample(Tables(spark, data_dir).encounter, per_stratum=5, seed=7)


# --------------------------------------------------------------------------- learned
def duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return learning.duration_prediction(t.encounter, t.encounter_procedure, t.med_procedure)


def admission_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return learning.admission_prediction(t.encounter, t.encounter_procedure, t.med_procedure)


def procedure_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.procedure_risk_classifier(Tables(spark, data_dir).med_procedure)


# --------------------------------------------------------------------------- streams
def _stream_run(spark: SparkSession, name: str) -> tuple[str, str]:
    run = scratch_path(spark, name)
    return f"{run}/sink", f"{run}/checkpoint"


def stream_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = _stream_run(spark, "stream_audit")
    streams.run_audit(spark, stream_source_path(data_dir, "encounter_change"), sink, ck)
    return streams.read_audit(spark, sink)


def stream_observed_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = _stream_run(spark, "stream_observed_mean")
    streams.run_observed_mean(spark, stream_source_path(data_dir, "encounter_procedure"), sink, ck)
    return streams.read_observed_mean(spark, sink)


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = _stream_run(spark, "stream_hourly_arrivals")
    streams.run_hourly_arrivals(spark, stream_source_path(data_dir, "encounter_intake"), sink, ck)
    return streams.read_hourly_arrivals(spark, sink)


def stream_unit_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    sink, ck = _stream_run(spark, "stream_unit_wait")
    streams.run_unit_wait(spark, stream_source_path(data_dir, "encounter_procedure"), sink, ck)
    return streams.read_unit_wait(spark, sink, t.encounter, t.care_unit)


def stream_inpatient_board(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    sink, ck = _stream_run(spark, "stream_inpatient_board")
    streams.run_inpatient_board(spark, stream_source_path(data_dir, "encounter_change"), sink, ck)
    return streams.read_inpatient_board(spark, sink, t.encounter, t)


def stream_roster_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = _stream_run(spark, "stream_roster_overlaps")
    streams.run_roster_overlaps(spark, stream_source_path(data_dir, "roster"), sink, ck)
    return streams.read_roster_overlaps(spark, sink)


def stream_register_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    sink, ck = _stream_run(spark, "stream_register_encounters")
    streams.run_register_encounters(spark, stream_source_path(data_dir, "encounter_intake"), sink, ck, t)
    return streams.read_register_encounters(spark, sink)


def stream_encounter_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    sink, ck = _stream_run(spark, "stream_encounter_fact")
    streams.run_encounter_fact(spark, stream_source_path(data_dir, "encounter"), stream_source_path(data_dir, "encounter_procedure"),
                               sink, ck, t.med_procedure)
    return streams.read_encounter_fact(spark, sink, t.care_unit)


def stream_roster_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    sink, ck = _stream_run(spark, "stream_roster_requests")
    request_stream.run_roster_requests(spark, stream_source_path(data_dir, "roster_request"), sink, ck, t)
    return request_stream.read_roster_requests(spark, sink, t.roster, t.care_unit).stored()


def encounter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return history.encounter_history(t.encounter, t.encounter_change)


def preceptor_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.preceptor_peak_load(Tables(spark, data_dir).encounter)


def display_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return lists.display_lists(Tables(spark, data_dir)).stored()


def unify_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return persons.unify_person_records(t.person, t.patient, t.professional, t.preceptor, t.resident, t.encounter,
                                        t.roster).stored()


def apply_roster_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return roster_requests.apply_roster_requests(t.roster, t.roster_request, t.care_unit, t.resident, t.preceptor).stored()


# --------------------------------------------------------------------------- loads and clear-outs
def _nightly_load(t: Tables) -> WriteResult:
    return nightly.nightly_encounter_load(t.encounter, t.encounter_procedure, t.encounter_change, t.encounter_intake, t.patient, t.resident,
                                          t.preceptor, t.care_unit, t.med_procedure)


def nightly_encounter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _nightly_load(Tables(spark, data_dir)).stored()


def refresh_procedure_means(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    load = _nightly_load(t).tables
    return means.refresh_procedure_means(t.med_procedure, means.procedure_totals(t.encounter_procedure), load["encounter_procedure_added"],
                                         load["encounter_procedure_removed"]).stored()


def delete_with_dependants(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    requests = deletion.clearing_requests(t, arrived_before=dt.datetime(2025, 1, 1), born_before=dt.date(1940, 1, 1), hired_before=dt.date(2023, 1, 1))
    names = [*deletion.KEYS, "encounter_procedure"]
    return deletion.delete_with_dependants({name: t[name] for name in names}, requests).stored()


def resident_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    return double_booking.resident_double_booking(Tables(spark, data_dir).encounter)


def exchange_duties(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return exchanges.exchange_duties(t.roster, t.roster_request).stored()


def fill_roster_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return staffing.fill_roster_gaps(t.care_unit, t.roster, t.resident, t.preceptor).stored()


def shift_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return workload.shift_workload(t.care_unit, t.shift_hours, t.encounter, t.roster)
